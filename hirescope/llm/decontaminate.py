"""Benchmark decontamination with suffix arrays over the training texts.

Every task cuts its documents into shards, sorts the suffixes of each shard
once, and binary-searches every suffix of the benchmark items in it.  The hits
are the places where a document repeats an item verbatim; each is extended to
its longest length.  Documents never leave their partition, so there is no
shuffle; the benchmark is the side that travels, in blocks of bounded size.

A shard's suffix array holds only suffixes that could match at all: those that
begin with as many benchmark words as the shortest window has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.words import LETTERS_AND_DIGITS, slices, split_words

#: Words that must repeat in a row; an item with fewer counts as one window.
WINDOW = 10
#: Benchmark text per broadcast block, in characters.
BLOCK_CHARS = 4_000_000

MATCHES = "struct<n_words:bigint,n_hit:bigint,matches:array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>>"
_MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())])


@dataclass
class Items:
    """Benchmark items of one block as one row of word numbers, each item followed by a 0."""

    names: list
    vocabulary: np.ndarray  # sorted word hashes; word number = place + 1
    words: np.ndarray
    item: np.ndarray  # of each searched suffix: the item,
    start: np.ndarray  # where it starts in ``words``,
    place: np.ndarray  # where it starts in the item,
    window: np.ndarray  # and how many words must match


def read_items(names: list, texts: list, window: int) -> Items:
    words = split_words(pa.array(texts, pa.large_string()).fill_null(""), LETTERS_AND_DIGITS)
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    counts = words.counts
    item_of_word = np.repeat(np.arange(len(counts)), counts)
    row = np.zeros(len(numbers) + len(counts), dtype=np.int64)
    start = np.arange(len(numbers)) + item_of_word
    row[start] = numbers + 1
    need = np.minimum(counts, window)[item_of_word]
    place = np.arange(len(numbers)) - words.first[:-1][item_of_word]
    whole = place + need <= counts[item_of_word]
    return Items(names, vocabulary, row, item_of_word[whole], start[whole], place[whole], need[whole])


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> list[Broadcast]:
    """Broadcast the benchmark in blocks of at most ``BLOCK_CHARS`` characters (or one item).

    Rows come through the driver one partition at a time and only one block is
    held there.
    """
    context, blocks, names, texts, held = benchmark.sparkSession.sparkContext, [], [], [], 0
    for name, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        if texts and held + len(text or "") > BLOCK_CHARS:
            blocks.append(context.broadcast(read_items(names, texts, window)))
            names, texts, held = [], [], 0
        names.append(name)
        texts.append(text)
        held += len(text or "")
    return [*blocks, context.broadcast(read_items(names, texts, window))] if texts else blocks


def _keys(row: np.ndarray, starts: np.ndarray, depth: int, used: np.ndarray | int, rest: int) -> np.ndarray:
    """``depth`` words from each start as byte strings that sort like the words do.

    Only the first ``used`` words are the row's; ``rest`` stands for the others.
    """
    padded = np.concatenate([row, np.zeros(depth, dtype=row.dtype)])
    places = np.arange(depth)
    words = np.where(places < np.reshape(used, (-1, 1)), padded[starts[:, None] + places], rest)
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * depth}").ravel()


def _with_previous(keys: np.ndarray, row: np.ndarray | None = None, starts: np.ndarray | None = None) -> np.ndarray:
    """Keys followed by the word before each start (0 if there is none), or by the highest number."""
    before = np.full(len(keys), 0xFFFFFFFF) if row is None else np.where(starts > 0, row[starts - 1], 0)
    parts = [part.view(np.uint8).reshape(len(keys), part.itemsize) for part in (keys, before.astype(">u4"))]
    return np.ascontiguousarray(np.hstack(parts)).view(f"S{keys.itemsize + 4}").ravel()


def _spread(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...`` with ``lengths[i]`` numbers for each i, in a row."""
    return np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def shard_matches(row: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest matches between a shard and the items: searched suffix, place in ``row``, words.

    ``row`` holds the shard's word numbers, with 0 for words that no item has and
    after each document.  A match inside a longer one of the same item is left out.
    """
    none = np.zeros(0, dtype=np.int64)
    if not len(items.start):
        return none, none, none
    shortest, depth = int(items.window.min()), int(items.window.max())
    stops = np.flatnonzero(row == 0)
    known = np.diff(stops, prepend=-1) - 1
    enough = known >= shortest
    suffixes = _spread((stops - known)[enough], known[enough] - shortest + 1)
    keys = _with_previous(_keys(row, suffixes, depth, depth, 0), row, suffixes)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]

    least, most = (_keys(items.words, items.start, depth, items.window, rest) for rest in (0, 0xFFFFFFFF))
    low = np.searchsorted(keys, least, side="left")
    high = np.searchsorted(keys, _with_previous(most), side="right")
    # Where the word before is the same too, the match began earlier.
    inner = _with_previous(least, items.words, items.start)
    first = (items.start == 0) | (items.words[items.start - 1] == 0)
    inner_low = np.where(first, high, np.searchsorted(keys, inner, side="left"))
    inner_high = np.where(first, high, np.searchsorted(keys, inner, side="right"))
    query = np.concatenate([np.repeat(np.arange(len(low)), n) for n in (inner_low - low, high - inner_high)])
    at = suffixes[np.concatenate([_spread(low, inner_low - low), _spread(inner_high, high - inner_high)])]
    start = items.start[query]

    size = items.window[query].astype(np.int64)
    going = np.arange(len(query))
    while len(going):
        ahead = row[at[going] + size[going]]
        going = going[(ahead != 0) & (ahead == items.words[start[going] + size[going]])]
        size[going] += 1
    return query, at, size


def matches_in(texts: pa.Array, blocks: list[Items]) -> Iterator[pa.Array]:
    """One ``MATCHES`` value for each text."""
    for shard in slices(texts):
        words = split_words(shard, LETTERS_AND_DIGITS)
        counts = words.counts
        doc_of_word = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(doc_of_word)) + doc_of_word
        first = words.first[:-1] + np.arange(len(counts))
        covered = np.zeros(len(doc_of_word) + len(counts) + 1, dtype=np.int64)
        hits = []
        for items in blocks:
            row = np.zeros(len(covered) - 1, dtype=np.int64)
            if len(items.vocabulary):
                number = np.searchsorted(items.vocabulary, words.hashes)
                number[number == len(items.vocabulary)] = 0
                row[place] = np.where(items.vocabulary[number] == words.hashes, number + 1, 0)
            query, at, size = shard_matches(row, items)
            np.add.at(covered, at, 1)
            np.add.at(covered, at + size, -1)
            doc = np.searchsorted(first, at, side="right") - 1
            names = [items.names[i] for i in items.item[query].tolist()]
            hits.append((doc, names, items.place[query], at - first[doc], size))
        hit_before = np.concatenate([[0], np.cumsum(np.cumsum(covered) > 0)])
        n_hit = hit_before[first + counts] - hit_before[first]
        yield pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(n_hit, pa.int64()), _lists(hits, len(counts))],
            names=["n_words", "n_hit", "matches"],
        )


def _lists(hits: list, n_docs: int) -> pa.Array:
    doc = np.concatenate([h[0] for h in hits]) if hits else np.zeros(0, np.int64)
    order = np.argsort(doc, kind="stable")
    names = pa.array([n for h in hits for n in h[1]], pa.string())
    numbers = [pa.array(np.concatenate([h[k] for h in hits]) if hits else doc, pa.int32()) for k in (2, 3, 4)]
    values = pa.StructArray.from_arrays([names, *numbers], fields=list(_MATCH)).take(pa.array(order))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[order], np.arange(n_docs + 1)), pa.int32()), values)


def benchmark_matches(benchmark: DataFrame, text: Column | str, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> Column:
    """A column with what each document text repeats of the benchmark.

    It is a struct: ``n_words`` of the text, ``n_hit`` words inside a repeated
    window, and ``matches``, the longest verbatim matches with item and places,
    counted in words from 0.  Words are runs of letters and digits, A-Z
    lower-cased.  A null or empty text has no words and no matches, and so has
    every text when the benchmark is empty; repeated items each match.
    """
    blocks = item_blocks(benchmark, id_col, text_col, window)

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = [b.value for b in blocks]
        for texts in batches:
            yield from matches_in(texts, items)

    # Marked so that Spark runs it once where both a filter and a column need it.
    return F.arrow_udf(_typed(find), MATCHES).asNondeterministic()(text)


def _typed(find):
    find.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return find


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Drop the documents that repeat a window of any benchmark item; columns stay as they are."""
    found = "_benchmark_matches"
    return docs.withColumn(found, benchmark_matches(benchmark, F.col(text_col), window=window)).where(F.col(found).n_hit == 0).drop(found)
