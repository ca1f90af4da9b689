"""Phrase mining: word sequences that occur together far more often than their parts do apart.

All counts come from one weighted graph of overlapping word runs.  Its edges are runs of
four words; a node is a shorter run, and the flow through it is its count: what
its longer edges carry, plus the runs that end there because their piece of text ends.
So only the longest runs are counted in the texts, and the counts of shorter
ones are sums over them.

A run that almost always continues the same way is no phrase of its own: such
unary stretches of the graph are merged into the longer phrase.

Most runs of a corpus are rare.  Words, pairs and then triples of frequent pairs are counted
first, by hash, and a run ends where it would become rare as it does at the end of a piece.
This leaves the counts of frequent phrases as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.scratch import Scratch
from hirescope.llm.sketch import at_most, count_min
from hirescope.llm.words import LOWER, hash_spans, mix, raw_bytes, slices, spans

LONGEST = 4
_BYTES = np.arange(256)
_PIECE_ENDS = np.isin(_BYTES, [ord(c) for c in ".,;:!?"]) | ((_BYTES >= 0x0A) & (_BYTES <= 0x0D))
_WORD_BYTES = ~(_PIECE_ENDS | (_BYTES == 0x20) | (_BYTES == 0x09))


@dataclass
class _Runs:
    """All words of some texts: their hashes, which text each is in, and whether the next word continues its piece."""

    hashes: np.ndarray
    text: np.ndarray
    joined: np.ndarray
    low: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def words(self) -> pa.Array:
        lengths = self.stops - self.starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        inside = np.zeros(len(self.low) + 1, np.int8)
        inside[self.starts] += 1
        inside[self.stops] -= 1
        letters = self.low[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(letters.tobytes()))


def _runs(texts: pa.Array, salt: np.ndarray) -> _Runs:
    """``salt`` is a hash per text that keeps the words of different languages apart."""
    held, at = raw_bytes(texts)
    low = LOWER[held]
    starts, stops = spans(low, at, _WORD_BYTES)
    text = np.searchsorted(at, starts, side="right") - 1
    ends = np.concatenate([np.zeros(1, np.int32), np.cumsum(_PIECE_ENDS[low], dtype=np.int32)])
    joined = np.zeros(len(starts), bool)
    joined[:-1] = (text[1:] == text[:-1]) & (ends[starts[1:]] == ends[stops[:-1]])
    return _Runs(mix(hash_spans(low, starts, stops) ^ salt[text]), text, joined, low, starts, stops)


def _neighbours(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _salts(groups: pa.Array) -> np.ndarray:
    named = groups.dictionary_encode()
    known = [int.from_bytes(hashlib.blake2b(g.encode(), digest_size=8).digest()) for g in named.dictionary.to_pylist()]
    return np.array(known, np.uint64)[named.indices.to_numpy()]


def _batches(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, _Runs]]:
    start = 0
    for texts in slices(batch.column(1), 2 << 20):
        groups = batch.column(0).slice(start, len(texts))
        start += len(texts)
        yield groups, _runs(texts, _salts(groups))


def _pairs(runs: _Runs, frequent: np.ndarray) -> np.ndarray:
    """Whether each word and the next are in one piece and a frequent pair; a few more entries than words."""
    found = np.zeros(len(runs.hashes) + LONGEST, bool)
    pairs = _neighbours(runs.hashes)
    found[: len(pairs)] = runs.joined[:-1] & (at_most(frequent, pairs) > 0)
    return found


def _triples(runs: _Runs) -> np.ndarray:
    return _neighbours(_neighbours(runs.hashes))


def _frequent(texts: DataFrame, least: int, sketch_bits: int, hashes_in: Callable[[_Runs], np.ndarray]) -> np.ndarray:
    """A table of the runs that occur ``least`` times, of those that ``hashes_in`` gives for some words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, runs in _batches(batch):
                found, times = np.unique(hashes_in(runs), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times.astype(np.int32))], names=["run", "times"])

    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch.column(0).to_numpy().view(np.uint64)

    often = texts.mapInArrow(count, "run bigint, times int").groupBy("run").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    return count_min(often.select("run"), hashes_of, 1, sketch_bits)


def _longest_runs(texts: DataFrame, least: int, sketch_bits: int) -> DataFrame:
    """(grp, run, n_words, times): from every word the run of up to four words that may be frequent; n_words 0 counts all words."""

    def short_runs(runs: _Runs) -> np.ndarray:
        return np.concatenate([runs.hashes, _neighbours(runs.hashes)[runs.joined[:-1]]])

    short = _frequent(texts, least, sketch_bits, short_runs)
    known = texts.sparkSession.sparkContext.broadcast(short)

    def longer_runs(runs: _Runs) -> np.ndarray:
        pair, triples = _pairs(runs, known.value), _triples(runs)
        return triples[pair[: len(triples)] & pair[1 : len(triples) + 1]]

    longer = _frequent(texts, least, sketch_bits, longer_runs)
    frequent = texts.sparkSession.sparkContext.broadcast(np.maximum(short, longer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for groups, runs in _batches(batch):
                n = len(runs.hashes)
                if not n:
                    continue
                pair, triples = _pairs(runs, frequent.value), _triples(runs)
                triple = np.zeros(n + LONGEST, bool)
                triple[: len(triples)] = pair[: len(triples)] & pair[1 : len(triples) + 1] & (at_most(frequent.value, triples) > 0)
                first = np.flatnonzero(at_most(frequent.value, runs.hashes))
                words, at = runs.words(), runs.text[first]
                single = ~pair[first]
                alone = pa.table({"grp": groups.take(pa.array(at[single])), "run": words.take(pa.array(first[single]))}).group_by(["grp", "run"]).aggregate([([], "count_all")])
                yield from _as_rows(alone["grp"], alone["run"], pa.array(np.ones(len(alone), np.int32)), alone["count_all"])
                first, at = first[~single], at[~single]
                parts, alive, length = [], np.ones(len(first), bool), np.zeros(len(first), np.int32)
                for k, goes_on in enumerate([pair[first], triple[first], triple[first + 1], False]):
                    parts.append(words.take(pa.array(np.minimum(first + k, n - 1), mask=~alive)))
                    length += alive
                    alive = alive & goes_on
                run = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()), null_handling="skip")
                found = pa.table({"grp": groups.take(pa.array(at)), "run": run, "n_words": length})
                counted = found.group_by(["grp", "run", "n_words"]).aggregate([([], "count_all")])
                total = np.bincount(runs.text, minlength=len(groups))
                yield from _as_rows(counted["grp"], counted["run"], counted["n_words"], counted["count_all"])
                yield from _as_rows(groups, pa.nulls(len(groups), pa.string()), pa.array(np.zeros(len(groups), np.int32)), pa.array(total))

    return texts.mapInArrow(count, "grp string, run string, n_words int, times bigint").groupBy("grp", "run", "n_words").agg(F.sum("times").alias("times"))


def _as_rows(*columns: pa.Array | pa.ChunkedArray) -> list[pa.RecordBatch]:
    kinds = (pa.string(), pa.string(), pa.int32(), pa.int64())
    return pa.table([c.cast(k) for c, k in zip(columns, kinds, strict=True)], names=["grp", "run", "n_words", "times"]).to_batches()


def _part(words: str, start: int, length: int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _flows(edges: DataFrame, least: int, scratch: Scratch) -> DataFrame:
    """(grp, run, n_words, times) of all runs of one to four words that occur ``least`` times.

    The count of a node is the sum of the edges that leave it and of the runs that end in it.
    """
    longer = edges.where(F.col("n_words") == LONGEST)
    found = longer
    for n in range(LONGEST - 1, 0, -1):
        leaving = longer.select("grp", _part("words", 1, n).alias("run"), "times")
        ending = edges.where(F.col("n_words") == n).select("grp", "run", "times")
        flow = leaving.unionByName(ending).groupBy("grp", "run").agg(F.sum("times").alias("times"))
        longer = scratch.keep(flow.withColumns({"n_words": F.lit(n), "words": F.split("run", " ")}), "flow")
        found = found.unionByName(longer)
    return found.where(F.col("times") >= least)


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each phrase the counts ``l`` and ``r`` of its parts at the cut with the lowest score, and that score."""
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.select("grp", "run", F.col("times").alias("a"), "cut", _part("words", 1, F.col("cut")).alias("head"), F.array_join(F.slice("words", F.col("cut") + 1, F.lit(LONGEST)), " ").alias("rest"))
    l, r = (counts.select("grp", F.col("run").alias(part), F.col("times").alias(name)) for part, name in (("head", "l"), ("rest", "r")))
    both = cuts.join(l, ["grp", "head"]).join(r, ["grp", "rest"])
    wide = "decimal(20,0)"
    score = F.expr(f"(2000000 * cast(a as {wide})) div (cast(l as {wide}) + cast(r as {wide}))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    return both.groupBy("grp", "run", "a").agg(lowest).select("grp", "run", "a", "best.l", "best.r", "best.score")


def _first_rows(df: DataFrame, group: str, order: list[Column], limit: int) -> DataFrame:
    """The first rows of each group with their ``rank``; large groups are cut down in parts before they meet."""
    parts = Window.partitionBy(group, F.pmod(F.xxhash64("run"), F.lit(64))).orderBy(*order)
    few = df.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= limit)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long")).where(F.col("rank") <= limit)


def collocations(docs: DataFrame, text_col: str = "text", group_col: str = "lang", least: int = 30, merged_at: int = 80, limit: int = 2000, sketch_bits: int = 24) -> DataFrame:
    """The best phrases of two to four words in each group of documents.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and
    those into words at spaces and tabs.  ``n`` is the number of words of the
    group.  A phrase occurs ``a`` times within pieces, ``least`` times at least.  It is cut in
    two parts, occurring ``l`` and ``r`` times, where this gives the lowest ``score``,
    2,000,000 * a / (l + r) rounded down; of equal scores the earliest cut counts.
    A phrase that is part of a longer one at least ``merged_at`` per cent of the time
    is left out.  Phrases are ranked from 1 by score, then count, then text; ``limit`` stay.

    A null text is empty, a null group is ``und``.  Repeated rows count each time.
    ``sketch_bits`` sets the size of the table of frequent pairs that every task gets (one
    byte per entry).  It changes how much is shuffled but not the result.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(docs[group_col].cast("string"), F.lit("und")).alias("grp"), docs[text_col].alias("text"))
    edges = scratch.keep(_longest_runs(texts, least, sketch_bits), "edges").withColumn("words", F.split("run", " "))
    counts = scratch.keep(_flows(edges.where("n_words > 0"), least, scratch), "counts")
    phrases = counts.where("n_words > 1")
    inner = F.explode(F.array(_part("words", 1, F.col("n_words") - 1), _part("words", 2, F.col("n_words") - 1)))
    main = phrases.where("n_words > 2").select("grp", inner.alias("run"), "times").groupBy("grp", "run").agg(F.max("times").alias("onward"))
    own = phrases.join(main, ["grp", "run"], "left").where(F.coalesce(100 * F.col("onward").cast("decimal(20,0)") < merged_at * F.col("times").cast("decimal(20,0)"), F.lit(True)))
    totals = edges.where("n_words = 0").select("grp", F.col("times").alias("n"))
    ranked = _first_rows(_scored(own, counts), "grp", [F.desc("score"), F.desc("a"), F.asc("run")], limit)
    return ranked.join(totals, "grp").select(F.col("grp").alias(group_col), "rank", F.col("run").alias("phrase"), "a", "l", "r", "n", "score")
