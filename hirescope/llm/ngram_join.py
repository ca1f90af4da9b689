"""Similarity join on word n-grams: which documents share nearly all of them.

The overlap of every two documents is an entry of the product of the sparse
document-by-n-gram matrix with itself.  Spark computes that product in blocks
of n-grams, and only where it can matter:

* Each document enters with its rarest n-grams only, just as many as it takes
  for two similar documents to share at least one of them.
* The overlaps that the blocks add up for a pair must reach what the sizes of
  the two documents demand, or the pair is discarded.
* What is left is compared in full.

Documents with equal n-gram sets are one row of the matrix.  An n-gram that
very many rows have doesn't emit all their pairs: its rows are compared with
one of them, and then only rows that this didn't connect with the others.

That settles the groups.  As similar documents are always in one group, their links
are counted group by group, in blocks of a bounded number of n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.components import connected_components
from hirescope.llm.scratch import Scratch
from hirescope.llm.words import BLANK_SEPARATED, mix, ngrams, slices, split_words

#: N-grams known as frequent, at most: they only decide which n-grams count as rare.
FREQUENT_LIMIT = 250_000
#: Rows that an n-gram may have for all of its pairs to be counted; beyond, see above.
PAIRED_ROWS = 32
#: N-grams in a block of sets whose links are counted together; a set counts as 256 at least.
BLOCK_NGRAMS = 1 << 18
#: Bits of the filter that keeps texts without a possible partner from being moved.
FILTER_BITS = 1 << 26

_FEATURES = "struct<size:int,set_id:bigint,rare:array<bigint>>"


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-grams of each text."""
    for part in _sets_by_slice(texts, n):
        yield from part


def _sets_by_slice(texts: pa.Array, n: int) -> Iterator[list[np.ndarray]]:
    """``_sets`` for a slice of the texts at a time.

    N-grams take more memory than their texts, both here and where Spark reads them, so
    columns of n-grams are handed over slice by slice.
    """
    for part in slices(texts):
        yield [np.unique(grams) for grams in ngrams(split_words(part, BLANK_SEPARATED), n)]


def _set_id(grams: np.ndarray) -> int:
    folded = np.array([np.bitwise_xor.reduce(mix(grams + np.uint64(1))), grams.sum(dtype=np.uint64) + np.uint64(len(grams))], dtype=np.uint64)
    return int(mix(folded[:1] * np.uint64(3) + mix(folded[1:])).view(np.int64)[0])


def frequent_ngrams(texts: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted n-grams that many texts have, with counts; at most ``FREQUENT_LIMIT``.

    Every task counts all its texts and reports what at least three of them share.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = np.concatenate([np.zeros(0, np.uint64), *_sets(batch.column(0), n)])
            grams.sort()
            # Of each n-gram all but its first two places; most n-grams have none, so little is copied.
            often, further = np.unique(grams[2:][grams[2:] == grams[:-2]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(further + 2)], names=["gram", "times"])

    counted = texts.mapInArrow(count, "gram bigint, times bigint").groupBy("gram").agg(F.sum("times").alias("times"))
    top = counted.orderBy(F.desc("times"), "gram").limit(FREQUENT_LIMIT).toArrow()
    grams = top["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], top["times"].to_numpy()[order]


def _rare_part(grams: np.ndarray, often: np.ndarray, times: np.ndarray, percent: int) -> np.ndarray:
    """The rarest n-grams of a set, one more than a similar set may lack."""
    wanted = len(grams) - -(-percent * len(grams) // 100) + 1
    if not len(often):
        return grams[:wanted]
    at = np.searchsorted(often, grams)
    at[at == len(often)] = 0
    known = np.where(often[at] == grams, times[at], 0)
    return grams[np.argsort(known, kind="stable")[:wanted]]


def _features(docs: DataFrame, n: int, percent: int) -> Column:
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_ngrams(docs.select("text"), n))

    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        often, times = frequent.value
        for sets in (part for texts in batches for part in _sets_by_slice(texts, n)):
            sizes, ids, rare = [], [], []
            for grams in sets:
                sizes.append(len(grams))
                ids.append(_set_id(grams) if len(grams) else None)
                rare.append(_rare_part(grams, often, times, percent) if len(grams) else grams)
            ends = np.cumsum([0, *map(len, rare)])
            flat = np.concatenate([np.zeros(0, np.uint64), *rare]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(ids, pa.int64()), lists], names=["size", "set_id", "rare"])

    describe.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(describe, _FEATURES).asNondeterministic()("text")


def _whole_sets(n: int):
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in (part for texts in batches for part in _sets_by_slice(texts, n)):
            ends = np.cumsum([0, *map(len, sets)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))
            yield pa.StructArray.from_arrays([pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()), lists], names=["set_id", "grams"])

    describe.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(describe, "struct<set_id:bigint,grams:array<bigint>>").asNondeterministic()


def _least_overlap(percent: int) -> Column:
    """The overlap that two sets of sizes ``a_size`` and ``b_size`` need to be similar."""
    return F.ceil(percent * (F.col("a_size") + F.col("b_size")) / (100 + percent) - 1e-9)


def _sizes_fit(percent: int) -> Column:
    return 100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size")


def _side(rows: DataFrame, side: str) -> DataFrame:
    return rows.select("gram", *(F.col(c).alias(f"{side}_{c}") for c in ("set_id", "size", "place", "rank", "crowded")))


def _shared_ngrams(sets: DataFrame) -> DataFrame:
    """The rare n-grams that at least two sets have, with the number of their sets.

    ``place`` counts how many rarer n-grams the set has; ``rank`` orders the sets
    of an n-gram by it.
    """
    by_gram = Window.partitionBy("gram")
    entries = sets.select("set_id", "size", F.posexplode("rare").alias("place", "gram"))
    return entries.select(
        "*",
        F.row_number().over(by_gram.orderBy("place", "set_id")).alias("rank"),
        F.count("*").over(by_gram).alias("n_sets"),
    ).where("n_sets > 1")


def _counted_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs whose overlap on rare n-grams lets their sizes be similar enough."""
    few = shared.where(F.col("n_sets") <= PAIRED_ROWS)
    pairs = _side(few, "a").join(_side(few, "b"), "gram").where("a_rank < b_rank").where(_sizes_fit(percent))
    pairs = pairs.select(
        F.least("a_set_id", "b_set_id").alias("a"),
        F.greatest("a_set_id", "b_set_id").alias("b"),
        F.least("a_crowded", "b_crowded").alias("uncounted"),
        F.greatest("a_size", "b_size").alias("a_size"),
        F.least("a_size", "b_size").alias("b_size"),
    )
    overlap = pairs.groupBy("a", "b", "a_size", "b_size", "uncounted").agg(F.count("*").alias("counted"))
    beyond = F.ceil(percent * F.col("a_size") / 100 - 1e-9) - 1  # n-grams of the larger set that don't count as rare
    return overlap.where(F.col("counted") + F.col("uncounted") + beyond >= _least_overlap(percent)).select("a", "b")


def _crowd_pairs(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs within n-grams that many sets have, for the chosen rows on the left."""
    pairs = _side(left, "a").join(_side(right, "b"), "gram").where("a_set_id <> b_set_id").where(_sizes_fit(percent))
    reach = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    return pairs.where(reach >= _least_overlap(percent)).select(F.least("a_set_id", "b_set_id").alias("a"), F.greatest("a_set_id", "b_set_id").alias("b")).distinct()


def _may_be_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with an ``id`` that ``ids`` has, and few others.

    The filter has one bit per hash value, so its size is fixed.  When very many ids fill
    it, it lets more rows through than it need, but never holds back a right one.  Spark
    looks the bits up itself: a second Python worker per task would need memory of its own.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    word, bit = F.floor(place / 64), (place % 64).cast("int")
    bits = F.bit_or(F.expr("shiftleft(1L, bit)"))
    held = ids.select(word.alias("_word"), bit.alias("bit")).groupBy("_word").agg(bits.alias("_bits"))
    return rows.join(F.broadcast(held), word == F.col("_word")).where(F.getbit("_bits", bit) == 1).select(*rows.columns)


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, n: int, percent: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """The pairs that are similar when all their n-grams are compared, and the n-grams of all sets in ``pairs``."""
    nodes = scratch.keep(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets.select("set_id", "id"), "set_id"), "nodes")
    texts = _may_be_among(docs, nodes).join(nodes, "id").select("set_id", _whole_sets(n)("text").alias("s"))
    # An id may come with several texts, of which only one has the set that was asked for.
    whole = scratch.keep(texts.where("set_id = s.set_id").select("set_id", "s.grams").dropDuplicates(["set_id"]), "whole")
    a, b = (whole.select(F.col("set_id").alias(c), F.col("grams").alias(f"{c}_grams")) for c in ("a", "b"))
    common = F.size(F.array_intersect("a_grams", "b_grams"))
    union = F.size("a_grams") + F.size("b_grams") - common
    return scratch.keep(pairs.join(a, "a").join(b, "b").where(100 * common >= percent * union).select("a", "b"), "similar"), whole


def _with_cells(members: DataFrame, percent: int) -> DataFrame:
    """Each set once for every cell (two blocks of its group, or one with itself) it is compared in.

    Blocks hold sets of about the same size, so that similar ones are in the same or
    the next ``band`` of sizes; bands of many n-grams are dealt out to several blocks.
    ``side`` is 0 or 1 for the two blocks of a cell and 2 if it has only one.
    """
    weight = F.greatest("size", F.lit(256)).cast("long")
    band = F.floor(F.log("size") / (max(math.log(100 / percent), 1e-6) * (1 + 1e-9)))
    bands = members.groupBy("root", band.alias("band")).agg(F.sum(weight).alias("held"))
    parts = F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("held") / BLOCK_NGRAMS).alias("parts"))))
    groups = bands.groupBy("root").agg(F.sum("held").alias("held"), parts.alias("parts"))
    placed = members.join(groups, "root").withColumn("band", band)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")[F.col("band")]))

    def cells(other: Column, side) -> Column:
        def cell(part: Column) -> Column:
            ends = [F.struct(F.col("band").alias("band"), F.col("part").alias("part")), F.struct(other.alias("band"), part.alias("part"))]
            return F.struct(F.array_sort(F.array(*ends)).alias("blocks"), side(part).alias("side"))

        there = F.coalesce(F.try_element_at("parts", other), F.lit(0).cast("long"))
        return F.when(there > 0, F.transform(F.sequence(F.lit(0).cast("long"), there - 1), cell)).otherwise(F.array())

    own = cells(F.col("band"), lambda part: F.when(part == F.col("part"), 2).otherwise((part < F.col("part")).cast("int")))
    split = F.concat(own, cells(F.col("band") + 1, lambda _: F.lit(0)), cells(F.col("band") - 1, lambda _: F.lit(1)))
    single = F.array(F.struct(F.array().cast("array<struct<band:bigint,part:bigint>>").alias("blocks"), F.lit(2).alias("side")))
    chosen = F.when(F.col("held") > BLOCK_NGRAMS, split).otherwise(single)
    return placed.select("set_id", "copies", "root", F.explode(chosen).alias("c")).select("set_id", "copies", "c.side", F.to_json(F.struct("root", "c.blocks")).alias("cell"))


def _linked_copies(side: np.ndarray, copies: np.ndarray, sizes: np.ndarray, grams: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a cell, the copies of all similar sets on the other side."""
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    linked = np.zeros(len(side), np.int64)
    if not len(left) or not len(right) or len(side) < 2:
        return linked
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = times > 1
    row, column = (x[shared[column]] for x in (np.repeat(np.arange(len(side)), sizes), (np.cumsum(shared) - 1)[column]))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(side), min(4096, int(shared.sum()) - start)), np.float32)
        has[row[part], column[part] - start] = 1
        common += has[left] @ has[right].T
    common = common.astype(np.int64)
    similar = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
    if side[0] == 2:
        np.fill_diagonal(similar, False)
        return similar @ copies
    linked[left], linked[right] = similar @ copies[right], copies[left] @ similar
    return linked


def _link_counts(members: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """(set_id, linked): how many documents have another, similar set; ``members`` are the sets of all groups."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(pieces: list[pa.RecordBatch]) -> pa.RecordBatch:
            cell = pa.Table.from_batches(pieces).combine_chunks()
            side, copies = cell["side"].to_numpy(), cell["copies"].to_numpy()
            grams = cell["grams"].combine_chunks()
            linked = _linked_copies(side, copies, grams.value_lengths().to_numpy().astype(np.int64), grams.flatten().to_numpy(), percent)
            return pa.RecordBatch.from_arrays([cell["set_id"].combine_chunks(), pa.array(linked)], names=["set_id", "linked"])

        held, last = [], None
        for batch in batches:
            names = batch.column("cell").to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)]
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                if start == end:
                    continue
                if held and names[start] != last:
                    yield counted(held)
                    held = []
                held.append(batch.slice(start, end - start))
                last = names[start]
        if held:
            yield counted(held)

    cells = whole.dropDuplicates(["set_id"]).join(_with_cells(members, percent), "set_id")
    dealt = cells.select("cell", "side", "set_id", "copies", "grams").repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(count, "set_id bigint, linked bigint").groupBy("set_id").agg(F.sum("linked").alias("linked"))


def ngram_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", count_links: bool = False) -> DataFrame:
    """Group documents that are linked by similar sets of word n-grams.

    Two documents are linked when the n-grams they share are at least
    ``percent`` hundredths of those that either has.  Returns one row per input
    row: the id, ``n_ngrams`` (size of its set) and ``group_id`` (the smallest id
    that links lead to, its own included).  With ``count_links`` also ``n_links``, the
    number of other rows with an id that the row is linked to (null for a row without one).

    Words lie between white space, A-Z lower-cased; a text of fewer than ``n``
    words is one n-gram.  A null, empty or blank text has no n-grams and stays
    alone.  Rows without an id get a null group.  Repeated ids count as rows of
    their own.
    """
    return _grouped(docs, n, percent, id_col, text_col, count_links).drop("set_id")


def _grouped(docs: DataFrame, n: int, percent: int, id_col: str, text_col: str, count_links: bool) -> DataFrame:
    """``ngram_groups`` with the ``set_id`` of each row's n-grams."""
    scratch = Scratch(docs.sparkSession, "ngram-join")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = scratch.keep(docs.select("id", _features(docs, n, percent).alias("f")).select("id", "f.*"), "described")
    with_id = described.where("id is not null and set_id is not null")
    sets = with_id.groupBy("set_id").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("rare").alias("rare"))

    shared = scratch.keep(_shared_ngrams(sets), "shared")
    crowded = shared.where(F.col("n_sets") > PAIRED_ROWS).groupBy("set_id").agg(F.count("*").alias("crowded"))
    shared = shared.join(crowded, "set_id", "left").fillna(0, ["crowded"])
    crowds = shared.where(F.col("n_sets") > PAIRED_ROWS)
    ids = scratch.keep(with_id.groupBy("set_id").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.count("*").alias("copies")), "ids")

    pairs = _counted_pairs(shared, percent).unionByName(_crowd_pairs(crowds.where("rank = 1"), crowds, percent)).distinct()
    links, whole = _confirmed(scratch.keep(pairs, "pairs"), ids, docs, n, percent, scratch)
    if not count_links:
        scratch.drop(whole)
    roots = connected_components(links, scratch)

    # Rows of crowded n-grams that the first row didn't connect may still be similar to others.
    placed = crowds.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    first = placed.where("rank = 1").select("gram", F.col("root").alias("first_root"))
    apart = placed.join(first, "gram").where("root <> first_root").drop("first_root")
    more = scratch.keep(_crowd_pairs(apart, crowds, percent).join(pairs, ["a", "b"], "left_anti"), "pairs")
    if not more.isEmpty():
        more_links, more_whole = _confirmed(more, ids, docs, n, percent, scratch)
        roots = connected_components(links.unionByName(more_links), scratch)
        if count_links:
            whole = whole.unionByName(more_whole)
        else:
            scratch.drop(more_whole)

    linked = roots.join(ids, roots.node == ids.set_id)
    group = linked.groupBy("root").agg(F.min("id").alias("group_id"))
    named = ids.join(linked.select("set_id", "root").join(group, "root"), "set_id", "left").select("set_id", "copies", F.coalesce("group_id", "id").alias("group_id"))
    if count_links:
        counts = _link_counts(linked.select("set_id", "root", "size", "copies"), whole, percent)
        named = named.join(counts, "set_id", "left").withColumn("n_links", F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).drop("linked")
    named = named.drop("copies")
    # Written first, so that the join below is a plain one whose hot sets Spark can split.
    result = described.join(scratch.keep(named, "named"), "set_id", "left")
    alone = F.when(F.col("set_id").isNull(), F.col("id"))
    return result.select(
        F.col("id").alias(id_col),
        F.col("size").cast("long").alias("n_ngrams"),
        F.when(F.col("id").isNotNull(), F.coalesce("group_id", alone)).alias("group_id"),
        *([F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).alias("n_links")] if count_links else []),
        "set_id",
    )


def one_per_group(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of every group of ``ngram_groups``; columns stay as they are.

    Of rows repeated with the same id and text one stays; an id's other texts stay
    unless they are in the group of a smaller id.  Rows without an id and documents
    without words all stay.
    """
    scratch = Scratch(docs.sparkSession, "one-per-group")
    groups = scratch.keep(_grouped(docs, n, percent, id_col, text_col, False).withColumnRenamed(id_col, "id"), "groups").where("id is not null")
    by_id = groups.groupBy("id").agg(F.bool_or(F.col("id") == F.col("group_id")).alias("stays"), F.count("*").alias("times"))
    others = scratch.keep(by_id.where("not stays").select(F.col("id").alias(id_col)), "others")
    repeated = scratch.keep(by_id.where("stays and times > 1").select("id"), "repeated")
    left = docs.join(others, id_col, "left_anti")
    if not repeated.isEmpty():
        again = repeated.withColumnRenamed("id", id_col)
        twice = left.join(again, id_col, "left_semi").dropDuplicates([id_col, text_col])
        gone = groups.where("id <> group_id").join(repeated, "id", "left_semi").select("id", "set_id").distinct()
        known = twice.select(F.struct(*(twice[c] for c in docs.columns)).alias("row"), twice[id_col].alias("id"), _whole_sets(n)(twice[text_col])["set_id"].alias("set_id"))
        left = left.join(again, id_col, "left_anti").select(*docs.columns).unionByName(known.join(gone, ["id", "set_id"], "left_anti").select("row.*"))
    return left.select(*docs.columns)
