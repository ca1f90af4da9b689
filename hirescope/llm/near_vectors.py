"""Near-duplicate embeddings: groups of vectors that point almost the same way.

Random hyperplanes cut the space; the sides a vector lies on give a short signature,
and vectors with equal signatures share a bucket.  Several independent tables of
buckets make it likely that two close vectors meet at least once.  Vectors that meet are
compared exactly, and links between them are followed to whole groups.

Comparing doesn't list pairs.  A bucket gives each of its vectors one link to the first
vector of its part of the bucket.  In a crowded bucket, vectors within half the
allowed angle of the bucket's centre are all close to each other, so they need no
comparison; the others are compared in blocks.  The same is done once more within each
group found, to count every vector's links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.components import connected_components
from hirescope.llm.scratch import Scratch

#: Vectors that are compared with each other at once; larger groups are cut into blocks of this size.
BLOCK_ROWS = 1024
_CELLS_AT_ONCE = 1 << 21


def table_sizes(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """(planes per table, tables) at which two vectors of this ``cosine`` meet with probability ``recall``.

    Planes grow with the logarithm of the table, so that buckets stay small.
    """
    planes = min(max(math.ceil(math.log2(max(rows, 1))) - 2, 4), 48)
    meet = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(1 - recall) / math.log1p(-meet))) if meet < 1 else 1


def _units(flat: np.ndarray, first: np.ndarray, dim: int) -> np.ndarray:
    """Vectors of length one in double precision; ``first`` holds where each starts in ``flat``."""
    x = flat[first[..., None] + np.arange(dim)].astype(np.float64)
    x /= np.abs(x).max(axis=-1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=-1, keepdims=True))


def _flat(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    return vectors.flatten().to_numpy(), np.cumsum(lengths) - lengths, lengths


def _buckets(planes: int, tables: int, seed: int) -> Column:
    """The bucket of a vector in every table."""

    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            flat, first, lengths = _flat(vectors)
            out = np.zeros((len(vectors), tables), np.int64)
            for dim in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == dim)
                normals = np.random.default_rng([seed, dim]).standard_normal((dim, tables * planes))
                above = (_units(flat, first[rows], dim) @ normals > 0).reshape(len(rows), tables, planes)
                out[rows] = above @ (1 << np.arange(planes)) * tables + np.arange(tables)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * tables, pa.int32()), pa.array(out.reshape(-1)))

    sign.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(sign, "array<bigint>")("vector")


def _compare(cells: pa.Table, cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within whole cells; cells of the same size are multiplied together."""
    cell = cells["cell"].combine_chunks().dictionary_encode().indices.to_numpy()
    ids, side = cells["id"].to_numpy(), cells["side"].to_numpy()
    flat, first, lengths = _flat(cells["vector"].combine_chunks())
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    sizes = np.diff(starts, append=len(cell))
    for size, dim in sorted(set(zip(sizes.tolist(), lengths[starts].tolist(), strict=True))):
        same = starts[(sizes == size) & (lengths[starts] == dim)]
        step = max(1, _CELLS_AT_ONCE // (size * max(size, dim)))
        for at in range(0, len(same), step):
            rows = same[at : at + step, None] + np.arange(size)
            x, s = _units(flat, first[rows], dim), side[rows]
            close = (x @ x.transpose(0, 2, 1) >= cosine) & ((s[:, :, None] != s[:, None, :]) | (s[:, None, :] == 2))
            close[:, np.arange(size), np.arange(size)] = False
            root = np.broadcast_to(np.arange(size), rows.shape)
            while True:
                lower = np.minimum(root, np.where(close, root[:, None, :], size).min(axis=2))
                if (lower == root).all():
                    break
                root = lower
            links = close.sum(axis=2)
            found = links > 0
            near = np.take_along_axis(ids[rows], root, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows][found]), pa.array(near[found]), pa.array(links[found])], names=["id", "near", "links"])


def _in_cells(cells: DataFrame, cosine: float) -> DataFrame:
    """(id, near, links) per vector and cell: its links there, and the first vector they lead to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["cell"][-1]
            of_last = np.flatnonzero(pc.equal(batch["cell"], last).to_numpy(zero_copy_only=False))[0]
            if of_last or (held and held[-1]["cell"][-1] != last):
                yield from _compare(pa.Table.from_batches([*held, batch.slice(0, of_last)]), cosine)
                held = []
            held.append(batch.slice(of_last))
        if held:
            yield from _compare(pa.Table.from_batches(held), cosine)

    dealt = cells.select("cell", "side", "id", "vector").repartition("cell").sortWithinPartitions("cell", "id")
    return dealt.mapInArrow(compare, "id bigint, near bigint, links bigint")


def _large_groups(members: DataFrame, cosine: float, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """The links that a centre proves, and the cells in which the rest is compared."""
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    units = members.withColumn("unit", F.transform("vector", lambda x: x.cast("double") / size))
    centres = scratch.keep(units.groupBy("grp").agg(vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("centre")), "centres")

    def dot(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    inner = dot("unit", "centre") >= (math.sqrt((1 + cosine) / 2) + 1e-9) * F.sqrt(dot("centre", "centre"))
    marked = scratch.keep(units.join(centres, "grp").select("grp", "id", "vector", inner.alias("inner")), "marked")
    parts = marked.groupBy("grp").agg(
        F.count_if("inner").alias("n_inner"),
        F.ceil(F.count_if("inner") / BLOCK_ROWS).alias("inner_parts"),
        F.ceil(F.count_if(~F.col("inner")) / BLOCK_ROWS).alias("outer_parts"),
        F.min(F.when(F.col("inner"), F.col("id"))).alias("near"),
    )
    placed = marked.join(scratch.keep(parts, "parts"), "grp")
    proven = placed.where("inner").select("id", "near", (F.col("n_inner") - 1).alias("links"))

    def numbered(n: str) -> Column:
        return F.when(F.col(n) > 0, F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).otherwise(F.array().cast("array<bigint>"))

    def cell(a: Column, b: Column, inner: bool, side: Column) -> Column:
        return F.struct(F.to_json(F.struct("grp", a.alias("a"), b.alias("b"), F.lit(inner).alias("inner"))).alias("cell"), side.cast("int").alias("side"))

    part = F.pmod(F.xxhash64("id"), F.when(F.col("inner"), F.col("inner_parts")).otherwise(F.col("outer_parts")))
    placed = placed.withColumn("part", part)
    own = F.col("part")
    among_outer = F.transform(numbered("outer_parts"), lambda p: cell(F.least(p, own), F.greatest(p, own), False, F.when(p == own, 2).otherwise((own > p).cast("int"))))
    to_inner = F.transform(numbered("inner_parts"), lambda p: cell(own, p, True, F.lit(0)))
    to_outer = F.transform(numbered("outer_parts"), lambda p: cell(p, own, True, F.lit(1)))
    cells = placed.select("id", "vector", F.explode(F.when(F.col("inner"), to_outer).otherwise(F.concat(among_outer, to_inner))).alias("c"))
    return proven, cells.select("c.cell", "c.side", "id", "vector")


def _links(members: DataFrame, cosine: float, scratch: Scratch) -> DataFrame:
    """(id, near, links) from comparing the members of each ``grp``, which has ``n`` rows; rows of an id add up."""
    small = members.where(F.col("n") <= BLOCK_ROWS).select(F.to_json(F.struct("grp")).alias("cell"), F.lit(2).alias("side"), "id", "vector")
    large = members.where(F.col("n") > BLOCK_ROWS)
    if large.isEmpty():
        return _in_cells(small, cosine)
    proven, cells = _large_groups(large, cosine, scratch)
    return _in_cells(small.unionByName(cells), cosine).unionByName(proven)


def near_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str | None = "label", recall: float = 0.99, seed: int = 0) -> DataFrame:
    """Group vectors that are linked by a cosine of at least ``cosine``.

    With a ``label_col`` only vectors with equal labels are compared.  Two vectors of exactly
    that cosine meet with probability ``recall``, closer ones more often; every link is
    checked in double precision.  Returns one row per input row: the id, ``n_links`` (vectors linked
    to it), ``group_id`` (the smallest id that links lead to, its own included).

    Vectors that are null, empty, all zero or hold a null or infinite component, and those
    without a label or of another length, are linked with nothing.  An id stands for one vector: of
    rows repeated with an id the smallest vector counts.  Rows without an id get null for both.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    label = F.lit(0) if label_col is None else F.col(label_col)
    infinite = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = label.isNotNull() & F.col(id_col).isNotNull() & ~infinite & F.exists(vector_col, lambda x: x != 0)
    usable = vectors.where(valid).select(F.col(id_col).cast("long").alias("id"), F.struct(label.alias("label"), F.size(vector_col).alias("dim")).alias("kind"), F.col(vector_col).alias("vector"))
    one_each = scratch.keep(usable.groupBy("id").agg(F.min(F.struct("kind", "vector")).alias("v")).select("id", "v.*"), "vectors")
    planes, tables = table_sizes(one_each.count(), cosine, recall)

    met = scratch.keep(one_each.select("id", "kind", F.explode(_buckets(planes, tables, seed)).alias("bucket")), "buckets")
    shared = met.groupBy("kind", "bucket").agg(F.count("*").alias("n"), F.min("id").alias("least"), F.max("id").alias("most"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("ids"))
    # The same vectors often meet in several tables; one of these buckets is enough.
    chosen = scratch.keep(shared.where("n > 1").groupBy("kind", "n", "least", "most", "ids").agg(F.min("bucket").alias("bucket")).select("kind", "bucket", "n"), "shared")
    members = met.join(chosen, ["kind", "bucket"]).select("id", F.struct("kind", "bucket").alias("grp"), "n").join(one_each.select("id", "vector"), "id")
    links = scratch.keep(_links(members, cosine, scratch).where("id <> near").select(F.col("id").alias("a"), F.col("near").alias("b")).distinct(), "links")

    groups = scratch.keep(connected_components(links, scratch), "groups")
    sizes = groups.groupBy(F.col("root").alias("grp")).agg(F.count("*").alias("n"))
    members = groups.select(F.col("node").alias("id"), F.col("root").alias("grp")).join(sizes, "grp").join(one_each.select("id", "vector"), "id")
    counts = _links(members, cosine, scratch).groupBy("id").agg(F.sum("links").alias("links"))
    named = scratch.keep(groups.select(F.col("node").alias("id"), F.col("root").alias("grp")).join(counts, "id"), "named")
    every = vectors.select(F.col(id_col), F.col(id_col).cast("long").alias("id"))
    return every.join(named, "id", "left").select(id_col, F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).cast("long").alias("n_links"), F.coalesce("grp", "id").alias("group_id"))
