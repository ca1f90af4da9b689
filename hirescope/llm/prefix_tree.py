"""Conversations as a tree of shared beginnings.

Every distinct sequence of first turns is a node.  Most turns of a corpus occur in one
conversation only, and nothing about them needs another row.  A count-min sketch over
the digests of all beginnings proves which ones are alone: those tails become nodes where
they are.  Only beginnings that may be shared are shuffled and grouped exactly.

What a node says about the nodes below it is added up along conversations, not
by walking the tree: each node is counted by the conversation with the smallest id
among its members, and each conversation passes its sums to all nodes it goes through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.scratch import Scratch
from hirescope.llm.sketch import at_most, count_min

#: A beginning with more than this part of all rows is joined by broadcast; there can't be more such than its inverse.
HOT_SHARE = 1 / 20_000
_ROOT = b"\0" * 16


def _beginnings(turns: DataFrame) -> DataFrame:
    """(conv, depth, digest, parent, size, last) for every turn; ``digest`` stands for the conversation up to it."""
    along = Window.partitionBy("conv").orderBy("turn", "role", "text")
    placed = turns.select("conv", F.row_number().over(along).alias("depth"), "role", "text", F.lead(F.lit(False), 1, True).over(along).alias("last"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = _ROOT
        for batch in batches:
            digests, parents = [], []
            for depth, role, text in zip(*(batch.column(c).to_pylist() for c in ("depth", "role", "text")), strict=True):
                parent = _ROOT if depth == 1 else digest
                role, text = role.encode(), text.encode()
                digest = hashlib.blake2b(b"%b%d:%b%b" % (parent, len(role), role, text), digest_size=16).digest()
                digests.append(digest)
                parents.append(parent)
            columns = [batch.column("conv"), batch.column("depth"), pa.array(digests, pa.binary()), pa.array(parents, pa.binary()), pc.binary_length(batch.column("text")).cast("int64"), batch.column("last")]
            yield pa.RecordBatch.from_arrays(columns, names=["conv", "depth", "digest", "parent", "size", "last"])

    return placed.mapInArrow(chain, "conv bigint, depth int, digest binary, parent binary, size bigint, last boolean")


def _hashes(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64)[::2]


def _marked_alone(rows: DataFrame, sketch_bits: int) -> DataFrame:
    """Add ``alone``: whether the sketch proves that no other conversation begins like this."""

    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield _hashes(batch.column(0))

    sketch = rows.sparkSession.sparkContext.broadcast(count_min(rows.select("digest"), hashes_of, 2, sketch_bits))

    def alone(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for digests in batches:
            yield pa.array(at_most(sketch.value, _hashes(digests)) == 1)

    alone.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return rows.withColumn("alone", F.arrow_udf(alone, "boolean").asNondeterministic()("digest"))


def _with_nodes(rows: DataFrame, nodes: DataFrame, n_rows: int) -> DataFrame:
    """Join rows to their nodes; the few nodes with very many rows are sent to the rows instead."""
    often = nodes.where(F.col("n_convs") > HOT_SHARE * n_rows)
    rest = nodes.where(F.col("n_convs") <= HOT_SHARE * n_rows)
    hot = rows.join(F.broadcast(often), "digest")
    return hot.unionByName(rows.join(F.broadcast(often.select("digest")), "digest", "left_anti").join(rest, "digest"))


def _id_lists_sha256(ends: DataFrame) -> DataFrame:
    """(digest, ends_sha256): the hash of each node's sorted ids, read one after the other however many there are."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([running.hexdigest()])], names=["digest", "ends_sha256"])

        for batch in batches:
            for digest, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest == last:
                    running.update(b",%d" % conv)
                    continue
                if last is not None:
                    yield result()
                last, running = digest, hashlib.sha256(b"%d" % conv)
        if last is not None:
            yield result()

    dealt = ends.select("digest", "conv").repartition("digest").sortWithinPartitions("digest", "conv")
    return dealt.mapInArrow(fold, "digest binary, ends_sha256 string")


def _id_sha256(conv: Column) -> Column:
    return F.sha2(conv.cast("string").cast("binary"), 256)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", sketch_bits: int = 22) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` holds one row per turn, ordered by ``turn_col`` (null first, ties by
    role and text); a null role or text counts as empty.  Repeated rows are turns of
    their own.  Rows with a null id are left out.  ``conversations`` may name ids
    that have no turns.  Without any conversation the result is empty.

    Returns ``conv_id`` (the smallest id that begins so), ``depth`` (turns),
    ``parent_conv_id`` (that of the sequence without its last turn), ``n_convs``,
    ``n_children`` (sequences one turn longer), ``n_leaves`` (those in the subtree that nothing
    continues), ``saved_tokens`` (bytes of text that needn't be processed again, summed over the
    subtree) and ``ends_sha256`` (hash of the ids that end here, ascending, joined by commas).

    ``sketch_bits`` sets the size of the sketch and with it how much is shuffled, not the result.
    """
    scratch = Scratch(turns.sparkSession, "prefix-tree")
    empty = F.lit("")
    clean = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, empty).alias("role"), F.coalesce(text_col, empty).alias("text"))
    rows = scratch.keep(_beginnings(clean), "beginnings")
    rows = scratch.keep(_marked_alone(rows, sketch_bits), "marked")

    # The first turn that is proven alone starts a conversation's tail.
    own = rows.groupBy("conv").agg(F.max("depth").alias("length"), F.min(F.when(F.col("alone"), F.col("depth"))).alias("tail"))
    if conversations is not None:
        named = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv")).distinct()
        own = named.join(own, "conv", "full").fillna(0, ["length"])
    own = scratch.keep(own, "conversations")
    placed = rows.drop("alone").join(own, "conv")
    in_tail = F.coalesce(F.col("depth") >= F.col("tail"), F.lit(False))

    root = own.select("conv", F.lit(0).alias("depth"), F.lit(_ROOT).alias("digest"), F.lit(0).cast("long").alias("size"), (F.col("length") == 0).alias("last"), "length", "tail")
    heads = scratch.keep(placed.where(~in_tail).drop("parent").unionByName(root), "heads")
    nodes = scratch.keep(heads.groupBy("digest").agg(F.count("*").alias("n_convs"), F.min("conv").alias("first")), "nodes")

    # Along each conversation: what it is the first to bring to its nodes.
    along = Window.partitionBy("conv").orderBy("depth")
    below = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    mine = F.col("conv") == F.col("first")
    joined = _with_nodes(heads, nodes, heads.count())
    seen = joined.select(
        "*",
        F.lag("first").over(along).alias("parent"),
        F.coalesce(F.lead(mine).over(along), F.col("length") > F.col("depth")).cast("long").alias("child"),
        F.sum(F.when(mine, (F.col("n_convs") - 1) * F.col("size")).otherwise(0)).over(below).alias("saved"),
    )
    seen = scratch.keep(seen, "seen")
    sums = seen.groupBy("digest", "depth").agg(
        F.min("first").alias("conv_id"),
        F.min("parent").alias("parent_conv_id"),
        F.min("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("saved").alias("saved_tokens"),
    )
    sums = scratch.keep(sums, "sums")

    # A node without children is the leaf of its first member, whose whole way it counts for.
    leaves = sums.where("n_children = 0").select(F.col("conv_id").alias("conv"), F.lit(True).alias("leaf"))
    ending = own.join(leaves, "conv", "left").where(F.col("leaf") | F.col("tail").isNotNull()).select("conv")
    n_leaves = heads.select("digest", "conv").join(ending, "conv").groupBy("digest").agg(F.count("*").alias("n_leaves"))
    ends = _id_lists_sha256(heads.where("last"))
    shared = sums.join(n_leaves, "digest", "left").join(ends, "digest", "left")

    no_ids = F.sha2(F.lit(b""), 256)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    shared = shared.select(*(F.col(c).cast("long").alias(c) for c in columns), F.coalesce("ends_sha256", no_ids).alias("ends_sha256"))

    # In a tail every node has one member and, but for the last, one child; only its first node's parent may be another's.
    firsts = seen.where(F.col("tail") == F.col("depth") + 1).select("conv", F.col("first").alias("above"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    starts = placed.where("depth = tail").join(firsts, "conv")
    deeper = placed.where("depth > tail").withColumn("above", F.col("conv"))
    tails = starts.unionByName(deeper).select(
        F.col("conv").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        F.col("above").alias("parent_conv_id"),
        one.alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"),
        one.alias("n_leaves"),
        none.alias("saved_tokens"),
        F.when(F.col("last"), _id_sha256(F.col("conv"))).otherwise(no_ids).alias("ends_sha256"),
    )
    return shared.unionByName(tails)
