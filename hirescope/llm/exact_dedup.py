"""Exact duplicates by naming blocks of text, without trusting a hash.

The texts of a batch are cut into blocks of eight bytes.  Each distinct block gets
an integer name; distinct pairs of neighbouring names get names for twice the
length, and so on until one name stands for a whole text.  Two texts
of equal length have the same name exactly if they are equal.

Tasks name the texts of their own batches first, so that copies in a batch become
one.  The distinct texts that are left meet by a hash of the whole text, and are
named again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.scratch import Scratch
from hirescope.llm.words import raw_bytes, slices

_BLOCK = 8


def _blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of 8-byte integers, the last one filled up with zeros; and how many each has."""
    padded = b"".join([part for t in texts for part in (t, bytes(-len(t) % _BLOCK))])
    return np.frombuffer(padded, dtype=np.uint64), np.array([-(-len(t) // _BLOCK) for t in texts], dtype=np.int64)


def _names(blocks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One name per text; texts with the same number of blocks share it exactly if they are equal."""
    final = np.zeros(len(counts), dtype=np.int64)
    text, names = np.arange(len(counts)), blocks
    text, counts = text[counts > 0], counts[counts > 0]
    while len(text):
        # A dictionary numbers distinct values without sorting them.
        names = pa.array(names).dictionary_encode().indices.to_numpy().astype(np.uint64) + np.uint64(1)
        first = np.concatenate([[0], np.cumsum(counts)])
        done = counts == 1
        final[text[done]] = names[first[:-1][done]]
        names = names[np.repeat(~done, counts)]
        text, counts = text[~done], counts[~done]
        # An odd row of names gets a 0, which is no name, as its last neighbour.
        halves = (counts + 1) // 2
        even = np.zeros(2 * halves.sum(), dtype=np.uint64)
        begins = np.concatenate([[0], np.cumsum(halves)[:-1]]) * 2 if len(halves) else halves
        even[np.arange(len(names)) + np.repeat(begins - np.cumsum(counts) + counts, counts)] = names
        names, counts = (even[::2] << np.uint64(32)) | even[1::2], halves
    return final


def name_texts(texts: list[bytes], keys: np.ndarray) -> np.ndarray:
    """For each text the index of the first text equal to it.

    Equal texts must have equal keys.  Only texts that share theirs with another one are named.
    """
    same_as = np.arange(len(texts))
    _, group, often = np.unique(keys, return_inverse=True, return_counts=True)
    unclear = np.flatnonzero(often[group] > 1)
    if len(unclear):
        shared = [texts[i] for i in unclear]
        names = _names(*_blocks(shared))
        _, leader, own = np.unique(np.stack([[len(t) for t in shared], names]), axis=1, return_index=True, return_inverse=True)
        same_as[unclear] = unclear[leader[own.ravel()]]
    return same_as


def _name_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows; give each the number of its batch's first equal text, and that one its text and key."""
    row = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
    for batch in batches:
        done = 0
        for part in slices(batch.column("text"), 16 << 20):
            held, at = raw_bytes(part)
            low, ends = held.tobytes().lower(), at.tolist()
            texts = [low[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            hashes = [hashlib.sha256(t) for t in texts]
            key = np.frombuffer(b"".join([h.digest()[:8] for h in hashes]), dtype=np.int64)
            same_as = name_texts(texts, key)
            leads = same_as == np.arange(len(part))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(done, len(part)),
                    pa.array([h.hexdigest() for h in hashes]),
                    pa.array(row + np.arange(len(part))),
                    pa.array(row + same_as),
                    pa.array(key, mask=~leads),
                    pa.array([t if lead else None for t, lead in zip(texts, leads.tolist(), strict=True)], pa.binary()),
                ],
                names=["id", "text_sha256", "row", "unit", "key", "text"],
            )
            row += len(part)
            done += len(part)


def _name_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Among texts sorted by key, give each the unit of the first text equal to it.

    Texts with the last key of a batch are carried on, as the next may begin with it.
    """
    carried: list[tuple[int, int, bytes]] = []
    for batch in batches:
        keys = [k for k, _, _ in carried] + batch.column("key").to_pylist()
        units = np.array([u for _, u, _ in carried] + batch.column("unit").to_pylist(), dtype=np.int64)
        texts = [t for _, _, t in carried] + batch.column("text").to_pylist()
        same_as = name_texts(texts, np.array(keys, dtype=np.int64))
        new = slice(len(carried), None)
        yield pa.RecordBatch.from_arrays([pa.array(units[new]), pa.array(units[same_as][new])], names=["unit", "leader"])
        carried = [(keys[i], int(units[i]), texts[i]) for i in range(len(texts)) if keys[i] == keys[-1] and same_as[i] == i]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for every row which of the rows with an equal text stays: the one with the largest id.

    Returns one row per input row: the id, ``keep_id``, ``group_size`` (rows with
    this text), ``kept`` (true for one row of each group) and ``text_sha256`` of the
    text in UTF-8.  Texts are equal when they are identical after lower-casing A-Z.

    A null text counts as empty.  A null id is smaller than any other; of repeated
    rows one is kept.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    named = scratch.keep(texts.mapInArrow(_name_batches, f"id {id_type}, text_sha256 string, row bigint, unit bigint, key bigint, text binary"), "named")

    distinct = named.where("text is not null").select("key", "unit", "text")
    leaders = distinct.repartition("key").sortWithinPartitions("key").mapInArrow(_name_sorted, "unit bigint, leader bigint")
    units = named.groupBy("unit").agg(F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("rows"))
    members = scratch.keep(leaders.join(units, "unit"), "units")
    groups = members.groupBy("leader").agg(F.max("last").alias("last"), F.sum("rows").alias("group_size"))
    # Written first, so that the join below is a plain one whose large groups Spark can split.
    decided = scratch.keep(members.select("unit", "leader").join(groups, "leader").drop("leader"), "decided")
    return named.select("id", "text_sha256", "row", "unit").join(decided, "unit").select(
        F.col("id").alias(id_col),
        F.col("last.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256",
    )
