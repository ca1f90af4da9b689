"""Count-min sketches: upper bounds on how often 64-bit hashes occur in a whole table.

A sketch has a fixed size, so it can be sent to every task however large the table
is.  It never reports too few; a table that is large for its sketch only gets higher
bounds.  Counts stop at ``CEILING``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hirescope.llm.words import mix

CEILING = 255
#: Counters that are merged together.
_BLOCK = 1 << 16


def _cells(hashes: np.ndarray, lane: int, bits: int) -> np.ndarray:
    return (mix(hashes + np.uint64(0x9E3779B97F4A7C15 * (lane + 1) & 0xFFFFFFFFFFFFFFFF)) >> np.uint64(64 - bits)).astype(np.int64)


def _add(counters: np.ndarray, cells: np.ndarray, times: np.ndarray) -> None:
    """Add to counters; no cell may occur twice."""
    counters[cells] = np.minimum(counters[cells] + times.astype(np.int64), CEILING)


def at_most(sketch: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash an upper bound on its occurrences, exact where nothing else fell into one of its counters."""
    bits = sketch.shape[1].bit_length() - 1
    return np.minimum.reduce([sketch[lane][_cells(hashes, lane, bits)] for lane in range(len(sketch))])


def count_min(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], lanes: int, bits: int) -> np.ndarray:
    """The sketch of all hashes that ``hashes_of`` finds in the rows of ``df``: ``lanes`` rows of 2**bits counters.

    Each task counts its own rows and reports only the counters it touched; these
    are added up on the executors, block by block.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((lanes, 1 << bits), np.uint8)
        for batch in batches:
            for hashes in hashes_of(batch):
                for lane in range(lanes):
                    _add(counters[lane], *np.unique(_cells(hashes, lane, bits), return_counts=True))
        flat = counters.reshape(-1)
        for start in range(0, len(flat), _BLOCK):
            part = flat[start : start + _BLOCK]
            cells = np.flatnonzero(part)
            if len(cells):
                yield block(start, cells, part[cells])

    def block(start: int, cells: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        packed = [pa.array([x.tobytes()], pa.binary()) for x in (cells.astype(np.uint16), times.astype(np.uint8))]
        return pa.RecordBatch.from_arrays([pa.array([start], pa.int64()), *packed], names=["start", "cells", "times"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, counters = None, np.zeros(_BLOCK, np.uint8)
        for batch in batches:
            for start, cells, times in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if start != last:
                    if last is not None:
                        yield block(last, np.flatnonzero(counters), counters[counters > 0])
                    last, counters = start, np.zeros(_BLOCK, np.uint8)
                _add(counters, np.frombuffer(cells, np.uint16), np.frombuffer(times, np.uint8))
        if last is not None:
            yield block(last, np.flatnonzero(counters), counters[counters > 0])

    schema = "start bigint, cells binary, times binary"
    merged = df.mapInArrow(count, schema).repartition("start").sortWithinPartitions("start").mapInArrow(merge, schema)
    whole = np.zeros(lanes << bits, np.uint8)
    for start, cells, times in zip(*(c.to_pylist() for c in merged.toArrow().columns), strict=True):
        whole[start + np.frombuffer(cells, np.uint16).astype(np.int64)] = np.frombuffer(times, np.uint8)
    return whole.reshape(lanes, -1)
