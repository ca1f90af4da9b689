"""Text quality by nearest-neighbour voting among labelled documents.

Every text becomes a short latent-semantic vector: shares of its words, of their
shapes (capitals, digits, punctuation) and of immediate repetitions, projected on
the main directions of the labelled sample.  The sample's vectors are sent to all
tasks; each document is compared with every one of them, and its nearest ones
vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.labelled import labelled_texts
from hirescope.llm.words import BLANK_SEPARATED, LOWER, hash_spans, raw_bytes, slices, spans

#: Labelled documents that vote, at most.
VOTERS = 4_000
NEIGHBOURS = 15
DIRECTIONS = 32
WORD_BINS, SHAPE_BINS, REPEAT_DISTANCES = 512, 256, 4

_BYTES = np.arange(256)
#: Capitals, other letters and digits each count as one sign; punctuation stands for itself.
_SHAPE = np.select([(_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128), (_BYTES >= 48) & (_BYTES <= 57)], [65, 97, 48], _BYTES).astype(np.uint8)


def features(texts: pa.Array) -> np.ndarray:
    """One row per text of a slice; texts without words are all zero."""
    held, at = raw_bytes(texts)
    starts, stops = spans(held, at, BLANK_SEPARATED)
    counts = np.diff(np.searchsorted(starts, at))
    text = np.repeat(np.arange(len(counts)), counts)
    words = hash_spans(LOWER[held], starts, stops)

    signs = _SHAPE[held]
    changes = np.ones(len(signs), dtype=bool)
    changes[1:] = signs[1:] != signs[:-1]
    changes[starts] = True
    place = np.concatenate([[0], np.cumsum(changes)])
    shapes = hash_spans(signs[changes], place[starts], place[stops])

    def shares(hashes: np.ndarray, bins: int) -> np.ndarray:
        return np.bincount(text * bins + (hashes % np.uint64(bins)).astype(np.int64), minlength=len(counts) * bins).reshape(-1, bins)

    repeats = np.zeros((len(counts), REPEAT_DISTANCES))
    for distance in range(1, REPEAT_DISTANCES + 1):
        same = (words[distance:] == words[:-distance]) & (text[distance:] == text[:-distance])
        repeats[:, distance - 1] = np.bincount(text[distance:][same], minlength=len(counts))
    found = np.hstack([shares(words, WORD_BINS), shares(shapes, SHAPE_BINS), repeats])
    return np.sqrt(found / np.maximum(counts, 1)[:, None]).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)


@dataclass
class NeighbourVote:
    projection: np.ndarray
    vectors: np.ndarray  # of the labelled documents, of length 1
    labels: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, seed: int = 7) -> NeighbourVote:
        """Project on the leading singular vectors, found by repeated multiplication of a random start."""
        rare = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))) + 1
        weighted = (rows * rare).astype(np.float32)
        size = min(DIRECTIONS, *weighted.shape)
        basis = np.random.default_rng(seed).normal(size=(weighted.shape[1], size)).astype(np.float32)
        for _ in range(8 if size else 0):
            basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
        projection = basis * rare[:, None].astype(np.float32)
        return cls(projection, _unit(rows @ projection), labels.astype(np.float32))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        usual = (self.labels.sum() + 0.5) / (len(self.labels) + 1)
        if not len(self.labels):
            return np.full(len(rows), usual)
        cosines = _unit(rows @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0)
        total = weights.sum(axis=1)
        return np.where(total > 0, (weights * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9), usual)


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> NeighbourVote:
    """Take at most ``VOTERS`` of the labelled documents as voters."""

    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([row for part in slices(texts) for row in features(part)], pa.list_(pa.float32()))

    describe.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    examples = labelled_texts(docs, labels, label_col, VOTERS, id_col, text_col)
    sample = examples.select(F.arrow_udf(describe, "array<float>")("text").alias("row"), "label").toArrow()
    width = WORD_BINS + SHAPE_BINS + REPEAT_DISTANCES
    rows = sample["row"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return NeighbourVote.fit(rows, sample["label"].to_numpy())


def quality(docs: DataFrame, model: NeighbourVote, text_col: str = "text") -> Column:
    """A column with each text's quality from 0 to 1: the weighted share of good ones among its neighbours.

    Null, empty and blank texts resemble none and score the share of good ones
    in the whole sample; so does every text when nothing is labelled (0.5).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.scores(features(part)) for part in slices(texts)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double").asNondeterministic()(docs[text_col])
