"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for every term, the model has a short vector per term; the
product of two vectors is what both terms add when they meet in one text.  So it
learns, say, an insult aimed at a group, which weights of single terms miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.labelled import labelled_texts
from hirescope.llm.words import LETTERS_AND_DIGITS, LOWER, hash_spans, raw_bytes, slices, spans

#: Labelled documents that a model learns from, at most.
TRAINING_DOCS = 24_000
#: Hashed terms of the model.
TERMS = 1 << 18
FACTORS = 4
#: Terms enter the model if their share of toxic texts differs from that of other
#: texts by this many standard errors; the rest would only add noise.
LEAST_CONTRAST = 4.0
#: Terms that say nothing alone also enter if texts with a certain second term differ, by
#: this many standard errors, from what either term suggests.  There are millions of pairs,
#: so chance reaches a lower value.
LEAST_PAIR_CONTRAST = 6.0
#: The most frequent terms, whose pairs are looked at, and the texts that a pair must be in.
PAIRED_TERMS = 2048
LEAST_PAIR_TEXTS = 20
#: A word also counts by its first letters (in bytes), which its forms share.
OPENING_BYTES = 5


def terms_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts: the distinct terms in a row, and where each text's terms start."""
    for part in slices(texts):
        held, at = raw_bytes(part)
        low = LOWER[held]
        starts, stops = spans(low, at, LETTERS_AND_DIGITS)
        text = np.searchsorted(at, starts, side="right") - 1
        words = hash_spans(low, starts, stops) % np.uint64(TERMS // 2)
        openings = hash_spans(low, starts, np.minimum(stops, starts + OPENING_BYTES)) % np.uint64(TERMS // 2)
        terms = np.concatenate([words, openings + np.uint64(TERMS // 2)]).astype(np.int64)
        distinct = np.unique(np.concatenate([text, text]) * TERMS + terms)
        yield distinct % TERMS, np.searchsorted(distinct, np.arange(len(part) + 1) * TERMS)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows ``first[i]:first[i + 1]``; none is 0."""
    total = np.add.reduceat(np.concatenate([values, np.zeros_like(values[:1], shape=(1, *values.shape[1:]))]), first[:-1])
    total[np.diff(first) == 0] = 0
    return total


def telling_terms(terms: np.ndarray, first: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For every term whether its frequency depends on the label."""
    text = np.repeat(np.arange(len(labels)), np.diff(first))
    with_term = np.bincount(terms, minlength=TERMS)
    toxic = np.bincount(terms[labels[text] == 1], minlength=TERMS)
    n, n_toxic = len(labels), labels.sum()
    if n_toxic in (0, n):
        return np.zeros(TERMS, dtype=bool)
    share = with_term / n
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / (n - n_toxic))) + 1e-12
    return np.abs(toxic / n_toxic - (with_term - toxic) / (n - n_toxic)) / error >= LEAST_CONTRAST


def meeting_terms(terms: np.ndarray, first: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For every term whether it changes what another one says about the label."""
    common = np.argsort(-np.bincount(terms, minlength=TERMS), kind="stable")[:PAIRED_TERMS]
    place = np.full(TERMS, -1)
    place[common] = np.arange(len(common))
    both = np.zeros((2, len(common), len(common)), np.float32)
    for label in (0, 1):
        texts = np.flatnonzero(labels == label)
        for chosen in np.split(texts, range(2048, len(texts), 2048)):
            has = np.zeros((len(chosen), len(common)), np.float32)
            for row, text in enumerate(chosen):
                at = place[terms[first[text] : first[text + 1]]]
                has[row, at[at >= 0]] = 1
            both[label] += has.T @ has
    found = np.zeros(TERMS, dtype=bool)
    texts = both[0] + both[1]
    usual = (labels.sum() + 0.1) / (len(labels) + 1)
    alone = (np.diag(both[1]) + usual) / (np.diag(texts) + 1)
    for i in range(len(common)):
        low, high = np.minimum(alone[i], alone), np.maximum(alone[i], alone)
        n = np.maximum(texts[i], 1)
        share = both[1, i] / n
        above = (share - high) / np.sqrt(high * (1 - high) / n + 1e-12)
        below = (low - share) / np.sqrt(low * (1 - low) / n + 1e-12)
        found[common[i]] = ((texts[i] >= LEAST_PAIR_TEXTS) & (np.maximum(above, below) >= LEAST_PAIR_CONTRAST)).any()
    return found


def only(keep: np.ndarray, terms: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts without the terms that ``keep`` is false for."""
    kept = keep[terms]
    return terms[kept], np.concatenate([[0], np.cumsum(kept)])[first]


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray  # per term: its own weight, then its vector
    telling: np.ndarray  # per term: whether the model uses it

    def scores(self, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probabilities of label 1 for texts given as ``terms[first[i]:first[i + 1]]``."""
        terms, first = only(self.telling, terms, first)
        return 1 / (1 + np.exp(-np.clip(self._raw(self.weights[terms], first)[0], -30, 30)))

    def _raw(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = _sums(np.hstack([rows, (rows[:, 1:] ** 2).sum(axis=1, keepdims=True)]), first)
        vectors = sums[:, 1:-1]
        return self.bias + sums[:, 0] + ((vectors**2).sum(axis=1) - sums[:, -1]) / 2, vectors

    @classmethod
    def fit(cls, terms: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int = 15, rate: float = 0.1, decay: float = 1e-4, batch: int = 128, seed: int = 7) -> FactorizationMachine:
        """Minimise log loss with a step size per weight that shrinks as the weight is used."""
        rng = np.random.default_rng(seed)
        telling = telling_terms(terms, first, labels) | meeting_terms(terms, first, labels)
        terms, first = only(telling, terms, first)
        share = (labels.sum() + 0.1) / (len(labels) + 1)
        weights = np.hstack([np.zeros((TERMS, 1)), rng.normal(0, 0.01, (TERMS, FACTORS))]).astype(np.float32)
        model = cls(float(np.log(share / (1 - share))), weights, telling)
        used = np.full_like(weights, 1e-2)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for chosen in np.split(order, range(batch, len(order), batch)):
                sizes = first[chosen + 1] - first[chosen]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                own = terms[np.repeat(first[chosen] - ends[:-1], sizes) + np.arange(ends[-1])]
                rows = weights[own]
                raw, vectors = model._raw(rows, ends)
                error = np.repeat(1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen], sizes)[:, None]
                slope = np.hstack([error, error * (np.repeat(vectors, sizes, axis=0) - rows[:, 1:])]).astype(np.float32)
                by_term = np.argsort(own, kind="stable")
                touched, starts = np.unique(own[by_term], return_index=True)
                if not len(touched):
                    continue
                slope = np.add.reduceat(slope[by_term], starts) / len(chosen) + decay * weights[touched]
                used[touched] += slope**2
                weights[touched] -= rate * slope / np.sqrt(used[touched])
        return model


def train_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> FactorizationMachine:
    """Learn from at most ``TRAINING_DOCS`` of the labelled documents.

    Without any, every text scores 0.1.
    """

    def list_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(terms, pa.int32())) for terms, first in terms_of(texts)]
            yield pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    list_terms.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    examples = labelled_texts(docs, labels, label_col, TRAINING_DOCS, id_col, text_col)
    sample = examples.select(F.arrow_udf(list_terms, "array<int>")("text").alias("terms"), "label").toArrow()
    lists = sample["terms"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return FactorizationMachine.fit(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), first, sample["label"].to_numpy().astype(np.int64))


def toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> Column:
    """A column with each text's probability of being toxic.

    Null and empty texts have no terms and score what is usual for all texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.scores(terms, first) for terms, first in terms_of(texts)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double").asNondeterministic()(docs[text_col])
