"""Words and word n-grams of many texts at once, as numpy arrays.

Python tasks receive texts as Arrow arrays.  Splitting them here works on the
UTF-8 bytes of a whole slice of texts, so there is no loop over words.  Only
A-Z are lower-cased, and every separator is an ASCII character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Words are everything between ASCII white space.
BLANK_SEPARATED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words are runs of letters and digits; bytes above 0x7F belong to other scripts' letters.
LETTERS_AND_DIGITS = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SEGMENT = 1 << 17
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, _SEGMENT), base, dtype=np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut a string array into slices of about ``max_bytes``; a longer text comes alone.

    Null texts become empty ones.  Splitting a slice into words takes many times its size in
    memory, in every Python worker of an executor at once, so slices are small.
    """
    texts = texts.fill_null("")
    if not len(texts):
        return
    ends = _offsets(texts)[1:]
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else _offsets(texts)[0]
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry: the end)."""
    at = _offsets(texts).astype(np.int64)
    data = texts.buffers()[2]
    held = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return held, at - at[0]


@dataclass
class Words:
    """``first[i]:first[i + 1]`` are the words of text ``i``; ``hashes`` has one 64-bit value per word."""

    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def spans(held: np.ndarray, at: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``word_bytes`` (a truth value per byte) within each text."""
    inside = np.zeros(len(held) + 2, dtype=bool)
    inside[1:-1] = word_bytes[held]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    borders = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(held))]
    begins[borders] = inside[1:-1][borders]
    ends[borders - 1] = inside[1:-1][borders - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Split lower-cased texts into runs of ``word_bytes``."""
    held, at = raw_bytes(texts)
    low = LOWER[held]
    starts, stops = spans(low, at, word_bytes)
    return Words(np.searchsorted(starts, at), hash_spans(low, starts, stops))


def hash_spans(low: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Polynomial hashes of ``low[start:stop]``, from running sums over segments of whole words."""
    out = np.zeros(len(starts), dtype=np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(stops, starts[a] + _SEGMENT, side="right")))
        lo, n = starts[a], stops[b - 1] - starts[a]
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((low[lo : lo + n].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
        s, e = starts[a:b] - lo, stops[a:b] - lo
        out[a:b] = (sums[e] - sums[s]) * _powers(_BASE_INVERSE, n)[s]
        a = b
    return mix(out)


def ngrams(words: Words, n: int) -> Iterator[np.ndarray]:
    """For each text the 64-bit hashes of its runs of ``n`` words, in order.

    A text of fewer words gives its whole sequence as one; a text without words none.
    """
    h, count = words.hashes, len(words.hashes)
    factors = [np.uint64(pow(_BASE, j + 2, 1 << 64)) for j in range(n)]
    runs = np.zeros(max(0, count - n + 1), dtype=np.uint64)
    for j, f in enumerate(factors):
        runs += h[j : j + len(runs)] * f
    runs = mix(runs)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= n:
            yield runs[a : b - n + 1]
        elif b > a:
            short = np.uint64(b - a)
            yield mix((h[a:b] * np.array(factors[: b - a])).sum(dtype=np.uint64, keepdims=True) + short)
        else:
            yield runs[:0]
