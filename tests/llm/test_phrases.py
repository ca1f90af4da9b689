"""Phrase mining against counting every phrase in plain Python; the texts are made up."""

import random
import re
from collections import Counter

import pytest

from hirescope.llm.phrases import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, least, limit):
    by_lang = {}
    for lang, text in rows:
        pieces = by_lang.setdefault("und" if lang is None else lang, [])
        pieces += [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER))]
    out = []
    for lang, pieces in by_lang.items():
        f = Counter(tuple(p[i : i + k]) for p in pieces for k in (1, 2, 3, 4) for i in range(len(p) - k + 1))
        phrases = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = {q[i : i + k] for q in phrases for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * f[q] >= 80 * f[q[i : i + k]]}
        scored = []
        for p in set(phrases) - inside:
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), l, r))
        n = sum(map(len, pieces))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["Re", "ma", "élan", "to", "x-ray", "Zug", "o'clock", " ", "9", "日本"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for _ in range(rng.choice([0, 1, 5, 60])))
        rows.append((rng.choice(["en", "de", "", None, "und"]), text + rng.choice(["", "terms of fair use apply", "see terms of fair use."])))
    return [*rows, rows[7], rows[7], ("en", None), ("fr", " ,. "), ("de", "ma to " * 40_000)]


@pytest.mark.parametrize(("least", "limit", "sketch_bits"), [(5, 2000, 20), (30, 7, 20), (5, 50, 6)])
def test_phrases_and_their_counts(spark, texts, least, limit, sketch_bits):
    df = spark.createDataFrame([(*t, 1, 2) for t in texts], "lang string, text string, n int, rank int").repartition(6)
    found = collocations(df, least=least, limit=limit, sketch_bits=sketch_bits)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(texts, least, limit)


def test_texts_without_words_or_with_one(spark):
    for texts in ([("en", None), ("en", ""), (None, " .\n")], [("en", "word")]):
        assert collocations(spark.createDataFrame(texts, "lang string, text string"), least=1, sketch_bits=16).collect() == []


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string"), sketch_bits=16).collect() == []
