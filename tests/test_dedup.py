import datetime as dt
import random
from difflib import SequenceMatcher

from pyspark.sql import functions as F

from hirescope.operators.dedup import exact_dedup, fuzzy_dedup, fuzzy_pairs

SCHEMA = "id bigint, exact_key string, block_key string, title_key string, posted_ts timestamp_ntz, salary_avg double"


def _greedy(rows):
    """Brute-force version: visit each block in exact-key order, keep a row
    unless it matches an earlier kept row."""
    kept, by = {}, {}
    blocks = {}
    for r in rows:
        blocks.setdefault(r[2], []).append(r)
    for block in blocks.values():
        block.sort(key=lambda r: r[1])
        keep_list = []
        for r in block:
            match = None
            for k in keep_list:
                if _matches(r, k):
                    match = k
                    break
            if match is None:
                keep_list.append(r)
                kept[r[0]] = 1
            else:
                kept[r[0]] = 0
                by[r[0]] = match[0]
    return kept, by


def _matches(a, b):
    if not a[3] or not b[3]:
        return False
    if SequenceMatcher(None, a[3], b[3], autojunk=False).ratio() < 0.92:
        return False
    if a[4] is not None and b[4] is not None and abs((a[4] - b[4]).days) > 14:
        return False
    if a[5] is not None and b[5] is not None and abs(a[5] - b[5]) / max(a[5], b[5], 1.0) > 0.3:
        return False
    return True


def _rows(titles, block="b"):
    day = dt.datetime(2026, 3, 1)
    return [(i + 1, f"src||{t}||acme||x", block, t, day, None) for i, t in enumerate(titles)]


def test_similarity_examples(spark):
    df = spark.createDataFrame(_rows(["java developers", "java developer", "qa engineer", "qc engineer"]), SCHEMA)
    pairs = {(r["a_id"], r["b_id"]): r["similarity"] for r in fuzzy_pairs(df).collect()}
    assert set(pairs) == {(2, 1)}
    assert abs(pairs[(2, 1)] - 0.9655) < 1e-4


def test_chain_is_not_transitive(spark):
    df = spark.createDataFrame(_rows(["data engineers x", "data engineers", "data engineer"]), SCHEMA)
    kept = {r["id"]: r["fuzzy_kept"] for r in fuzzy_dedup(df).collect()}
    # "data engineer" < "data engineers" < "data engineers x" in key order
    assert kept == {1: 1, 2: 0, 3: 1}


def test_matches_brute_force_on_random_blocks(spark):
    rng = random.Random(7)
    words = ["java", "developer", "senior", "backend", "engineer", "data", "qa", "tester", "lead", "web"]
    rows = []
    rid = 0
    for b in range(6):
        base = " ".join(rng.sample(words, 3))
        for _ in range(25):
            rid += 1
            t = base
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(t))
                op = rng.random()
                if op < 0.4 and len(t) > 1:
                    t = t[:pos] + t[pos + 1 :]
                elif op < 0.8:
                    t = t[:pos] + rng.choice("abcdes ") + t[pos:]
            if rng.random() < 0.1:
                t = ""  # an empty title never matches
            day = dt.datetime(2026, 1, 1) + dt.timedelta(days=rng.randint(0, 40)) if rng.random() < 0.8 else None
            sal = float(rng.choice([10e6, 12e6, 20e6, 40e6])) if rng.random() < 0.7 else None
            rows.append((rid, f"k{rid:04d}||{t}", f"block{b}", t, day, sal))
    df = spark.createDataFrame(rows, SCHEMA)
    expect_kept, expect_by = _greedy(rows)
    got = {r["id"]: (r["fuzzy_kept"], r["kept_by"]) for r in fuzzy_dedup(df).collect()}
    assert {k: v[0] for k, v in got.items()} == expect_kept
    assert {k: v[1] for k, v in got.items() if v[0] == 0} == expect_by
    brute_pairs = {
        (a[0], b[0])
        for a in rows
        for b in rows
        if a[2] == b[2] and a[1] > b[1] and _matches(a, b)
    }
    assert {(r["a_id"], r["b_id"]) for r in fuzzy_pairs(df).collect()} == brute_pairs


def test_exact_dedup_prefers_quality_then_salary_then_order(spark):
    rows = [
        ("k1", 1, 5.0, None),
        ("k1", 2, 7.0, None),
        ("k1", 3, 7.0, 20e6),
        ("k2", 4, 3.0, None),
        ("k2", 5, 3.0, None),
    ]
    df = spark.createDataFrame(rows, "exact_key string, row_seq bigint, row_quality_score double, salary_avg double")
    out = {r["exact_key"]: (r["row_seq"], r["n_rows"]) for r in exact_dedup(df).collect()}
    assert out == {"k1": (3, 3), "k2": (4, 2)}
