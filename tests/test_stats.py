import random

import numpy as np
import pandas as pd

from hirescope.operators import stats as ST


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.choice(range(50)))) for g in "abc" for _ in range(rng.randint(1, 40))]
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["q1"], r["q2"], r["q3"]) for r in ST.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.9], ["q1", "q2", "q3"]).collect()}
    for g in "abc":
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        want = np.quantile(vals, [0.25, 0.5, 0.9])
        assert np.allclose(got[g], want)


def test_spearman_matches_pandas_with_pairwise_nulls(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(200):
        x = rng.choice([None, 0.0, 1.0, 2.0, 2.5, 5.0])
        rows.append((x, rng.randint(0, 6), rng.randint(0, 1), 1))
    df = spark.createDataFrame(rows, "a double, b int, c int, k int")
    out = ST.spearman_pairs(df, ["a", "b", "c", "k"]).collect()
    pdf = pd.DataFrame(rows, columns=["a", "b", "c", "k"]).astype(float)
    want = pdf.corr(method="spearman")
    for r in out:
        w = want.loc[r["feature_a"], r["feature_b"]]
        if np.isnan(w):
            assert r["rho"] is None
        else:
            assert abs(r["rho"] - w) < 1e-9


def test_spearman_pairs_up_values_once(spark):
    df = spark.createDataFrame([(1.0, 2), (1.0, 2), (2.0, 1), (None, 3)], "a double, b int")
    out = ST.spearman_pairs(df, ["a", "b"])
    assert {(r["feature_a"], r["feature_b"]): round(r["rho"], 9) for r in out.collect()} == {("a", "a"): 1, ("b", "b"): 1, ("a", "b"): -1, ("b", "a"): -1}
    assert "Generate" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_histogram_counts_and_edges(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 10.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = sorted(ST.histogram(df, "v", 30).collect(), key=lambda r: r["bin"])
    counts, edges = np.histogram(vals, bins=30)
    assert [r["count"] for r in rows] == counts.tolist()
    assert np.allclose([r["lower"] for r in rows], edges[:-1])


def test_kde_integrates_to_one(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [1, 2, 2, 3, 5, 8]], "g string, v double")
    rows = sorted(ST.kernel_density(df, ["g"], "v").collect(), key=lambda r: r["point"])
    xs = np.array([r["x"] for r in rows])
    ys = np.array([r["density"] for r in rows])
    assert len(rows) == 200
    assert abs(np.trapezoid(ys, xs) - 1.0) < 0.01
