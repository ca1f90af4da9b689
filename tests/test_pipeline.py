import os

import numpy as np
from pyspark.sql import functions as F

from hirescope.plans import analysis, feed, models, postings


def _sorted(rows):
    return sorted(tuple(r) for r in rows)


def test_clean_table_invariants(spark, small_dir):
    clean = analysis.clean_postings(spark, small_dir)
    landed = postings.ingest_raw_postings(spark, small_dir)
    n = clean.count()
    assert n == clean.select("job_id").distinct().count()
    assert 0 < n <= landed.count()
    seq = [r["row_seq"] for r in landed.select("row_seq").collect()]
    assert sorted(seq) == list(range(1, len(seq) + 1))
    bad = clean.where(
        (F.col("salary_min") > F.col("salary_max")) | (F.col("salary_avg") < 1e6) | (F.col("salary_avg") > 5e8)
    ).count()
    assert bad == 0


def test_fuzzy_drops_have_kept_partner(spark, small_dir):
    decided = postings.fuzzy_dedup_decisions(spark, small_dir)
    dropped = decided.where(F.col("fuzzy_kept") == 0)
    assert dropped.where(F.col("kept_source_file").isNull()).count() == 0
    kept = decided.where(F.col("fuzzy_kept") == 1).select(
        F.col("source_file").alias("kept_source_file"), F.col("line_no").alias("kept_line_no")
    )
    assert dropped.join(kept, ["kept_source_file", "kept_line_no"], "left_anti").count() == 0


def test_sample_and_split_laws(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    current = feed.current_feed(spark, base).count()
    sample = feed.seeded_sample(spark, base)
    assert sample.count() == min(400, current) == sample.distinct().count()
    other = {r[0] for r in feed.seeded_sample(spark, base, seed=7).collect()}
    if current > 400:
        assert other != {r[0] for r in sample.collect()}
    parts = models.train_test_split(spark, base)
    again = models.train_test_split(spark, base).repartition(3)
    assert _sorted(parts.collect()) == _sorted(again.collect())


def test_kmeans_rows_nearest_own_centre(spark, small_dir):
    clustered = models._clustered(spark, small_dir, "feed", models._segment_vectors).collect()
    x = np.array([r["features"] for r in clustered])
    lab = np.array([r["cluster"] for r in clustered])
    assert len(set(lab)) == 4
    centres = np.stack([x[lab == c].mean(axis=0) for c in range(4)])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-12)


def test_regression_laws(spark, small_dir):
    pred = models.salary_regression(spark, small_dir)
    resid = pred.where(F.col("part") == "train").agg(F.sum(F.col("salary_m") - F.col("predicted"))).first()[0]
    assert abs(resid) < 1e-6 * max(1.0, pred.count())
