"""Steps that several parts of a query read are stored and not computed again."""

from hirescope.plans import models


def test_clusters_are_stored_as_a_table(spark, tmp_path):
    for name in models._CLUSTER_INPUTS:
        spark.range(1).write.parquet(f"{tmp_path}/{name}.parquet")
    points = [(f"job{i}", [float(i % 4 == k) * 9 for k in range(4)] + [0.0] * 60) for i in range(40)]
    vectors = spark.createDataFrame(points, "job_id string, features array<double>")
    clustered = models._clustered(spark, str(tmp_path), "test", lambda *_: vectors)
    assert clustered.inputFiles()
    groups = {(int(r["job_id"][3:]) % 4, r["cluster"]) for r in clustered.collect()}
    assert len(groups) == 4 and len({c for _, c in groups}) == 4
