"""Inputs on which a query once gave wrong or missing rows."""
from hirescope.operators.stats import with_scalars
from hirescope.plans import analysis


def test_flows_rank_only_postings_with_role_and_framework(spark, monkeypatch):
    # "Tester" and "vue" are frequent, but never together with the other label.
    rows = [("Backend", "spring")] * 3 + [("Frontend", "react")] * 2 + [("Tester", None)] * 9 + [(None, "vue")] * 9
    table = spark.createDataFrame(rows, "job_title_group string, main_framework string")
    monkeypatch.setattr(analysis, "feature_table", lambda *_: table)
    flows = analysis.role_framework_flows(spark, "", n_roles=2, n_frameworks=2).collect()
    assert sorted((r.job_title_group, r.main_framework, r["count"]) for r in flows) == [("Backend", "spring", 3), ("Frontend", "react", 2)]
