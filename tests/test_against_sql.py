import os

import duckdb
import pytest

from hirescope.plans import feed


def _duck(base_dir, sql):
    con = duckdb.connect()
    for name in ["call_log", "feed_postings"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base_dir, name + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(rows):
    return sorted(tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r) for r in rows)


def test_feed_upsert_matches_sql(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    cols, want = _duck(base, feed.CURRENT_FEED_VERSIONS_SQL)
    got = feed.feed_upsert(spark, base).select(*cols).collect()
    assert _norm([tuple(r) for r in got]) == _norm(want)
