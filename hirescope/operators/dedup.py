"""Exact and fuzzy deduplication of standardised postings.

Exact: one row per exact key, the most complete one.  A ``max_by`` aggregate
keeps it, so partial aggregation combines rows map-side and a hot key never
lands whole in one task.

Fuzzy: within a block (board, company, city), rows are visited in exact-key
order and a row is dropped when its title nearly equals (Ratcliff/Obershelp
ratio >= 0.92) the title of an earlier *kept* row whose date and salary are
close.  Three steps keep this distributed:

1. Candidates.  A ratio of at least 0.92 bounds the insertion/deletion
   distance of two titles by ``2 * (la + lb) // 25``, so cutting the longer
   title into that many plus one segments guarantees that one segment appears
   unchanged in the other title, shifted by no more than the budget.  Each row
   emits its segments; each row also emits the substrings that could equal a
   segment of a longer partner.  An equi-join on (block, length, segment
   number, text) yields candidates; no block ever pairs all of its rows.
2. Verification.  Date and salary closeness are join conditions; the exact
   ratio runs in a vectorised pandas UDF on the surviving candidates only.
3. Greedy resolution.  Keep/drop is decided in rounds: a row whose earlier
   neighbours are all dropped is kept, a row with a kept earlier neighbour is
   dropped.  Each round is a join plus an aggregate and is checkpointed.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from hirescope.session import checkpoint_root, ship_package

RATIO_THRESHOLD = 0.92
MAX_DAYS_APART = 14
MAX_SALARY_GAP = 0.3


def exact_dedup(std: DataFrame, keep_columns: list[str] | None = None) -> DataFrame:
    """One row per exact_key: highest quality, then salary (nulls last), then
    earliest line.  Adds ``n_rows``, the number of lines sharing the key."""
    cols = keep_columns or [c for c in std.columns if c != "exact_key"]
    order = F.struct(
        F.col("row_quality_score"),
        F.col("salary_avg").isNotNull(),
        F.coalesce(F.col("salary_avg"), F.lit(0.0)),
        -F.col("row_seq"),
    )
    best = std.groupBy("exact_key").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_best"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return best.select("exact_key", "_best.*", "n_rows")


# ------------------------------------------------------------- candidates


def _segments_of(length: Column) -> Column:
    return F.floor(length * 4 / 25).cast("int") + 1


def _budget(la: Column, lb: Column) -> Column:
    return F.floor((la + lb) * 2 / 25).cast("int")


def _segment_start(length: Column, n_seg: Column, i: Column) -> Column:
    base = F.floor(length / n_seg).cast("int")
    extra = length - base * n_seg
    return i * base + F.greatest(F.lit(0), i - (n_seg - extra))


def _segment_len(length: Column, n_seg: Column, i: Column) -> Column:
    base = F.floor(length / n_seg).cast("int")
    extra = length - base * n_seg
    return base + F.when(i >= n_seg - extra, 1).otherwise(0)


def segment_signatures(rows: DataFrame) -> DataFrame:
    """(block_key, tlen, seg_no, seg) for every row: its title cut into segments."""
    base = rows.select("id", "block_key", "title_key", F.length("title_key").alias("tlen"))
    n_seg = _segments_of(F.col("tlen"))
    seg_no = F.explode(F.sequence(F.lit(0), n_seg - 1)).alias("seg_no")
    exploded = base.select("*", seg_no)
    start = _segment_start(F.col("tlen"), _segments_of(F.col("tlen")), F.col("seg_no"))
    seg_len = _segment_len(F.col("tlen"), _segments_of(F.col("tlen")), F.col("seg_no"))
    return exploded.select(
        "id",
        "block_key",
        "tlen",
        "seg_no",
        F.substring("title_key", start + 1, seg_len).alias("seg"),
    )


def probe_signatures(rows: DataFrame) -> DataFrame:
    """(block_key, tlen, seg_no, seg) for every substring of a row's title that
    could be an unchanged segment of an equal or longer partner title.  Only title
    lengths that occur in the row's block are tried, and none in a block of one row."""
    blocks = rows.groupBy("block_key").agg(F.collect_set(F.length("title_key")).alias("lengths"), F.count(F.lit(1)).alias("n"))
    base = rows.select("id", "block_key", "title_key", F.length("title_key").alias("la")).join(blocks.where("n > 1").drop("n"), "block_key")
    la = F.col("la")
    # partner lengths lb with lb - la <= 2 * (la + lb) / 25, i.e. 23 lb <= 27 la
    partners = F.filter("lengths", lambda lb: (lb >= la) & (lb * 23 <= la * 27))
    with_lb = base.select("id", "block_key", "title_key", "la", F.explode(partners).alias("tlen"))
    lb = F.col("tlen")
    with_seg = with_lb.select("*", F.explode(F.sequence(F.lit(0), _segments_of(lb) - 1)).alias("seg_no"))
    budget = _budget(la, lb)
    with_shift = with_seg.select(
        "*",
        _segment_start(lb, _segments_of(lb), F.col("seg_no")).alias("p"),
        _segment_len(lb, _segments_of(lb), F.col("seg_no")).alias("q"),
        budget.alias("tau"),
    ).select("*", F.explode(F.sequence(-F.col("tau"), F.col("tau"))).alias("shift"))
    # edits before the segment account for the shift, edits after it for the
    # rest of the length difference; together they stay within the budget
    d = lb - la
    ok = (
        (F.abs("shift") + F.abs(F.col("shift") + d) <= F.col("tau"))
        & (F.col("p") + F.col("shift") >= 0)
        & (F.col("p") + F.col("shift") + F.col("q") <= la)
    )
    return with_shift.where(ok).select(
        "id",
        "block_key",
        "tlen",
        "seg_no",
        F.substring("title_key", F.col("p") + F.col("shift") + 1, F.col("q")).alias("seg"),
    )


@pandas_udf(DoubleType())
def title_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """Ratcliff/Obershelp similarity 2M / (len(a) + len(b)) of two titles."""
    return pd.Series(
        [SequenceMatcher(None, x, y, autojunk=False).ratio() for x, y in zip(a, b)],
        dtype="float64",
    )


def close_enough(a_date: Column, b_date: Column, a_sal: Column, b_sal: Column) -> Column:
    date_ok = a_date.isNull() | b_date.isNull() | (F.abs(F.datediff(a_date, b_date)) <= MAX_DAYS_APART)
    base = F.greatest(a_sal, b_sal, F.lit(1.0))
    sal_ok = a_sal.isNull() | b_sal.isNull() | (F.abs(a_sal - b_sal) / base <= MAX_SALARY_GAP)
    return date_ok & sal_ok


def fuzzy_pairs(kept: DataFrame) -> DataFrame:
    """Matching pairs (a later than b in exact-key order) within each block.

    ``kept`` carries id, exact_key, block_key, title_key, posted_ts, salary_avg.
    Output: a_id, b_id, similarity.
    """
    ship_package(kept.sparkSession)
    rows = kept.where(F.length("title_key") > 0).select(
        "id", "exact_key", "block_key", "title_key", "posted_ts", "salary_avg"
    )
    sig = segment_signatures(rows)
    probe = probe_signatures(rows)
    cand = (
        probe.alias("p")
        .join(sig.alias("s"), ["block_key", "tlen", "seg_no", "seg"])
        .where(F.col("p.id") != F.col("s.id"))
        .select(F.least("p.id", "s.id").alias("x"), F.greatest("p.id", "s.id").alias("y"))
        .distinct()
    )
    attrs = rows.select("id", "exact_key", "title_key", "posted_ts", "salary_avg")
    x = attrs.select(*[F.col(c).alias("x_" + c) for c in attrs.columns])
    y = attrs.select(*[F.col(c).alias("y_" + c) for c in attrs.columns])
    both = cand.join(x, cand.x == x.x_id).join(y, cand.y == y.y_id)
    both = both.where(close_enough(F.col("x_posted_ts"), F.col("y_posted_ts"), F.col("x_salary_avg"), F.col("y_salary_avg")))
    x_later = F.col("x_exact_key") > F.col("y_exact_key")
    oriented = both.select(
        F.when(x_later, F.col("x_id")).otherwise(F.col("y_id")).alias("a_id"),
        F.when(x_later, F.col("y_id")).otherwise(F.col("x_id")).alias("b_id"),
        F.when(x_later, F.col("x_title_key")).otherwise(F.col("y_title_key")).alias("a_title"),
        F.when(x_later, F.col("y_title_key")).otherwise(F.col("x_title_key")).alias("b_title"),
    )
    scored = oriented.withColumn("similarity", title_ratio(F.col("a_title"), F.col("b_title")))
    return scored.where(F.col("similarity") >= RATIO_THRESHOLD).select("a_id", "b_id", "similarity")


# ------------------------------------------------------------- greedy resolution

KEPT, DROPPED = 1, 0


def resolve_greedy(edges: DataFrame, order: DataFrame) -> DataFrame:
    """Keep/drop decision for every row that takes part in an edge.

    ``edges``: a_id, b_id (a later than b); ``order``: id, exact_key.
    Returns id, state (1 kept, 0 dropped), kept_by (earliest kept earlier
    neighbour of a dropped row).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select("a_id", "b_id").distinct().checkpoint()
    nodes = e.select(F.col("a_id").alias("id")).union(e.select(F.col("b_id").alias("id"))).distinct()
    later = e.select(F.col("a_id").alias("id")).distinct().withColumn("_has_earlier", F.lit(True))
    status = (
        nodes.join(later, "id", "left")
        .select("id", F.when(F.col("_has_earlier").isNull(), F.lit(KEPT)).alias("state"))
        .checkpoint()
    )
    # Every round decides at least the earliest open row of each block.
    while status.where(F.col("state").isNull()).limit(1).count() > 0:
        b_state = status.select(F.col("id").alias("b_id"), F.col("state").alias("b_state"))
        votes = (
            e.join(b_state, "b_id")
            .groupBy("a_id")
            .agg(
                F.max((F.col("b_state") == KEPT).cast("int")).alias("any_kept"),
                F.min((F.coalesce(F.col("b_state"), F.lit(-1)) == DROPPED).cast("int")).alias("all_dropped"),
            )
        )
        decided = F.when(F.col("any_kept") == 1, F.lit(DROPPED)).when(F.col("all_dropped") == 1, F.lit(KEPT))
        status = (
            status.join(votes, status.id == votes.a_id, "left")
            .select("id", F.coalesce(F.col("state"), decided).alias("state"))
            .checkpoint()
        )
    keys = order.select(F.col("id").alias("b_id"), F.col("exact_key").alias("b_key"))
    kept_b = status.where(F.col("state") == KEPT).select(F.col("id").alias("b_id"))
    kept_by = (
        e.join(kept_b, "b_id")
        .join(keys, "b_id")
        .groupBy("a_id")
        .agg(F.min_by(F.col("b_id"), F.col("b_key")).alias("kept_by"))
    )
    return status.join(kept_by, status.id == kept_by.a_id, "left").select("id", "state", "kept_by")


def fuzzy_dedup(kept: DataFrame) -> DataFrame:
    """id, fuzzy_kept (1/0) and kept_by for every exact-kept row."""
    pairs = fuzzy_pairs(kept)
    decisions = resolve_greedy(pairs, kept.select("id", "exact_key"))
    return (
        kept.select("id")
        .join(decisions, "id", "left")
        .select(
            "id",
            F.coalesce(F.col("state"), F.lit(KEPT)).cast("int").alias("fuzzy_kept"),
            F.when(F.col("state") == DROPPED, F.col("kept_by")).alias("kept_by"),
        )
    )
