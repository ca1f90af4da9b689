"""Named partner-feed queries: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.operators import feed as FD
from hirescope.operators.skills import load_vocabulary
from hirescope.operators.stats import exact_quantiles
from hirescope.sources.tables import read_table

# Seniority order used for previews, most junior first.
PREVIEW_LEVEL_ORDER = ["Intern", "Fresher", "Junior", "Middle", "Senior", "Lead", "Manager"]


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_postings")


def current_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.current_rows(_feed(spark, base_dir))


def feed_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.upsert_versions(_feed(spark, base_dir))


def salary_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.salary_subset(current_feed(spark, base_dir))


def cohort_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    sub = salary_subset(spark, base_dir)
    return sub.where(
        F.col("city").isin("Ho Chi Minh", "Ha Noi")
        & F.col("level").isin("Junior", "Middle", "Senior")
        & F.col("experience_years").isNotNull()
    )


def _skills(spark: SparkSession, base_dir: str) -> DataFrame:
    vocab = load_vocabulary(spark, base_dir)
    return FD.skill_tags(current_feed(spark, base_dir), vocab.aliases)


def skill_frequency(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    return FD.top_skills(_skills(spark, base_dir), k)


def skill_growth(
    spark: SparkSession, base_dir: str, k: int = 15, later_month: str = "2026-03", earlier_month: str = "2026-02"
) -> DataFrame:
    """Top skills with mean experience and the change in postings between two months."""
    cur = current_feed(spark, base_dir)
    vocab = load_vocabulary(spark, base_dir)
    skills = FD.skill_tags(cur, vocab.aliases)
    top = FD.top_skills(skills, k).select("skill")
    month = F.date_format(F.try_to_date(F.col("posted_date"), "yyyy-MM-dd"), "yyyy-MM")
    facts = cur.select("job_id", "experience_years", month.alias("ym"))
    joined = skills.join(F.broadcast(top), "skill").join(facts, "job_id")
    agg = joined.groupBy("skill").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.avg("experience_years").alias("avg_experience"),
        (F.count_if(F.col("ym") == later_month) - F.count_if(F.col("ym") == earlier_month)).alias("growth"),
    )
    return agg.select(
        "skill",
        "frequency",
        "avg_experience",
        F.col("growth").cast("bigint").alias("growth"),
        (F.abs(F.col("growth")) * 8 + 80).cast("bigint").alias("bubble_size"),
    )


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current_feed(spark, base_dir)
    cols = ["experience_years", "salary_min", "salary_max", "salary_avg"]
    long = cur.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("x")
    ).select("x.column_name", "x.v")
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = exact_quantiles(long.where(F.col("v").isNotNull()), ["column_name"], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").join(q, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def ordered_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    cur = current_feed(spark, base_dir)
    level = FD.level_label(F.col("level"))
    order_pos = F.array_position(F.array(*[F.lit(x) for x in PREVIEW_LEVEL_ORDER]), level)
    rank_key = F.when(order_pos > 0, order_pos).otherwise(F.lit(len(PREVIEW_LEVEL_ORDER) + 1))
    staged = cur.select("job_id", level.alias("level"), "experience_years", "job_title", rank_key.alias("_o"))
    ordering = [F.asc("_o"), F.desc_nulls_last("experience_years"), F.asc("job_id")]
    top = staged.orderBy(*ordering).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        "job_id",
        "level",
        "experience_years",
        "job_title",
    )


def seeded_sample(spark: SparkSession, base_dir: str, n: int = 400, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) current postings, chosen by a seeded hash of the id.

    Every row gets an independent, uniformly spread key from xxhash64 of
    (seed, job_id); the n smallest keys win.  The choice depends only on the
    seed and the ids, never on partitioning.  Top-n runs as a map-side
    partial sort (TakeOrderedAndProject), so no task holds more than n rows.
    """
    cur = current_feed(spark, base_dir).select("job_id")
    keyed = cur.select("job_id", F.xxhash64(F.lit(seed), F.col("job_id")).alias("_k"))
    return keyed.orderBy("_k", "job_id").limit(n).select("job_id")


def attach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current_feed(spark, base_dir)
    terms = read_table(spark, base_dir, "skill_terms").select(F.col("alias").alias("_key"), "term", "kind")
    tags = cur.select("job_id", F.posexplode("skills_extracted").alias("pos", "tag")).withColumn(
        "_key", F.lower(F.trim("tag"))
    )
    # the vocabulary is a fixed configuration table of about a hundred rows
    joined = tags.join(F.broadcast(terms), "_key", "left")
    return joined.select("job_id", F.col("pos").cast("int").alias("pos"), "tag", "term", "kind")


def skill_demand_by_city(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    cur = current_feed(spark, base_dir)
    vocab = load_vocabulary(spark, base_dir)
    skills = FD.skill_tags(cur, vocab.aliases)
    top = FD.top_skills(skills, k).select("skill")
    city = cur.select("job_id", FD.city_label(F.col("location")).alias("city")).where(F.col("city").isNotNull())
    per_city = city.groupBy("city").agg(F.count(F.lit(1)).alias("_rows"))
    demand = skills.join(F.broadcast(top), "skill").join(city, "job_id").groupBy("city", "skill").agg(
        F.count(F.lit(1)).alias("postings")
    )
    return demand.join(per_city, "city").select("city", "skill", "postings", (F.col("postings") / F.col("_rows")).alias("share"))


def approx_salary_quantiles(spark: SparkSession, base_dir: str, rank_error: float = 0.01) -> DataFrame:
    """p10, p50, p90 salary per level from a KLL sketch per group.

    The sketch keeps a bounded buffer per group and merges map-side, so a
    level holding most rows costs the same memory as a small one.
    """
    sub = salary_subset(spark, base_dir)
    # Rank error of a KLL sketch of size k: 2.296 / k ** 0.9021.
    k = max(200, math.ceil((2.296 / rank_error) ** (1 / 0.9021)))
    if k > 65_535:
        raise ValueError("no sketch reaches this rank error")
    agg = sub.groupBy("level").agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_double(F.col("salary_m"), F.lit(k)).alias("_s"),
    )
    q = F.kll_sketch_get_quantile_double(F.col("_s"), F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))
    return agg.select("level", "n", q.alias("_q")).select(
        "level", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


# Reference SQL (DuckDB dialect): the current version of every feed job.
CURRENT_FEED_VERSIONS_SQL = """
SELECT job_id,
       arg_max(source, fetched_at) AS source,
       arg_max(job_title, fetched_at) AS job_title,
       arg_max(salary_avg, fetched_at) AS salary_avg,
       max(fetched_at) AS fetched_at,
       count(DISTINCT fetched_at) AS version_count,
       min(fetched_at) AS first_fetched_at
FROM feed_postings GROUP BY job_id
"""
