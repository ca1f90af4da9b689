"""Partner feed: current versions and the posting views built on them.

A job is re-delivered when its advert changes.  The current table holds, per
job_id, the delivery with the greatest ``fetched_at``; identical re-deliveries
count once.  ``max_by`` inside one aggregate keeps it, with partial
aggregation map-side, so the result is independent of delivery order and
batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import text as T

FEED_COLUMNS = [
    "job_id",
    "source",
    "job_title",
    "company_name",
    "location",
    "company_type",
    "level",
    "experience_years",
    "salary_min",
    "salary_max",
    "salary_avg",
    "salary_currency",
    "job_description",
    "skills_extracted",
    "posted_date",
    "job_url",
    "fetched_at",
]

# Rates that turn a feed salary into VND.
FEED_VND_RATES = {"USD": 25000.0, "VND": 1.0}


def upsert_versions(deliveries: DataFrame) -> DataFrame:
    """Newest version per job_id with version_count and first_fetched_at."""
    cols = [c for c in FEED_COLUMNS if c != "job_id"]
    per_version = deliveries.groupBy("job_id", "fetched_at").agg(
        F.any_value(F.struct(*[F.col(c) for c in cols])).alias("_row")
    )
    merged = per_version.groupBy("job_id").agg(
        F.max_by(F.col("_row"), F.col("fetched_at")).alias("_row"),
        F.count(F.lit(1)).alias("version_count"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return merged.select("job_id", *[F.col("_row." + c).alias(c) for c in cols], "version_count", "first_fetched_at")


def current_rows(feed: DataFrame) -> DataFrame:
    """Current feed rows (no version bookkeeping)."""
    cols = [c for c in FEED_COLUMNS if c != "job_id"]
    merged = feed.groupBy("job_id").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("fetched_at")).alias("_row"))
    return merged.select("job_id", *[F.col("_row." + c).alias(c) for c in cols])


def level_label(level: Column) -> Column:
    """Trimmed, first letter upper and the rest lower; blank is null."""
    t = F.trim(level)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(
        F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    )


def city_label(location: Column) -> Column:
    """NFC, trimmed, white space collapsed, each word capitalised; blank is null."""
    norm = T.collapse_ws(T.nfc(location))
    return F.when(norm.isNotNull(), T.title_case_words(norm))


def salary_millions(avg: Column, currency: Column) -> Column:
    cur = F.upper(F.trim(currency))
    expr = None
    for code, rate in FEED_VND_RATES.items():
        expr = F.when(cur == code, avg * rate / 1e6) if expr is None else expr.when(cur == code, avg * rate / 1e6)
    return expr


def salary_subset(current: DataFrame) -> DataFrame:
    """Current rows with a salary, in millions of VND, with level and city labels."""
    out = current.select(
        "job_id",
        level_label(F.col("level")).alias("level"),
        city_label(F.col("location")).alias("city"),
        F.col("experience_years"),
        salary_millions(F.col("salary_avg"), F.col("salary_currency")).alias("salary_m"),
    )
    return out.where(F.col("salary_m").isNotNull())


def alias_map(aliases) -> Column:
    """Literal alias -> term map compiled from the vocabulary."""
    pairs = []
    for alias, term in aliases:
        pairs += [F.lit(alias), F.lit(term)]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")


def skill_tags(current: DataFrame, aliases) -> DataFrame:
    """(job_id, skill): each canonical skill once per posting.

    Tags are trimmed and lower-cased and mapped through the alias vocabulary
    (a literal map, so no join); unknown tags stay as they are."""
    lookup = alias_map(aliases)
    tags = current.select("job_id", F.explode("skills_extracted").alias("tag")).select(
        "job_id", F.lower(F.trim("tag")).alias("tag")
    ).where(F.col("tag").isNotNull() & (F.col("tag") != ""))
    mapped = tags.select("job_id", F.coalesce(F.try_element_at(lookup, F.col("tag")), F.col("tag")).alias("skill"))
    return mapped.distinct()


def top_skills(skills: DataFrame, k: int = 15) -> DataFrame:
    """The k skills named by most postings: rank, skill, postings."""
    counts = skills.groupBy("skill").agg(F.count(F.lit(1)).alias("postings"))
    top = counts.orderBy(F.desc("postings"), F.asc("skill")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("postings"), F.asc("skill"))).cast("int").alias("rank"),
        "skill",
        "postings",
    )
