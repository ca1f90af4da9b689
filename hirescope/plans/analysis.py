"""Named queries over clean postings and their skill features.

The cleaning run is the expensive part (Unicode normalisation, dedup), and
most analyses read its result.  The clean table and the feature table are therefore
written once per input version to the shared checkpoint folder, each when it is first
needed, and read back, which also cuts the lineage of every analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions.rules import load_rulebook
from hirescope.operators import skills as K
from hirescope.operators import standardize as S
from hirescope.operators import stats as ST
from hirescope.operators.clean import CLEAN_COLUMNS
from hirescope.operators.clean import clean_postings as clean_lines
from hirescope.operators.landing import repeated_lines
from hirescope.plans.postings import standardized, tagged_lines
from hirescope.plans.store import materialized
from hirescope.session import checkpoint_root
from hirescope.sources.tables import read_table

# Seniority levels in display order.
LEVEL_ORDER = ["Intern/Fresher", "Junior", "Middle", "Senior", "Lead", "Manager", "Unknown"]
# Indicators averaged per level.
GROUP_MEAN_COLUMNS = [
    "has_ai",
    "has_python",
    "has_java",
    "has_js_ts",
    "has_sql",
    "has_cloud",
    "has_data",
    "has_devops",
    "has_mobile",
    "has_testing",
    "requires_english",
]
# Features correlated pair by pair.
SPEARMAN_FEATURES = ["experience_years", "skills_count", "requires_english"] + ["has_" + g for g in K.FLAG_GROUPS]

# The tables that the clean table and the feature table follow from.
_INPUTS = ["postings_raw", "rule_keywords", "skill_terms"]


def clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean row per posting, materialised once per input version."""
    return materialized(spark, base_dir, "clean", _INPUTS, lambda: clean_lines(repeated_lines(read_table(spark, base_dir, "postings_raw")), load_rulebook(spark, base_dir)))


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean table with skill features, materialised once per input version."""

    def build() -> DataFrame:
        return K.add_skill_features(clean_table(spark, base_dir), K.load_vocabulary(spark, base_dir))

    return materialized(spark, base_dir, "features", _INPUTS, build)


def posting_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return clean_table(spark, base_dir), feature_table(spark, base_dir)


def clean_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_table(spark, base_dir)


def posting_features(spark: SparkSession, base_dir: str) -> DataFrame:
    clean_cols = [name for name, _ in CLEAN_COLUMNS if name != "job_id"]
    return feature_table(spark, base_dir).select("job_id", *K.FEATURE_COLUMNS, *clean_cols)


# ---------------------------------------------------------------- line-level skills


def _line_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill features of every landed line."""
    lines = standardized(spark, base_dir, "source_file", "line_no", "job_title", "tech_stack", "job_description")
    return K.add_skill_features(lines, K.load_vocabulary(spark, base_dir))


def skill_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return _line_features(spark, base_dir).select("source_file", "line_no", "skills_extracted", "skills_count")


def skill_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _line_features(spark, base_dir).select("source_file", "line_no", *["has_" + g for g in K.FLAG_GROUPS])


def main_technology(spark: SparkSession, base_dir: str) -> DataFrame:
    return _line_features(spark, base_dir).select("source_file", "line_no", "main_language", "main_framework")


def requires_english(spark: SparkSession, base_dir: str) -> DataFrame:
    return _line_features(spark, base_dir).select("source_file", "line_no", "requires_english")


def skill_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    return _line_features(spark, base_dir).select("source_file", "line_no", "skill_domain")


# ---------------------------------------------------------------- breakdowns


def crosstab_share(spark: SparkSession, base_dir: str, cities=("Ho Chi Minh", "Ha Noi", "Da Nang")) -> DataFrame:
    clean = clean_table(spark, base_dir).where(F.col("location").isin(*cities))
    counts = clean.groupBy("location", "remote_option").agg(F.count(F.lit(1)).alias("_n"))
    locs = counts.groupBy("location").agg(F.sum("_n").alias("_total"))
    modes = counts.where(F.col("remote_option").isNotNull()).agg(F.array_sort(F.collect_set("remote_option")).alias("_modes"))
    grid = ST.with_scalars(locs, modes).select("location", "_total", F.explode("_modes").alias("remote_option"))
    return grid.join(counts, ["location", "remote_option"], "left").select(
        "location", "remote_option", (F.coalesce(F.col("_n"), F.lit(0)) / F.col("_total")).alias("ratio")
    )


def group_means(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = feature_table(spark, base_dir).where(F.col("level").isin(*LEVEL_ORDER))
    agg = feats.groupBy("level").agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in GROUP_MEAN_COLUMNS])
    rank = F.array_position(F.array(*[F.lit(x) for x in LEVEL_ORDER]), F.col("level")).cast("int")
    return agg.select("level", rank.alias("level_rank"), *GROUP_MEAN_COLUMNS).orderBy("level_rank")


def role_framework_flows(spark: SparkSession, base_dir: str, n_roles: int = 6, n_frameworks: int = 8) -> DataFrame:
    # Both top lists rank only postings that name a role and a framework.
    feats = feature_table(spark, base_dir).where("job_title_group is not null and main_framework is not null")
    roles = ST.top_labels(feats, "job_title_group", n_roles).select("job_title_group", F.col("_rank").alias("source_node"))
    fws = ST.top_labels(feats, "main_framework", n_frameworks).select(
        "main_framework", (F.col("_rank") + n_roles).alias("target_node")
    )
    flows = feats.join(F.broadcast(roles), "job_title_group").join(F.broadcast(fws), "main_framework")
    return flows.groupBy("job_title_group", "main_framework", "source_node", "target_node").agg(
        F.count(F.lit(1)).alias("count")
    ).select(
        "job_title_group",
        "main_framework",
        "count",
        F.col("source_node").cast("int"),
        F.col("target_node").cast("int"),
    )


def _salaried_millions(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("has_salary") == 1).withColumn("salary_m", F.col("salary_avg") / 1e6)


def _top_groups_by_median(rows: DataFrame, min_n: int = 10, k: int = 10) -> DataFrame:
    rows = rows.where(F.col("job_title_group").isNotNull())
    counts = rows.groupBy("job_title_group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_n)
    top = counts.orderBy(F.desc("n"), F.asc("job_title_group")).limit(k)
    med = ST.medians(rows.join(F.broadcast(top.select("job_title_group")), "job_title_group"), ["job_title_group"], "salary_m", "median_salary_m")
    return top.join(med, "job_title_group").select("job_title_group", "n", "median_salary_m")


def salary_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return _top_groups_by_median(_salaried_millions(clean_table(spark, base_dir)))


def median_salary_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_root(spark)
    # Stored, since a filter on the salary would repeat its long expression many times.
    roles = standardized(spark, base_dir, "job_title_group", "has_salary", "salary_avg").checkpoint()
    return _top_groups_by_median(_salaried_millions(roles))


def lump_rare(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    clean = clean_table(spark, base_dir)
    top = ST.top_labels(clean, "job_title_group", k).select("job_title_group", F.lit(True).alias("_top"))
    joined = clean.select("job_id", "job_title_group").join(F.broadcast(top), "job_title_group", "left")
    return joined.select("job_id", F.when(F.col("_top"), F.col("job_title_group")).otherwise(F.lit("Other")).alias("role_label"))


def top_k_semi_join(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    clean = clean_table(spark, base_dir)
    top = ST.top_labels(clean, "location", k).select("location")
    return clean.join(F.broadcast(top), "location", "left_semi").select("job_id", "location", "salary_avg")


def spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.spearman_pairs(feature_table(spark, base_dir), SPEARMAN_FEATURES)


def linear_trend(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    feats = feature_table(spark, base_dir).where(
        F.col("experience_years").isNotNull() & F.col("skills_count").isNotNull() & F.col("job_title_group").isNotNull()
    )
    top = ST.top_labels(feats, "job_title_group", k).select("job_title_group")
    rows = feats.join(F.broadcast(top), "job_title_group").select(
        "job_title_group", "experience_years", F.col("skills_count").cast("double").alias("skills_count")
    )
    return ST.linear_fit(rows, ["job_title_group"], "experience_years", "skills_count")


def histogram(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    return ST.histogram(_salaried_millions(clean_table(spark, base_dir)), "salary_m", bins)


def kernel_density(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_table(spark, base_dir).where(
        F.col("location").isin("Ho Chi Minh", "Ha Noi")
        & F.col("level").isin("Intern/Fresher", "Junior", "Middle", "Senior", "Lead")
        & F.col("experience_years").isNotNull()
    )
    return ST.kernel_density(clean, ["location", "level"], "experience_years")


def box_stats(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    sal = _salaried_millions(clean_table(spark, base_dir))
    by_level = sal.where(F.col("level").isin(*LEVEL_ORDER[:-1])).select(
        F.lit("level").alias("dimension"), F.col("level").alias("group_value"), "salary_m"
    )
    top = ST.top_labels(sal, "location", k).select("location")
    by_loc = sal.join(F.broadcast(top), "location").select(
        F.lit("location").alias("dimension"), F.col("location").alias("group_value"), "salary_m"
    )
    return ST.box_stats(by_level.unionByName(by_loc), ["dimension", "group_value"], "salary_m")


def monthly_posting_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_table(spark, base_dir).where(F.col("posted_date").isNotNull())
    return clean.groupBy(F.date_format("posted_date", "yyyy-MM").alias("year_month"), "source").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(F.col("has_salary") == 1).alias("with_salary")
    )


def company_hiring_leaderboard(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    from hirescope.functions.text import slug

    clean = clean_table(spark, base_dir).withColumn("company_key", slug(F.col("company_name"))).where(F.col("company_key") != "")
    per = clean.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(F.col("has_salary") == 1).alias("salaried")
    )
    top = per.orderBy(F.desc("postings"), F.asc("company_key")).limit(k)
    rows = clean.join(F.broadcast(top.select("company_key")), "company_key")
    names = rows.groupBy("company_key", "company_name").agg(F.count(F.lit(1)).alias("_c")).groupBy("company_key").agg(
        F.min_by(F.col("company_name"), F.struct(-F.col("_c"), F.col("company_name"))).alias("company_name")
    )
    med = ST.medians(_salaried_millions(rows), ["company_key"], "salary_m", "median_salary_m")
    ordering = [F.desc("postings"), F.asc("company_key")]
    return (
        top.join(names, "company_key")
        .join(med, "company_key", "left")
        .select(
            F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
            "company_key",
            "company_name",
            "postings",
            "salaried",
            "median_salary_m",
        )
    )


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    std = standardized(spark, base_dir, "source_file", "source_name", "has_salary")
    rolled = std.rollup("source_name").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("has_salary") == 1).alias("salary_rows"),
        F.grouping_id().alias("_g"),
    )
    return rolled.select(
        F.when(F.col("_g") == 0, F.col("source_name")).alias("source_name"),
        "files",
        "rows",
        "salary_rows",
        (F.col("salary_rows") / F.col("rows")).alias("salary_share"),
    )


def approx_distinct_companies(spark: SparkSession, base_dir: str, rel_error: float = 0.01) -> DataFrame:
    """Distinct companies per board from HyperLogLog sketches merged map-side."""
    from hirescope.functions.text import normalize, slug

    lines = tagged_lines(spark, base_dir).select("source", slug(normalize(F.col("company_name"))).alias("company_key"))
    lines = lines.withColumn("source_name", S.source_name(F.col("source")))
    rolled = lines.rollup("source_name").agg(
        F.approx_count_distinct(F.when(F.col("company_key") != "", F.col("company_key")), rel_error).alias("companies"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_g"),
    )
    return rolled.select(F.when(F.col("_g") == 0, F.col("source_name")).alias("source_name"), "companies", "rows")
