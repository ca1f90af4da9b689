"""Named posting queries: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the landed tables as ``<name>.parquet``.  The functions
only declare plans; nothing is collected except the two small rule tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.rules import load_rulebook
from hirescope.operators import standardize as S
from hirescope.operators.clean import DEDUP_COLUMNS, dedup_keys
from hirescope.operators.dedup import exact_dedup, fuzzy_dedup, fuzzy_pairs
from hirescope.operators.landing import board_from_stem, crawl_time_from_stem, distinct_lines, file_stem, land_lines, repeated_lines
from hirescope.sources.tables import read_table

KEY = ["source_file", "line_no"]


def landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed raw lines: each (source_file, line_no) once, tagged and numbered."""
    return land_lines(read_table(spark, base_dir, "postings_raw"))


def tagged_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`landed_lines` without the numbering, which few queries need."""
    return distinct_lines(read_table(spark, base_dir, "postings_raw"))


def standardized(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The named derived columns of each line; only what they follow from is read."""
    return S.standardize_postings(tagged_lines(spark, base_dir), load_rulebook(spark, base_dir), list(columns))


def ingest_raw_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed_lines(spark, base_dir)


def file_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "postings_raw").select("source_file", "line_no")
    per_file = raw.groupBy("source_file").agg(F.count_distinct("line_no").alias("n_lines"))
    stem = file_stem(F.col("source_file"))
    src = board_from_stem(stem)
    return per_file.select(
        "source_file",
        src.alias("source"),
        S.source_name(src).alias("source_name"),
        crawl_time_from_stem(stem).alias("crawl_date"),
        "n_lines",
    )


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(spark, base_dir, {c: c for c in S.FREE_TEXT_COLUMNS})


def slug_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(spark, base_dir, {"title_slug": "title_slug", "company_key": "company_key", "location_slug": "location_slug"})


def location_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(spark, base_dir, {c: c for c in ["location_list", "primary_city", "location_bucket", "is_multi_location"]})


def _std_select(spark: SparkSession, base_dir: str, cols: dict) -> DataFrame:
    std = standardized(spark, base_dir, *KEY, *dict.fromkeys(cols.values()))
    return std.select(*KEY, *[F.col(src).alias(name) for name, src in cols.items()])


def remote_option(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(spark, base_dir, {"remote_option": "remote_label"})


def salary_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(spark, base_dir, {"salary_min_amount": "salary_min_amount", "salary_max_amount": "salary_max_amount"})


def infer_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(spark, base_dir, {"inferred_currency": "inferred_currency"})


def salary_to_vnd(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(
        spark,
        base_dir,
        {
            "salary_min_original": "salary_min_original_pre",
            "salary_max_original": "salary_max_original_pre",
            "salary_min_vnd": "salary_min_vnd",
            "salary_max_vnd": "salary_max_vnd",
        },
    )


def salary_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    names = [
        "salary_min",
        "salary_max",
        "salary_avg",
        "salary_min_original",
        "salary_max_original",
        "salary_currency",
        "currency_original",
        "salary_is_estimated",
        "has_salary",
        "salary_band",
    ]
    return _std_select(spark, base_dir, {n: n for n in names})


def experience_years_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(
        spark,
        base_dir,
        {"experience_raw": "experience_years", "experience_years": "experience_value", "experience_band": "experience_band"},
    )


def seniority_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(spark, base_dir, {"level": "level_label", "level_inferred": "level_inferred"})


def role_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(spark, base_dir, {"job_title_group": "job_title_group"})


def company_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(
        spark,
        base_dir,
        {
            "company_type": "company_type_label",
            "company_type_raw": "company_type",
            "company_type_inferred": "company_type_inferred",
        },
    )


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(spark, base_dir, {"posted_date": "posted_ts", "deadline": "deadline_ts"})


def match_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(
        spark,
        base_dir,
        {"title_key": "title_key", "company_key": "company_key", "exact_key": "exact_key", "block_key": "block_key"},
    )


def row_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(spark, base_dir, {"row_quality_score": "row_quality_score"})


def job_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(spark, base_dir, {"job_id": "job_id"})


def language_hint(spark: SparkSession, base_dir: str) -> DataFrame:
    return _std_select(spark, base_dir, {"primary_language_hint": "primary_language_hint"})


def _numbered(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_keys(repeated_lines(read_table(spark, base_dir, "postings_raw")), load_rulebook(spark, base_dir))


def exact_dedup_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    std = _numbered(spark, base_dir)
    return exact_dedup(std, ["source_file", "line_no"]).select(
        "exact_key", "source_file", "line_no", "n_rows"
    )


def _exact_kept(spark: SparkSession, base_dir: str) -> DataFrame:
    std = _numbered(spark, base_dir)
    return exact_dedup(std.select(*DEDUP_COLUMNS, F.col("row_seq").alias("id"))).checkpoint()


def fuzzy_duplicate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = _exact_kept(spark, base_dir)
    pairs = fuzzy_pairs(kept)
    ids = kept.select("id", "source_file", "line_no")
    a = ids.select(F.col("id").alias("a_id"), F.col("source_file").alias("a_source_file"), F.col("line_no").alias("a_line_no"))
    b = ids.select(F.col("id").alias("b_id"), F.col("source_file").alias("b_source_file"), F.col("line_no").alias("b_line_no"))
    return pairs.join(a, "a_id").join(b, "b_id").select(
        "a_source_file", "a_line_no", "b_source_file", "b_line_no", "similarity"
    )


def fuzzy_dedup_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = _exact_kept(spark, base_dir)
    decided = fuzzy_dedup(kept)
    ids = kept.select("id", "source_file", "line_no")
    by = ids.select(F.col("id").alias("kept_by"), F.col("source_file").alias("kept_source_file"), F.col("line_no").alias("kept_line_no"))
    return (
        decided.join(ids, "id")
        .join(by, "kept_by", "left")
        .select("source_file", "line_no", "fuzzy_kept", "kept_source_file", "kept_line_no")
    )
