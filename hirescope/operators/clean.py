"""The cleaning run: landed lines to one standardised row per posting.

Steps: keep the best line per exact key, drop fuzzy duplicates within each block,
then keep the earliest line per job id.  These steps see only keys, score, date and
salary of a line; the full set of clean columns is derived afterwards, for the
surviving lines alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.rules import RuleBook
from hirescope.operators.dedup import exact_dedup, fuzzy_dedup
from hirescope.operators.landing import number_lines
from hirescope.operators.standardize import standardize_postings
from hirescope.session import checkpoint_root

# The clean posting table, in column order.
CLEAN_COLUMNS = [
    ("job_id", "job_id"),
    ("source", "source_name"),
    ("crawl_date", "crawl_date"),
    ("job_title", "job_title"),
    ("job_title_group", "job_title_group"),
    ("company_name", "company_name"),
    ("location", "primary_city"),
    ("primary_city", "primary_city"),
    ("location_bucket", "location_bucket"),
    ("company_type", "company_type_label"),
    ("level", "level_label"),
    ("experience_years", "experience_value"),
    ("experience_band", "experience_band"),
    ("salary_min", "salary_min"),
    ("salary_max", "salary_max"),
    ("salary_avg", "salary_avg"),
    ("salary_currency", "salary_currency"),
    ("has_salary", "has_salary"),
    ("location_list", "location_list"),
    ("is_multi_location", "is_multi_location"),
    ("remote_option", "remote_label"),
    ("remote_option_raw", "remote_option"),
    ("tech_stack", "tech_stack"),
    ("company_type_raw", "company_type"),
    ("company_type_inferred", "company_type_inferred"),
    ("company_industry", "company_industry"),
    ("job_description", "job_description"),
    ("posted_date", "posted_ts"),
    ("deadline", "deadline_ts"),
    ("salary_band", "salary_band"),
    ("salary_is_estimated", "salary_is_estimated"),
    ("salary_min_original", "salary_min_original"),
    ("salary_max_original", "salary_max_original"),
    ("currency_original", "currency_original"),
    ("location_raw", "location"),
    ("experience_raw", "experience_years"),
    ("level_inferred", "level_inferred"),
    ("primary_language_hint", "primary_language_hint"),
    ("job_title_raw", "job_title"),
    ("currency", "currency"),
]

# What deduplication needs to know of a line.
DEDUP_COLUMNS = [
    "source_file",
    "line_no",
    "row_seq",
    "job_id",
    "exact_key",
    "block_key",
    "title_key",
    "posted_ts",
    "salary_avg",
    "row_quality_score",
]


def dedup_keys(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """``DEDUP_COLUMNS`` of each line, once and numbered in input order.

    They are derived before lines are compared and numbered, so that the long texts of a
    line aren't moved for it."""
    keys = standardize_postings(lines, rules, [c for c in DEDUP_COLUMNS if c != "row_seq"])
    return number_lines(keys.dropDuplicates(["source_file", "line_no"]))


def surviving_lines(std: DataFrame) -> DataFrame:
    """(source_file, line_no) of the lines left by exact, fuzzy and job-id deduplication.

    The exact-kept keys are checkpointed because the fuzzy step reads them several times."""
    checkpoint_root(std.sparkSession)
    kept = exact_dedup(std.select(*DEDUP_COLUMNS, F.col("row_seq").alias("id"))).checkpoint()
    fuzzy = fuzzy_dedup(kept)
    unique = kept.join(fuzzy.where(F.col("fuzzy_kept") == 1).select("id"), "id", "left_semi")
    first = F.min_by(F.struct("source_file", "line_no"), "row_seq")
    return unique.groupBy("job_id").agg(first.alias("line")).select("line.*")


def clean_postings(lines: DataFrame, rules: RuleBook, carried: list[str] | None = None) -> DataFrame:
    """The 40-column clean posting table (one row per job_id).

    ``lines`` are tagged as by :func:`hirescope.operators.landing.repeated_lines`; copies of a line count once.
    Columns of ``lines`` named in ``carried`` follow unchanged; no rule reads them."""
    survivors = surviving_lines(dedup_keys(lines, rules))
    kept = lines.join(survivors, ["source_file", "line_no"], "left_semi").dropDuplicates(["source_file", "line_no"])
    std = standardize_postings(kept, rules, list(dict.fromkeys([*(src for _, src in CLEAN_COLUMNS), *(carried or [])])))
    return std.select(*[F.col(src).alias(name) for name, src in CLEAN_COLUMNS], *(carried or []))
