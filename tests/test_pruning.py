"""Queries read only the columns that their result follows from."""

import re

import pytest

from hirescope.plans import analysis, postings

KEYS = {"source_file", "line_no"}


@pytest.mark.parametrize(
    "query, columns",
    [
        (postings.language_hint, {"job_title"}),
        (postings.location_standardize, {"location"}),
        (postings.parse_dates, {"posted_date", "deadline"}),
        (postings.salary_amounts, {"salary_min", "salary_max"}),
    ],
)
def test_scan_reads_only_needed_columns(spark, small_dir, capsys, query, columns):
    query(spark, small_dir).explain("formatted")
    schemas = re.findall(r"postings_raw\.parquet\].*?ReadSchema: struct<(.*?)>\n", capsys.readouterr().out, re.S)
    assert [set(re.findall(r"(\w+):", schema)) for schema in schemas] == [KEYS | columns]


def test_clean_table_is_built_without_skill_features(spark, small_dir, tmp_path, monkeypatch):
    """A link to the tables counts as a new input, so nothing stored earlier is read."""
    (tmp_path / "tables").symlink_to(small_dir)
    monkeypatch.setattr(analysis.K, "add_skill_features", lambda *_: pytest.fail("skill features were built"))
    assert analysis.clean_table(spark, str(tmp_path / "tables")).count() > 0


def test_salary_and_texts_take_one_python_pass(spark, small_dir, capsys):
    postings.standardized(spark, small_dir, "job_title_group", "salary_avg").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_long_texts_are_not_moved_to_compare_lines(spark, small_dir, capsys):
    postings.exact_dedup_keys(spark, small_dir).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert moved and not any("job_description" in columns for columns in moved)
