"""Files that jobs read and tables that they leave."""

import json
from datetime import datetime

import pytest
from hirescope.operators.landing import land_lines
from hirescope.sources.files import read_board_files, read_posting_csv, read_posting_json, write_csv


def test_csv_files_with_differing_headers(spark, tmp_path):
    (tmp_path / "itviec_jobs_20260301_101500.csv").write_text(
        'job_title,location,job_description\n"Dev ""Java""",Hà Nội,"one\ntwo, three"\nTester,,N/A\n', encoding="utf-8"
    )
    (tmp_path / "TopCV_jobs.csv").write_text("deadline,job_title,unknown\n01/04/2026,Kế toán,x\n", encoding="utf-8")
    rows = land_lines(read_posting_csv(spark, str(tmp_path))).orderBy("row_seq").collect()
    got = [(r.source, r.line_no, r.job_title, r.location, r.job_description, r.deadline) for r in rows]
    assert got == [
        ("topcv", 1, "Kế toán", None, None, "01/04/2026"),
        ("itviec", 1, 'Dev "Java"', "Hà Nội", "one\ntwo, three", None),
        ("itviec", 2, "Tester", None, None, None),
    ]


def test_json_arrays_keep_numbers_as_text(spark, tmp_path):
    postings = [{"job_title": "Dev", "salary_min": 15000000, "salary_currency": "VND"}, {"job_title": None, "level": "Junior"}]
    (tmp_path / "topdev_jobs.json").write_text(json.dumps(postings, indent=1))
    rows = read_posting_json(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.job_title, r.salary_min, r.currency, r.level) for r in rows] == [
        (1, "Dev", "15000000", "VND", None),
        (2, None, None, None, "Junior"),
    ]


def test_csv_round_trip(spark, tmp_path):
    texts = ['say "hi"', "two\nlines, one comma", "Đà Nẵng", " spaced ", "back\\slash", '\\"', None]
    rows = spark.createDataFrame([(str(i), t, "x") for i, t in enumerate(texts)], "level string, job_title string, location string")
    write_csv(rows.coalesce(1), str(tmp_path / "out"))
    back = read_posting_csv(spark, str(tmp_path / "out")).orderBy("line_no").collect()
    assert [r.job_title for r in back] == texts


def test_whole_numbers_are_read_with_their_record(spark, tmp_path, capsys):
    """Numbers read as text would be fetched from the file one by one."""
    (tmp_path / "feed.json").write_text('[{"pay": 15000000, "rate": 2.50, "note": 7, "tags": [1, "a"]}, {"pay": null, "rate": 3, "note": "x"}]')
    records = read_board_files(spark, str(tmp_path))
    assert [(r.pay, r.rate, r.note, r.tags) for r in records.orderBy("line_no").collect()] == [("15000000", "2.50", "7", ["1", "a"]), (None, "3", "x", None)]
    records.explain("formatted")
    assert "pay:bigint" in capsys.readouterr().out
