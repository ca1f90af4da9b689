"""Crawl files of job boards: CSV with differing headers, and JSON arrays.

Both readers return one row per posting with ``source_file``, ``line_no`` (from 1
within the file) and the landed text columns, ready for
:func:`hirescope.operators.landing.land_lines`.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType

from hirescope.operators.landing import POSTING_TEXT_COLUMNS

# Quotes are doubled inside quoted text, which may hold line breaks.
CSV_FORMAT = {"quote": '"', "escape": '"', "multiLine": "true"}


def _file_name() -> Column:
    """Spark writes blanks and brackets of a name as they are written in a URL."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("source_file")


def _line_no(first: int) -> Column:
    """Place of a row in its file; a file with multi-line values is read by one task, in order."""
    in_file = Window.partitionBy("source_file").orderBy("_place")
    return (F.row_number().over(in_file) - 1 + first).cast("bigint")


def read_posting_csv(spark: SparkSession, path: str, max_columns: int = 64) -> DataFrame:
    """Postings from CSV files under ``path``, each with its own header line.

    Columns are found by the name in the file's header, so files may order them
    differently or lack some (null).  All values stay text; an empty value is null.
    A file with more than ``max_columns`` columns is an error.
    """
    names = [f"c{i}" for i in range(max_columns + 1)]
    cells = spark.read.schema(", ".join(f"{c} string" for c in names)).options(**CSV_FORMAT).csv(path)
    too_wide = F.raise_error(F.lit(f"a posting file has more than {max_columns} columns"))
    placed = cells.select(
        _file_name(),
        F.monotonically_increasing_id().alias("_place"),
        F.when(F.col(names[-1]).isNotNull(), too_wide.cast("array<string>")).otherwise(F.array(*names[:-1])).alias("cells"),
    )
    in_file = Window.partitionBy("source_file").orderBy("_place")
    rows = placed.select("source_file", "cells", F.first("cells").over(in_file).alias("header"), _line_no(0).alias("line_no"))
    values = [F.get("cells", (F.array_position("header", F.lit(c)) - 1).cast("int")).alias(c) for c in POSTING_TEXT_COLUMNS]
    return rows.where("line_no > 0").select("source_file", "line_no", *values)


def read_posting_json(spark: SparkSession, path: str) -> DataFrame:
    """Postings from JSON files under ``path``, each an array of objects; numbers are kept as text."""
    schema = ", ".join(f"{c} string" for c in [*POSTING_TEXT_COLUMNS, "salary_currency"])
    rows = spark.read.schema(schema).option("multiLine", "true").json(path)
    placed = rows.select(_file_name(), F.monotonically_increasing_id().alias("_place"), "*")
    return (
        placed.withColumn("line_no", _line_no(1))
        .withColumn("currency", F.coalesce("currency", "salary_currency"))
        .select("source_file", "line_no", *POSTING_TEXT_COLUMNS)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with headers, replacing ``path``; null is an empty value, lists are joined by ``", "``."""
    flat = [F.array_join(c, ", ").alias(c) if kind.startswith("array") else F.col(c) for c, kind in df.dtypes]
    keep_spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.select(*flat).write.mode("overwrite").options(header="true", nullValue="", quote='"', escape='"', **keep_spaces).csv(path)


def read_board_files(spark: SparkSession, path: str) -> DataFrame:
    """All records of the CSV and JSON files in ``path``, with every column that any of them has.

    CSV files (``*.csv``) start with a header line each; JSON files (``*.json``) hold an
    array of objects.  Columns are matched by name, so the order of columns and files doesn't
    matter; a column that a file lacks is null.  Values are text as written, numbers in plain
    digits.  A list stays a list, and text of other files in the same column a list of one.

    Adds ``source_file``, the name of the record's file, and ``line_no``, its place there from 1,
    unless the file states one itself.  No file at all is an error.
    """
    parts = [*_csv_records(spark, path), *_json_records(spark, path)]
    if not parts:
        raise FileNotFoundError(f"no CSV or JSON file in {path}")
    lists = {c for part in parts for c, kind in part.dtypes if kind.startswith("array")}
    for i, part in enumerate(parts):
        texts = [c for c, kind in part.dtypes if c in lists and not kind.startswith("array")]
        parts[i] = part.withColumns({c: F.when(_column(c).isNotNull(), F.array(_column(c))) for c in texts}) if texts else part
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _located(records: DataFrame) -> DataFrame:
    placed = records.withColumn("source_file", _file_name())
    if "line_no" in records.columns:
        return placed
    return placed.withColumn("_place", F.monotonically_increasing_id()).withColumn("line_no", _line_no(1).cast("string")).drop("_place")


def _csv_records(spark: SparkSession, path: str) -> list[DataFrame]:
    """One table for each header that CSV files in ``path`` have; only headers and file names come to the driver."""
    lines = spark.read.option("pathGlobFilter", "*.csv").text(path)
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    placed = lines.select("value", place.alias("place"), F.col("_metadata.file_path").alias("file"))
    headers = placed.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    found = []
    for row in headers.groupBy("header").agg(F.array_sort(F.collect_list("file")).alias("files")).orderBy("header").collect():
        names = next(csv.reader([row["header"].removeprefix("\ufeff")]))
        schema = StructType([StructField(name, StringType()) for name in names])
        files = [re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(file)) for file in row["files"]]
        found.append(_located(spark.read.schema(schema).options(header="true", **CSV_FORMAT).csv(files)))
    return found


def _as_written(kind: DataType) -> DataType:
    """The type that keeps all values below ``kind`` as they are written."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _as_written(f.dataType)) for f in kind])
    return ArrayType(_as_written(kind.elementType)) if isinstance(kind, ArrayType) else StringType()


def _json_records(spark: SparkSession, path: str) -> list[DataFrame]:
    """The records of all JSON files in ``path``.

    To keep a number as text, Spark reads it from the file a second time, with some
    kilobytes around it.  Columns of whole numbers are therefore read as numbers.
    """
    files = spark.read.option("pathGlobFilter", "*.json")
    if files.format("binaryFile").load(path).select("path").isEmpty():
        return []
    found = spark.read.options(pathGlobFilter="*.json", multiLine="true").json(path).schema
    whole = [f.name for f in found if isinstance(f.dataType, LongType)]
    schema = StructType([StructField(f.name, f.dataType if f.name in whole else _as_written(f.dataType)) for f in found])
    records = _located(spark.read.schema(schema).options(pathGlobFilter="*.json", multiLine="true").json(path))
    return [records.withColumns({c: _column(c).cast("string") for c in whole})]
