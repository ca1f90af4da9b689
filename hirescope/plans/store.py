"""Materialised intermediate tables.

Expensive shared steps (the clean table, its features) are written once per
session and input version under ``spark.checkpoint.dir`` and read back by every
query that needs them.  Reading back also cuts lineage.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.session import checkpoint_root
from hirescope.sources.tables import table_path

_TABLES: dict = {}


def input_version(spark: SparkSession, base_dir: str, names: list[str]) -> str:
    """A key that changes when a file of any input table is added, removed or rewritten.

    Spark lists the files, on whatever file system they are; their content isn't read."""
    paths = [table_path(base_dir, n) for n in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    seen = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    total = files.agg(F.count(F.lit(1)), F.sum(seen)).first()
    return hashlib.sha1(f"{names}:{total[0]}:{total[1]}".encode()).hexdigest()[:16]


def materialized(spark: SparkSession, base_dir: str, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    root = checkpoint_root(spark)
    version = input_version(spark, base_dir, inputs)
    app = spark.sparkContext.applicationId
    key = (app, os.path.abspath(base_dir), name, version)
    if key not in _TABLES:
        path = os.path.join(root, f"{name}-{version}-{app}")
        build().write.mode("overwrite").parquet(path)
        _TABLES[key] = spark.read.parquet(path)
    return _TABLES[key]
