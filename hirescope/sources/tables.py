"""Reading the landed Parquet tables by name.

Every table sits in ``<base_dir>/<name>.parquet``.  Column pruning and filter
pushdown reach the Parquet scan because callers select and filter on the
returned DataFrame before any action.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The most rows a rule or vocabulary table may hold before it is refused as
# configuration; such tables are compiled into expressions on the driver.
MAX_RULE_ROWS = 5000


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    from hirescope.session import ship_package

    ship_package(spark)
    return spark.read.parquet(table_path(base_dir, name))


def collect_small(df: DataFrame, what: str, limit: int = MAX_RULE_ROWS) -> list:
    """Collect a configuration table after proving it is small."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} holds more than {limit} rows; it is not a configuration table")
    return rows
