"""Tables that a job writes to cut lineage, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.session import scratch_path


class Scratch:
    """Writes intermediate tables of one job run and deletes those it wrote.

    A table read back from here doesn't recompute what led to it, also when
    executors are lost.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = scratch_path(spark, job)
        self._written: list[str] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self._root}/{name}-{len(self._written)}"
        df.write.parquet(path)
        self._written.append(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, table: DataFrame) -> None:
        """Delete a table that ``keep`` returned."""
        files = table.inputFiles()
        for path in self._written:
            if any(f"{path}/".removeprefix("file://") in f for f in files):
                at = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                at.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(at, True)
