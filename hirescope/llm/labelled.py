"""Training examples for text classifiers: a bounded sample of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents, the same ones in every run.

    Rows with a null id or label are no examples.  The sample is small enough to
    be sent to the documents, which therefore aren't shuffled.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64(id_col), id_col, "label").limit(limit)
    return docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col).select("text", "label")
