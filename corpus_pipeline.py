"""A training corpus from raw documents: filtered, deduplicated, decontaminated,
mixed and sharded.

``run(spark, base_dir)`` reads ``documents``, ``labels`` and ``benchmark`` from
``base_dir``.  Each stage works on all that the one before kept, as a table of its
own, so a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.decontaminate import decontaminate
from hirescope.llm.ngram_join import one_per_group
from hirescope.llm.quality import quality, train_quality
from hirescope.llm.queries import with_copies
from hirescope.llm.scratch import Scratch
from hirescope.llm.sharding import shard
from hirescope.sources.tables import read_table

SHARDS = 40


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly of low quality."""
    model = train_quality(docs, read_table(spark, base_dir, "labels"))
    return docs.where(quality(docs, model) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return one_per_group(docs, n=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return decontaminate(docs, read_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Bring sources and languages to their target weights, repeating documents of scarce ones."""
    # Packed, so that columns of the documents may have the names that mixing adds.
    packed = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "lang", "source", F.octet_length("text").alias("bytes"))
    chosen = with_copies(packed, F.col("bytes")).where("copies > 0")
    return chosen.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def cut_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the shard and slot of every document."""
    return shard(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_texts),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents and return them with their shards and slots."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, base_dir), name)
    return docs
