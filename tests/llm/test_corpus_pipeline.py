"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline


def test_mixing_keeps_columns_that_it_uses_itself(spark):
    rows = [(i, "some words", "en" if i % 2 else None, f"src{i % 20}", 77, "mine", 5, i * 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, copies int, mix_group string, mix_tokens int, bytes int")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) == set(rows)
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0
