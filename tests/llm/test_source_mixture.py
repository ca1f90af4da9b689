"""The corpus mixture on made-up tables with sources of very different sizes."""

import collections

import pytest
from pyspark.sql import functions as F

from hirescope.llm.queries import with_copies


@pytest.mark.parametrize("large", [98, 102, 500])
def test_a_large_source_pushes_no_text_out(spark, large):
    sizes = {"src0": large} | {f"src{i}": 75 for i in range(1, 13)}
    rows = [(f"{source}-{i}", source, "en", 400) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([*rows, ("none", None, None, None)], "doc_id string, source string, lang string, size int")
    got = with_copies(docs, F.col("size")).collect()
    tokens = collections.Counter()
    for r in got:
        tokens[r.mix_group] += r.copies * r.mix_tokens
    assert len(got) == len(rows) + 1 and all(1 <= r.copies <= 4 for r in got)
    if large < 500:  # beyond, the mixture would have to be more than twice the documents
        assert abs(tokens["first"] - tokens["second"]) <= 0.02 * tokens["first"]
