"""Memory that a Python task needs for the word n-grams of many texts."""

import tracemalloc

import pyarrow as pa

from hirescope.llm.ngram_join import _may_be_among, _sets, _whole_sets, frequent_ngrams


def test_ngrams_of_many_texts_are_made_in_small_slices():
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(300)) for i in range(3000)])
    tracemalloc.start()
    sizes = [len(grams) for grams in _sets(texts, 5)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sizes) == 3000 and max(sizes) == 296
    assert peak < 25e6


def test_ngrams_count_as_frequent_from_three_texts_on(spark):
    texts = ["a b c"] * 4 + ["d e f"] * 3 + ["g h i"] * 2 + ["j k l", None, ""]
    _, times = frequent_ngrams(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), 3)
    assert sorted(times.tolist()) == [3, 4]


def test_ngrams_are_handed_over_in_small_pieces():
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(300)) for i in range(3000)])
    pieces = list(_whole_sets(5).func(iter([texts])))
    assert sum(map(len, pieces)) == 3000
    assert max(len(piece) for piece in pieces) < 1000


def test_rows_with_a_known_id_are_found_without_python(spark):
    rows = spark.createDataFrame([(i, f"text {i}") for i in range(2000)] + [(7, "again"), (None, "none")], "id long, text string")
    found = _may_be_among(rows, spark.createDataFrame([(7,), (7,), (1999,), (5000,)], "id long"))
    assert found.columns == ["id", "text"]
    assert {(7, "text 7"), (7, "again"), (1999, "text 1999")} <= {tuple(r) for r in found.collect()}
    assert found.count() < 10
    assert "Python" not in found._jdf.queryExecution().optimizedPlan().toString()
