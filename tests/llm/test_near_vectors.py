"""Near-duplicate vectors against comparing all pairs; the vectors are made up."""

import numpy as np
import pytest

from hirescope.llm import near_vectors as nv

SCHEMA = "vec_id bigint, embedding array<float>, label int, links int"


def expected(rows, cosine):
    """id -> (number of links, smallest id of its component), by comparing all pairs."""
    good = [(i, np.array(v, np.float64), k) for i, v, k in rows if i is not None and k is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    near = {i: {j for j, w, m in good if j != i and m == k and len(w) == len(v) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine} for i, v, k in good}
    out = {}
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out[i] = (len(near.get(i, ())), min(seen)) if i is not None else (None, None)
    return out


def invented(rng):
    rows = [(i, rng.standard_normal(16).astype(np.float32).tolist(), i % 3) for i in range(150)]
    for centre, count, spread in ((1, 120, 0.03), (2, 40, 0.09), (4, 3, 0.02)):
        base = np.array(rows[centre][1])
        for _ in range(count):
            noisy = base * rng.uniform(0.5, 2) + rng.standard_normal(16) * spread * np.linalg.norm(base) / 2
            rows.append((len(rows), noisy.astype(np.float32).tolist(), rows[centre][2]))
    copy = rows[5][1]
    odd = [None, [], [0.0] * 16, [None] + copy[1:], [float("nan")] + copy[1:], [float("inf")] + copy[1:], copy[:15]]
    rows += [(len(rows) + k, v, 2) for k, v in enumerate(odd)]
    n = len(rows)
    return [*rows, (n, copy, None), (n + 1, copy, 2), (n + 2, [x * 1e-30 for x in copy], 2), (n + 1, copy, 2), (None, copy, 2)]


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_every_link_is_counted(spark, monkeypatch, block_rows):
    monkeypatch.setattr(nv, "BLOCK_ROWS", block_rows)
    rows = invented(np.random.default_rng(3))
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(5)
    found = nv.near_vectors(df, cosine=0.93, recall=0.999999).collect()
    assert len(found) == len(rows)
    want = expected(list({r[0]: r for r in rows}.values()), 0.93)
    assert {r.vec_id: (r.n_links, r.group_id) for r in found} == want


def test_recall_reaches_what_was_asked(spark):
    rng = np.random.default_rng(8)
    rows = []
    for pair in range(1500):
        v, w = rng.standard_normal((2, 64))
        w -= v * (v @ w) / (v @ v)
        angle = np.arccos(0.931)
        w = np.cos(angle) * v / np.linalg.norm(v) + np.sin(angle) * w / np.linalg.norm(w)
        rows += [(2 * pair, v.tolist(), 0), (2 * pair + 1, w.tolist(), 0)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    assert nv.near_vectors(df, cosine=0.93, recall=0.95).where("n_links = 1").count() >= 0.93 * len(rows)


def test_no_vectors(spark):
    assert nv.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
