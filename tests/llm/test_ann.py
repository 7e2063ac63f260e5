"""Nearest vectors against a comparison with every row."""

from __future__ import annotations

import numpy as np
import pytest

from seatrack.llm import ann
from seatrack.llm.ann import nearest, nearest_vectors
from tests.conftest import data_root


def brute(rows, every, k):
    rows = sorted({(i, tuple(v)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)})
    ids, vecs = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    out = {}
    for q, v in zip(ids, vecs):
        if q % every == 0:
            scores = vecs @ v
            out[q] = [(ids[j], scores[j]) for j in np.lexsort((ids, -scores.round(12))) if ids[j] != q][:k]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_recall(spark, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root()}/{folder}/embeddings.parquet").collect()]
    want, got = brute(rows, 50, 5), {}
    for r in nearest_vectors(spark, f"{data_root()}/{folder}").collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(want)
    hits = sum(len({v for v, _ in got[q].values()} & {v for v, _ in want[q]}) for q in want)
    assert hits >= 0.95 * sum(map(len, want.values()))
    exact = {i: np.array(v, float) for i, v in rows if v}
    for q, found in got.items():
        assert sorted(found) == [1, 2, 3, 4, 5]
        for v, score in found.values():
            assert score == pytest.approx(exact[q] @ exact[v] / np.linalg.norm(exact[q]) / np.linalg.norm(exact[v]), abs=1e-12)


def test_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(ann, "SLICE", 2)
    monkeypatch.setattr(ann, "PART", 1)
    rows = [(i, [1.0, 0.0]) for i in range(9)] + [(20, [0.0, 2.0]), (21, [3.0, 3.0]), (21, [3.0, 3.0]), (30, [0.0, 0.0]), (40, None), (None, [1.0, 1.0]), (50, [float("nan"), 1.0]), (60, [None, 1.0]), (70, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(df, every=4, k=3).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    want = {q: [(i + 1, v) for i, (v, _) in enumerate(found)] for q, found in brute(rows[:-1], 4, 3).items()}
    assert {q: sorted(v) for q, v in got.items()} == want
    assert nearest(df.limit(0), every=4).count() == 0
    assert nearest(df.limit(2), every=1).count() == 2


def test_ties_go_to_the_smallest_ids(spark):
    # Fifteen different vectors at the same angle to the first, in an order that tells nothing.
    rows = [(0, [1.0, 0.0])] + [(i, [float(2**i), float(2**i)]) for i in (9, 4, 15, 1, 12, 7, 3, 14, 2, 11, 5, 13, 8, 6, 10)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [(r.rank, r.vec_id) for r in nearest(df, every=100).orderBy("rank").collect()] == [(i, i) for i in range(1, 6)]
