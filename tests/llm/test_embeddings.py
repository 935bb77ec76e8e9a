"""Vector links against brute force: recall, no false link, exact copies and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from ticklake.llm import embeddings
from ticklake.llm.embeddings import group_vectors, nearest_point

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_nearest_point_is_nearest():
    x = np.random.default_rng(1).normal(size=(500, 8)) * 3
    point = nearest_point(x)
    own = ((x - point) ** 2).sum(axis=1)
    assert (point.sum(axis=1) % 2 == 0).all() and (own <= 1 + 1e-9).all()
    for root in embeddings._ROOTS:
        assert (own <= ((x - point - root) ** 2).sum(axis=1) + 1e-9).all()


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_recall_and_precision(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 64))
    noise = rng.uniform(0.02, 0.2, size=(600, 1))
    vectors = (centres[rng.integers(0, 60, 600)] + noise * rng.normal(size=(600, 64))).astype(np.float32)
    vectors[500:] = vectors[rng.integers(0, 400, 100)]
    labels = rng.integers(0, 2, 600)
    rows = [(int(i), v.tolist(), int(y)) for i, (v, y) in enumerate(zip(vectors, labels))]
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :]) & ~np.eye(600, dtype=bool)
    got = {r.vec_id: r for r in group_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    counts = np.array([got[i].n_links for i in range(600)])
    assert (counts <= linked.sum(axis=1)).all()
    assert counts.sum() >= 0.97 * linked.sum()
    reach = np.arange(600)
    for _ in range(20):
        reach = np.minimum(reach, np.where(linked, reach, 600).min(axis=1))
    same = [got[i].component_id == reach[i] and got[i].kept == (reach[i] == i) for i in range(600)]
    assert np.mean(same) > 0.97


def test_odd_rows(spark):
    rows = [
        (1, [1.0, 2.0], 0), (2, [2.0, 4.0], 0), (3, [1.0, 2.0], 1), (4, [1.0, 2.0], None), (5, None, 0), (6, [0.0, 0.0], 0),
        (7, [1.0, None], 0), (8, [float("nan"), 1.0], 0), (9, [float("inf"), 1.0], 0), (10, [], 0), (11, [1.0, 2.0, 0.0], 0),
        (12, [1e-30, 2e-30], 0), (None, [1.0, 2.0], 0), (13, [1.0, 2.0, 0.001], 0),
    ]
    got = {r.vec_id: (r.n_links, r.component_id) for r in group_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {i: (0, i) for i in [3, 4, 5, 6, 7, 8, 9, 10, None]} | {1: (2, 1), 2: (2, 1), 12: (2, 1), 11: (1, 11), 13: (1, 11)}
    assert got == expected
    assert group_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
