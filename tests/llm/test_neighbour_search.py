"""Nearest neighbours against brute force on vectors drawn for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tatlens.llm import neighbour_search
from tatlens.llm.neighbour_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def recall(spark, vectors: np.ndarray, every: int, k: int = 20) -> float:
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    rows = nearest_neighbours(frame, F.col("vec_id") % every == 0, k).collect()
    score = vectors[::every].astype(np.float64) @ vectors.astype(np.float64).T
    score[np.arange(len(score)), np.arange(0, len(vectors), every)] = -np.inf
    best = np.argsort(-score, axis=1, kind="stable")[:, :k]
    wanted = {(q * every, int(v)) for q, row in enumerate(best) for v in row}
    assert all(r.score == pytest.approx(score[r.query_id // every, r.vec_id], abs=1e-12) for r in rows)
    assert len(rows) == len(wanted)
    return len(wanted & {(r.query_id, r.vec_id) for r in rows}) / len(wanted)


def test_recall_over_several_shards(spark, monkeypatch):
    """Directions without any structure are the hardest case; a cluster of near copies must stay reachable."""
    monkeypatch.setattr(neighbour_search, "SHARD_ROWS", 3000)
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((8000, 48)).astype(np.float32)
    vectors[100:160] = vectors[100] + 0.01 * draw.standard_normal((60, 48))
    assert recall(spark, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 20) > 0.95


def test_long_vectors_win(spark):
    draw = np.random.default_rng(8)
    vectors = (draw.standard_normal((3000, 24)) * draw.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    assert recall(spark, vectors, 30) > 0.9


def test_odd_rows(spark):
    """Copies rank by id, a query's own row is left out but its copies are not, and unusable vectors take no part."""
    rows = [(i, [1.0, 0.0], 0) for i in range(40)] + [(40, [0.0, 1.0], 0), (40, [0.5, 0.5], 0), (41, None, 0), (42, [0.0, 0.0], 0),
                                                      (43, [float("nan"), 1.0], 0), (44, [1.0, None], 0), (None, [1.0, 1.0], 0), (60, [1.0, 2.0, 3.0], 0)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect()
    got = {q: [r.vec_id for r in found if r.query_id == q] for q in (0, 20, 60)}
    assert got == {0: [1, 2, 3, 4, 5], 20: [0, 1, 2, 3, 4], 60: []}
    assert sum(r.query_id == 40 for r in found) == 10
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
