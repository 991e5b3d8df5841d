from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.neighbours import nearest_neighbours


def _brute_force(ids, vectors, queries, k):
    best = {}
    for q in queries:
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:k]
        best[ids[q]] = [(int(ids[i]), scores[i]) for i in order]
    return best


def _found(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("group_rows", [16_384, 300])
def test_recall_with_copies_and_lengths(spark, group_rows):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16))
    vectors[:900] = vectors[0]
    vectors[900:1500] = vectors[900] + rng.normal(scale=0.01, size=(600, 16))
    vectors[1500:] *= rng.uniform(0.5, 2, size=(1500, 1))
    ids = rng.permutation(3000)
    table = spark.createDataFrame([(int(i), v.tolist(), 0) for i, v in zip(ids, vectors, strict=True)], "vec_id long, embedding array<double>, rank int")
    result = _found(nearest_neighbours(table, F.col("vec_id") % 20 == 0, min_search=100, group_rows=group_rows).collect())
    truth = _brute_force(ids, vectors, np.flatnonzero(ids % 20 == 0), 20)
    assert set(result) == set(truth)
    hits = [len({i for i, _ in result[q]} & {i for i, _ in truth[q]}) / 20 for q in truth]
    assert np.mean(hits) >= 0.9
    copies = [q for q in truth if q in set(ids[:900].tolist())]
    assert all([i for i, _ in result[q]] == [i for i, _ in truth[q]] for q in copies)


def test_recall_on_vectors_without_clusters(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    result = _found(nearest_neighbours(table, F.col("vec_id") % 20 == 0, min_search=0).collect())
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding and None not in r.embedding]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and any(v)]
    ids = np.array([i for i, _ in rows])
    truth = _brute_force(ids, np.array([v for _, v in rows], float), np.flatnonzero(ids % 20 == 0), 20)
    assert np.mean([len({i for i, _ in result[q]} & {i for i, _ in truth[q]}) / 20 for q in truth]) >= 0.93


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.5, 0.5]), (20, [0.5, 0.5]), (3, [2.0, 1.0]), (4, None), (5, [0.0, 0.0]), (40, [1.0, None])]
    rows += [(60, [float("nan"), 1.0]), (7, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (8, [float("inf"), 1.0]), (9, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = _found(nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect())
    assert found == {0: [(3, 2.0), (20, 0.5)], 20: [(3, 1.5), (0, 0.5)]}
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
