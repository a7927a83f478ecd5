"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from matchform.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, queries, count=20):
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], np.float32).astype(float)
    result = {}
    for query in queries:
        own = vectors[ids == query][0]
        scores = np.array([v @ own for v in vectors])
        order = [i for i in np.lexsort((ids, -scores.round(9))) if ids[i] != query][:count]
        result[query] = ids[order].tolist()
    return result


def found(spark, rows, extra=()):
    table = spark.createDataFrame([*rows, *extra], SCHEMA)
    result = nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    lists = {}
    for r in result:
        lists.setdefault(r["query_id"], []).append(r["vec_id"])
    return lists


def test_recall_with_copies_and_uneven_lengths(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 32))
    rows = [(i, (centres[i % 6] + rng.normal(size=32)).tolist(), 0) for i in range(600)]
    rows += [(i, rows[40][1], 0) for i in range(600, 700)]  # many copies of one vector
    expected = brute_force(rows, [r[0] for r in rows if r[0] % 20 == 0])
    got = found(spark, rows)
    assert got.keys() == expected.keys()
    assert np.mean([len(set(got[q]) & set(expected[q])) / 20 for q in expected]) >= 0.9
    assert got[40] == expected[40] and got[640] == expected[640]


def test_recall_does_not_depend_on_lengths(spark):
    rng = np.random.default_rng(7)
    units = rng.normal(size=(5000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    one_long = np.where(np.arange(5000) == 7, 2.0, 1.0)
    for lengths in (one_long, rng.choice([1.0, 1.3], 5000), rng.lognormal(sigma=0.5, size=5000)):
        rows = [(i, vector, 0) for i, vector in enumerate((units * lengths[:, None]).tolist())]
        expected = brute_force(rows, range(0, 5000, 100))
        got = found(spark, rows)
        assert np.mean([len(set(got[q]) & set(expected[q])) / 20 for q in expected]) >= 0.9


def test_few_rows_are_searched_whole_and_odd_ones_left_out(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=8).tolist(), 0) for i in range(0, 30, 5)]
    odd = [(100, None, 0), (120, [0.0] * 8, 0), (140, [1.0, None] * 4, 0), (160, [float("nan")] * 8, 0), (180, [float("inf")] * 8, 0), (200, [1.0], 0)]
    assert found(spark, rows, odd) == brute_force(rows, [0, 20])
    assert found(spark, []) == {}
