"""Vector codes against plain Lloyd rounds over all pairs of parts and entries."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from matchform.llm.vector_codes import compressed_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts=16, size=64, rounds=2):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    ints = np.array([[math.floor(256 * float(np.float32(x))) for x in r[1]] for r in kept]).reshape(len(kept), parts, -1)
    books = [ints[:size, p].copy() for p in range(parts)]

    def assign():
        return [((ints[:, p, None] - books[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(parts)]

    for _ in range(rounds):
        for p, codes in enumerate(assign()):
            for e in set(codes.tolist()):
                books[p][e] = [sum(column) // len(column) for column in ints[codes == e, p].T.tolist()]
    codes = assign()
    errors = sum(((ints[:, p] - books[p][codes[p]]) ** 2).sum(axis=1) for p in range(parts)).tolist()
    by_label = {}
    for r, e in zip(kept, errors):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    sha = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted(
        (r[0], "".join(f"{codes[p][i]:02x}" for p in range(parts)), errors[i], by_label[r[2]], sha) for i, r in enumerate(kept)
    )


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 1 << 30), st.integers(1, 300), st.integers(1, 64), st.integers(1, 5), st.sampled_from([2, 9, 400]))
def test_trees_find_what_all_pairs_find(seed, n, size, width, spread):
    rng = np.random.default_rng(seed)
    points, entries = rng.integers(-spread, spread, (n, width)), rng.integers(-spread, spread, (size, width))
    expected = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    nearest, counts, sums = nearest_entries(points, entries)
    assert nearest.tolist() == expected.tolist()
    assert counts.tolist() == np.bincount(expected, minlength=size).tolist()
    assert sums.tolist() == [points[expected == e].sum(axis=0).tolist() for e in range(size)]


@pytest.mark.parametrize("n", [700, 40])
def test_codes_equal_plain_rounds(spark, n):
    rng = np.random.default_rng(n)
    rows = [(int(i), (rng.normal(size=32) / 5).tolist(), int(i) % 4 or None, "x") for i in rng.permutation(n)]
    rows += [(n + i, rows[3][1], 9, None) for i in range(60)]  # many copies of one vector
    rows += [(-1, None, 1, ""), (-2, [], 1, ""), (-3, [None] + [0.0] * 31, 1, ""), (-4, [math.nan] * 32, 2, ""), (-5, [math.inf] * 32, 2, "")]
    found = sorted(map(tuple, compressed_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()))
    assert found == plain_codes(rows)


def test_tables_without_usable_vectors(spark):
    assert compressed_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert compressed_vectors(spark.createDataFrame([(1, None, 2, "")], SCHEMA)).count() == 0


def test_repeated_rows_and_null_ids_stay(spark):
    rows = [(1, [0.5] * 16, None, "")] * 3 + [(None, [0.25] * 16, None, "")]
    assert [r["vec_id"] for r in compressed_vectors(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()] == [None, 1, 1, 1]
