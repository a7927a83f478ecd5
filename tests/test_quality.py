"""Quality reports against brute-force pandas computations over the stored tables."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from matchform.config import NARROW_TYPES
from matchform.operators import quality
from matchform.plans import inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def ok_ids(responses: pd.DataFrame) -> set:
    def parses(body):
        try:
            return isinstance(json.loads(body), dict)
        except (TypeError, ValueError):
            return False

    ok = responses[(responses["status"] == 200) & responses["body"].map(parses)]
    return set(ok["match_id"])


def test_bronze_duplicates(spark, tables):
    raw = inputs.raw_participants(spark, tables)
    got = quality.bronze_duplicates(raw).toPandas().set_index("puuid")
    frame = raw.toPandas()
    for puuid, g in frame.groupby("puuid", dropna=False):
        row = got.loc[puuid]
        per_match = g.groupby("matchId").size()
        distinct = len(g.astype(str).drop_duplicates())
        assert (row["rows"], row["matches"], row["refetched_matches"], row["exact_duplicates"]) == (
            len(g), g["matchId"].nunique(), int((per_match > 1).sum()), len(g) - distinct
        ), puuid


def test_pending_fetches_and_coverage(spark, tables):
    lists = inputs.id_lists(spark, tables).toPandas()
    responses = inputs.responses(spark, tables).toPandas()
    raw = inputs.raw_participants(spark, tables).select("puuid", "matchId").toPandas()
    fetched = ok_ids(responses)
    pairs = {(p, m) for p, ids in zip(lists["puuid"], lists["match_ids"]) if ids is not None for m in ids if m is not None}
    want_pending = {}
    for p, m in pairs:
        if m not in fetched:
            want_pending[m] = want_pending.get(m, 0) + 1
    got = {r.match_id: r.listed_by for r in quality.pending_match_fetches(
        inputs.id_lists(spark, tables), inputs.responses(spark, tables)).collect()}
    assert got == want_pending
    landed = set(zip(raw["puuid"], raw["matchId"]))
    cov = {r.puuid: (r.listed, r.fetched, r.landed, r.missing_fetch) for r in quality.ingest_coverage(
        inputs.id_lists(spark, tables), inputs.responses(spark, tables), inputs.raw_participants(spark, tables)).collect()}
    assert set(cov) == set(lists["puuid"])
    for p in cov:
        mine = {m for q, m in pairs if q == p}
        f = {m for m in mine if m in fetched}
        assert cov[p] == (len(mine), len(f), len({m for m in mine if (p, m) in landed}), len(mine) - len(f)), p


def test_narrow_overflow(spark, tables):
    silver = inputs.ranked_matches(spark, tables)
    frame = silver.toPandas()
    got = {r.column_name: r for r in quality.narrow_type_overflow(silver).collect()}
    bounds = {"tinyint": 127, "smallint": 32767, "int": 2**31 - 1}
    for name, narrow in NARROW_TYPES.items():
        col = frame[name].dropna()
        hi = bounds[narrow]
        assert got[name].narrow_type == narrow
        assert got[name].out_of_range == int(((col > hi) | (col < -hi - 1)).sum())
        assert got[name].nulls == int(frame[name].isna().sum())
        assert got[name].max_value == (int(col.max()) if len(col) else None)


def test_match_id_list(spark, tables):
    lists = inputs.id_lists(spark, tables).toPandas()
    want = sum(len(ids) for ids in lists["match_ids"] if ids is not None)
    got = quality.match_id_list(inputs.id_lists(spark, tables))
    assert got.count() == want
    assert got.where("position < 1").isEmpty()
