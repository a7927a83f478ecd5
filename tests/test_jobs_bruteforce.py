"""Composite jobs against plain-Python or DuckDB versions over the stored tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from matchform.config import RAW_COLUMNS, SILVER_COLUMNS
from matchform.operators import incremental, metrics
from matchform.plans import gold, ingest, inputs, pipeline, silver, sql
from tests.conftest import duck
from tests.helpers import assert_same_rows
from tests.test_ingest_bruteforce import parse_object, split_id


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_silver_rejects(spark, tables):
    got = silver.silver_rejects_job(spark, tables).toPandas()
    con = duck(tables)
    raw = con.sql("SELECT puuid, matchId, ingested_at, queueId, lane FROM match_participants").df()
    unranked = raw[~raw["queueId"].isin([420, 440])]
    rest = raw[raw["queueId"].isin([420, 440])]
    junk = rest[rest["lane"].isin(["NONE", "nan", "null", "NA", ""])]
    assert (got["reason"] == "unranked_queue").sum() == len(unranked)
    assert (got["reason"] == "junk_lane").sum() == len(junk)
    filtered = con.sql("SELECT count(*) FROM match_participants WHERE queueId IN (420, 440) "
                       "AND (lane IS NULL OR lane NOT IN ('NONE', 'nan', 'null', 'NA', ''))").fetchall()[0][0]
    distinct = con.sql(f"SELECT count(*) FROM ({sql.SILVER_TRANSFORM_SQL})").fetchall()[0][0]
    assert (got["reason"] == "duplicate").sum() == filtered - distinct
    assert len(got) + distinct == len(raw)
    # fecha_local and kda are functions of the raw columns, so raw columns identify the cleaned row.
    source_cols = ", ".join(c for c in SILVER_COLUMNS if c not in ("fecha_local", "kda"))
    expected = con.sql(f"""
        SELECT puuid, matchId, ingested_at FROM (
          SELECT *, row_number() OVER (PARTITION BY {source_cols} ORDER BY ingested_at NULLS LAST, matchId) AS rn
          FROM match_participants
          WHERE queueId IN (420, 440) AND (lane IS NULL OR lane NOT IN ('NONE', 'nan', 'null', 'NA', ''))
        ) WHERE rn > 1
    """).df()
    dup = got[got["reason"] == "duplicate"]
    assert_same_rows(dup[["puuid", "matchId", "ingested_at"]], expected)


def test_reconcile(spark, tables):
    got = {(r.puuid, r.gameCreation): (r.status, list(r.differing) if r.differing is not None else None)
           for r in silver.reconcile_silver_report(spark, tables).collect()}
    con = duck(tables)
    src = con.sql(sql.SILVER_TRANSFORM_SQL).df()
    tgt = con.sql(sql.SILVER_DEDUP_SQL).df()
    others = [c for c in SILVER_COLUMNS if c not in ("puuid", "gameCreation")]

    def rows_by_key(frame):
        out = {}
        for rec in frame.to_dict("records"):
            out.setdefault((rec["puuid"], rec["gameCreation"]), []).append(rec)
        return out

    s, t = rows_by_key(src), rows_by_key(tgt)

    def same(a, b):
        if a is None or (isinstance(a, float) and pd.isna(a)) or a is pd.NaT:
            return b is None or (isinstance(b, float) and pd.isna(b)) or b is pd.NaT
        return a == b

    want = {}
    for key in set(s) | set(t):
        if key not in s:
            want[key] = ("only_target", None)
        elif key not in t:
            want[key] = ("only_source", None)
        elif len(s[key]) > 1 or len(t[key]) > 1:
            want[key] = ("ambiguous", None)
        else:
            diff = [c for c in others if not same(s[key][0][c], t[key][0][c])]
            if diff:
                want[key] = ("differs", diff)
    assert got == want


def test_kpi_cards_text(spark, tables):
    kpis = {r.puuid: r for r in gold.player_kpis_report(spark, tables).collect()}
    cards = gold.kpi_cards_report(spark, tables).collect()
    assert len(cards) == 3 * len(kpis)
    for c in cards:
        k = kpis[c.puuid]
        suffix = "%" if c.metric == "win_rate" else ""
        value, delta = getattr(k, c.metric), getattr(k, f"{c.metric}_delta")
        assert c.value_text == f"{value:.2f}{suffix}"
        assert c.delta_text == (None if delta is None else f"{delta:.2f}{suffix}")


def resolved_puuids(spark, tables):
    accounts = inputs.accounts(spark, tables).collect()
    latest = {}
    for a in accounts:
        key = (a.fetched_at, a.gameName is not None, a.gameName or "")
        if a.puuid not in latest or key > latest[a.puuid][0]:
            latest[a.puuid] = (key, a)
    out = set()
    for r in inputs.player_requests(spark, tables).collect():
        name, tag, ok = split_id(r.riot_id)
        if ok:
            out |= {p for p, (_, a) in latest.items() if a.gameName is not None and a.tagLine is not None
                    and a.gameName.lower() == name.lower() and a.tagLine.lower() == tag.lower()}
    return out


def test_requested_player_kpis(spark, tables):
    wanted = resolved_puuids(spark, tables)
    expected = duck(tables).sql(sql.PLAYER_KPIS_SQL).df()
    expected = expected[expected["puuid"].isin(wanted)]
    assert_same_rows(gold.requested_player_kpis_report(spark, tables).toPandas(), expected)


def test_single_player_report(spark, tables):
    riot_id = gold.most_requested_id(spark, tables)
    got = gold.player_report(spark, tables, riot_id).toPandas()
    assert len(got) >= 1
    assert set(got["puuid"]) <= resolved_puuids(spark, tables)
    assert gold.player_report(spark, tables, "no such id").count() == 0
    assert gold.player_report(spark, tables, None).count() == 0


def bronze_ingest_expected(spark, tables):
    players = resolved_puuids(spark, tables)
    pairs = set()
    for r in inputs.id_lists(spark, tables).collect():
        if r.puuid in players and r.match_ids is not None:
            pairs |= {(r.puuid, m) for m in r.match_ids if m is not None}
    listed_ids = {m for _, m in pairs}
    first = {}
    for r in inputs.responses(spark, tables).collect():
        if r.match_id in listed_ids and r.status == 200 and parse_object(r.body) is not None:
            k = (r.requested_at, r.response_id)
            if r.match_id not in first or k < first[r.match_id][0]:
                first[r.match_id] = (k, r)
    rows = []
    for _, r in first.values():
        info = parse_object(r.body).get("info", {})
        for p in info.get("participants", []):
            if (p.get("puuid"), r.match_id) in pairs:
                rows.append((p.get("puuid"), r.match_id, info.get("gameCreation"), p.get("kills"), r.requested_at))
    return rows


def test_bronze_ingest(spark, tables):
    got = [(r.puuid, r.matchId, r.gameCreation, r.kills, r.ingested_at)
           for r in ingest.bronze_ingest_job(spark, tables).collect()]
    key = lambda t: tuple(str(v) for v in t)
    assert sorted(got, key=key) == sorted(bronze_ingest_expected(spark, tables), key=key)


def test_bronze_append(spark, tables):
    raw = inputs.raw_participants(spark, tables)
    back = ingest.bronze_append_job(spark, tables)
    tracked = ingest.tracked_participants_report(spark, tables)
    assert back.count() == raw.count() + tracked.count()
    assert raw.select(*RAW_COLUMNS).exceptAll(back.select(*RAW_COLUMNS)).isEmpty()


def test_end_to_end_refresh(spark, tables):
    landed = ingest.bronze_ingest_job(spark, tables)
    raw = inputs.raw_participants(spark, tables).unionByName(landed)
    stored = inputs.ranked_matches(spark, tables)
    updated = stored.unionByName(incremental.refresh_batch(raw, stored))
    want = metrics.player_kpis(updated).toPandas()
    assert_same_rows(pipeline.end_to_end_refresh_job(spark, tables).toPandas(), want)
