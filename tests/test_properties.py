"""Property tests on generated raw tables (all rows are made up by Hypothesis)."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchform.config import RAW_COLUMNS, RAW_SCHEMA, SILVER_SCHEMA
from matchform.operators import champions, cleaning, metrics
from matchform.plans.silver import refresh_silver
from matchform.sources.tables import read_or_empty

BASE = 1_735_689_600_000

row_strategy = st.fixed_dictionaries(
    {
        "puuid": st.sampled_from(["A", "B", "C"]),
        "gameCreation": st.integers(0, 12).map(lambda h: BASE + h * 3_600_000),
        "queueId": st.sampled_from([420, 440, 450, None]),
        "championName": st.sampled_from(["Ahri", "Lux", None]),
        "lane": st.sampled_from(["TOP", "MIDDLE", "NONE", "", None]),
        "win": st.sampled_from([True, False, None]),
        "kills": st.one_of(st.none(), st.integers(0, 6)),
        "deaths": st.integers(0, 4),
        "assists": st.integers(0, 6),
        "visionScore": st.one_of(st.none(), st.integers(0, 200)),
    }
)


def to_raw(spark, rows):
    full = []
    for r in rows:
        row = {c: None for c in RAW_COLUMNS}
        row.update(r, matchId=f"M{r['gameCreation']}", totalDamageDealtToChampions=1, goldEarned=2, totalMinionsKilled=3)
        for i in range(7):
            row[f"item{i}"] = 0
        full.append(tuple(row[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(full, RAW_SCHEMA)


def clean_in_python(rows):
    kept = {}
    for r in rows:
        if r["queueId"] not in (420, 440) or r["lane"] in ("NONE", "nan", "null", "NA", ""):
            continue
        kda = None
        if r["kills"] is not None:
            ratio = (r["kills"] + r["assists"]) / (r["deaths"] if r["deaths"] != 0 else 1)
            kda = float(np.float32(np.rint(ratio * 100) / 100))
        key = (r["puuid"], r["gameCreation"], r["championName"], r["lane"], kda, r["win"], r["kills"], r["deaths"],
               r["assists"], r["visionScore"])
        kept[key] = dict(zip(("puuid", "gameCreation", "championName", "lane", "kda", "win", "kills", "deaths",
                              "assists", "visionScore"), key))
    return list(kept.values())


def kpis_in_python(cleaned):
    def nulls_first(v):
        return (v is not None, v)

    out = {}
    for p in {r["puuid"] for r in cleaned}:
        rows = [r for r in cleaned if r["puuid"] == p]
        rows.sort(key=lambda r: (-r["gameCreation"], nulls_first(r["championName"]), nulls_first(r["lane"]),
                                 nulls_first(r["kda"]), nulls_first(r["win"]), nulls_first(r["kills"]),
                                 nulls_first(r["deaths"]), nulls_first(r["assists"]), nulls_first(r["visionScore"])))

        def measures(sub):
            games = len(sub)
            wins = sum(1 for r in sub if r["win"] is True)
            k = sum(r["kills"] or 0 for r in sub)
            d = sum(r["deaths"] or 0 for r in sub)
            a = sum(r["assists"] or 0 for r in sub)
            v = sum(r["visionScore"] or 0 for r in sub)
            kda = (k + a) / (d if d != 0 else 1)
            if not games:
                return None, 0.0, None
            return wins / games * 100, kda, v / games

        wr, kda, vis = measures(rows)
        bwr, bkda, bvis = measures(rows[5:])
        out[p] = (len(rows), wr, None if bwr is None else wr - bwr, kda, kda - bkda, vis,
                  None if bvis is None else vis - bvis)
    return out


fast = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
few = settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@fast
@given(st.lists(row_strategy, min_size=1, max_size=40))
def test_kpis_match_python(spark, rows):
    got = {r.puuid: tuple(r)[1:] for r in metrics.player_kpis(cleaning.silver_transform(to_raw(spark, rows))).collect()}
    want = kpis_in_python(clean_in_python(rows))
    assert set(got) == set(want)
    for p in want:
        for g, w in zip(got[p], want[p]):
            assert (g is None and w is None) or g == pytest.approx(w, rel=1e-12, abs=1e-12)


@fast
@given(st.lists(row_strategy, min_size=1, max_size=40), st.integers(1, 7))
def test_partitioning_and_time_zone_do_not_matter(spark, rows, parts):
    raw = to_raw(spark, rows)
    base = sorted(map(tuple, metrics.player_kpis(cleaning.silver_transform(raw)).collect()), key=str)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        shuffled = raw.repartition(parts).orderBy("kills")
        again = sorted(map(tuple, metrics.player_kpis(cleaning.silver_transform(shuffled)).collect()), key=str)
        local = sorted(r.fecha_local for r in cleaning.silver_transform(raw).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert again == base
    assert local == sorted(r.fecha_local for r in cleaning.silver_transform(raw).collect())


@few
@given(st.lists(row_strategy, min_size=1, max_size=40), st.integers(0, 12))
def test_loads_in_time_order_equal_one_load(spark, scratch, rows, cut):
    folder = os.path.join(scratch, "props", uuid.uuid4().hex)
    threshold = BASE + cut * 3_600_000
    early = to_raw(spark, [r for r in rows if r["gameCreation"] <= threshold])
    refresh_silver(spark, early, f"{folder}/twice", f"{folder}/a")
    refresh_silver(spark, to_raw(spark, rows), f"{folder}/twice", f"{folder}/b")
    refresh_silver(spark, to_raw(spark, rows), f"{folder}/once", f"{folder}/c")
    # A load with nothing pending writes nothing, so a table may not exist.
    twice = read_or_empty(spark, f"{folder}/twice", SILVER_SCHEMA)
    once = read_or_empty(spark, f"{folder}/once", SILVER_SCHEMA)
    assert twice.count() == once.count()
    assert twice.exceptAll(once).isEmpty()


@fast
@given(st.lists(row_strategy, min_size=1, max_size=40))
def test_champion_games_within_player_games(spark, rows):
    silver = cleaning.silver_transform(to_raw(spark, rows))
    games = {r.puuid: r.games for r in metrics.player_kpis(silver).collect()}
    named = {r.puuid: 0 for r in silver.collect()}
    for r in silver.collect():
        if r.championName is not None:
            named[r.puuid] += 1
    pool = {}
    for r in champions.champion_pool(silver).collect():
        pool[r.puuid] = pool.get(r.puuid, 0) + r.games
    for p, n in pool.items():
        assert n == named[p] <= games[p]


# Small made-up histories with heavy ties: few match times, repeated rows and nulls.
history_row = st.tuples(
    st.sampled_from(["A", "B"]),
    st.one_of(st.none(), st.integers(0, 3)),
    st.sampled_from(["Ahri", "Lux", None]),
    st.one_of(st.none(), st.integers(0, 3)),
)


def _sort_key(row):
    """Newest first (a null time last), then the other columns ascending with nulls first."""
    player, time, champion, kills = row
    return (
        player,
        time is None, -(time or 0),
        champion is not None, champion or "",
        kills is not None, kills or 0,
    )


@fast
@given(st.lists(history_row, min_size=1, max_size=60), st.integers(1, 4))
def test_bucketed_numbering_matches_a_sort(spark, rows, bucket_rows):
    from matchform.operators.ordering import recency_rank
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, "puuid string, gameCreation long, championName string, kills int")
    ranked = recency_rank(
        df, tiebreak=["championName", "kills"], bucket_rows=bucket_rows, running={"kills_so_far": F.col("kills")}
    )
    got = sorted((r.puuid, r.recency, r.gameCreation, r.championName, r.kills, r.kills_so_far) for r in ranked.collect())
    want, seen, totals = [], {}, {}
    for row in sorted(rows, key=_sort_key):
        player, time, champion, kills = row
        seen[player] = seen.get(player, 0) + 1
        totals[player] = totals.get(player, 0) + (kills or 0)
        want.append((player, seen[player], time, champion, kills, totals[player]))
    assert got == sorted(want)
