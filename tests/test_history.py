"""Bucketed numbering and the history reports against brute-force pandas versions."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchform.config import SILVER_COLUMNS
from matchform.operators import champions, history, metrics, reports
from matchform.operators.ordering import recency_order, recency_rank
from matchform.plans import inputs


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return inputs.ranked_matches(spark, os.path.join(data_root, "sf0.01")).cache()


@pytest.fixture(scope="module")
def ordered(silver):
    """Brute force: each player's rows sorted newest first, ties by the other columns."""
    frame = silver.toPandas()
    frame["_key"] = list(range(len(frame)))
    cols = ["gameCreation"] + [c for c in SILVER_COLUMNS if c not in ("puuid", "gameCreation")]
    frame = frame.sort_values(["puuid"] + cols, ascending=[True, False] + [True] * (len(cols) - 1), na_position="first")
    frame["recency"] = frame.groupby("puuid").cumcount() + 1
    return frame


@pytest.mark.parametrize("bucket_rows", [1, 3, 1000])
def test_bucketed_rank_equals_plain_window(silver, bucket_rows):
    plain = silver.withColumn("recency", F.row_number().over(Window.partitionBy("puuid").orderBy(*recency_order())))
    bucketed = recency_rank(silver, bucket_rows=bucket_rows)
    assert plain.select(*SILVER_COLUMNS, "recency").exceptAll(bucketed.select(*SILVER_COLUMNS, "recency")).isEmpty()
    assert bucketed.count() == silver.count()


def test_rolling_form_with_small_blocks(silver, ordered):
    got = history.rolling_form(silver, bucket_rows=4).toPandas()
    rows = []
    for puuid, g in ordered.groupby("puuid"):
        g = g.reset_index(drop=True)
        for i in range(len(g)):
            w = g.iloc[i:i + 10]
            k, d, a = w["kills"].sum(), w["deaths"].sum(), w["assists"].sum()
            rows.append((puuid, int(g.loc[i, "recency"]), len(w), w["win"].fillna(False).astype(bool).sum() / len(w) * 100,
                         (k + a) / (d if d != 0 else 1)))
    want = pd.DataFrame(rows, columns=["puuid", "recency", "games_in_window", "rolling_win_rate", "rolling_kda"])
    merged = got.merge(want, on=["puuid", "recency"], suffixes=("", "_b"))
    assert len(merged) == len(want) == len(got)
    assert (merged["games_in_window"] == merged["games_in_window_b"]).all()
    assert ((merged["rolling_win_rate"] - merged["rolling_win_rate_b"]).abs() < 1e-9).all()
    assert ((merged["rolling_kda"] - merged["rolling_kda_b"]).abs() < 1e-9).all()


def test_win_streaks(silver, ordered):
    got = {r.puuid: (r.games, r.longest_win_streak, r.current_win_streak)
           for r in history.win_streaks(silver, bucket_rows=2).collect()}
    for puuid, g in ordered.groupby("puuid"):
        wins = g["win"].fillna(False).astype(bool).tolist()
        longest = run = 0
        for w in wins:
            run = run + 1 if w else 0
            longest = max(longest, run)
        current = 0
        for w in wins:
            if not w:
                break
            current += 1
        assert got[puuid] == (len(wins), longest, current), puuid


def test_kda_quantiles_within_rank_tolerance(silver, ordered):
    got = {r.puuid: r for r in history.kda_quantiles_approx(silver).collect()}
    for puuid, g in ordered.groupby("puuid"):
        values = sorted(g["kda"].dropna().tolist())
        n = len(values)
        assert got[puuid].n == n
        for q, v in ((0.5, got[puuid].kda_p50), (0.9, got[puuid].kda_p90)):
            if n == 0:
                assert v is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == pytest.approx(v)]
            assert ranks and min(abs(r - max(target, 1)) for r in ranks) <= 0.01 * n + 1


def test_reach_estimate_close(silver):
    exact = {r.championName: r.players for r in champions.champion_meta(silver).collect()}
    for r in champions.champion_reach_approx(silver).collect():
        assert abs(r.players_approx - exact[r.championName]) <= max(1, 0.25 * exact[r.championName])


def test_kpi_cards_text(spark):
    kpis = spark.createDataFrame(
        [("p", 3, 66.66666, -0.001, 2.675, 0.125, 10.0, None)],
        "puuid string, games long, win_rate double, win_rate_delta double, kda double, kda_delta double, "
        "vision double, vision_delta double",
    )
    got = {r.metric: (r.value_text, r.delta_text) for r in reports.kpi_cards(kpis).collect()}
    assert got == {"win_rate": ("66.67%", "-0.00%"), "kda": ("2.67", "0.12"), "vision": ("10.00", None)}


def test_bar_and_treemap(silver):
    bars = champions.champion_bar_data(silver).toPandas()
    for _, g in bars.groupby("puuid"):
        assert sorted(g["bar_order"]) == list(range(1, len(g) + 1))
    tree = champions.champion_treemap_data(silver).toPandas()
    sums = tree.groupby("puuid")["share"].sum()
    assert ((sums - 1).abs() < 1e-9).all()
    games = metrics.player_kpis(silver).toPandas().set_index("puuid")["games"]
    pool_games = champions.champion_pool(silver).toPandas().groupby("puuid")["games"].sum()
    assert (pool_games <= games.loc[pool_games.index]).all()


def test_heavy_copies_take_the_collapsed_path(spark):
    # Made-up history: one player with 60 identical rows at one time plus distinct rows.
    rows = [("hot", 1000, "Ahri", True)] * 60 + [("hot", 1000 + i, "Lux", i % 2 == 0) for i in range(1, 30)]
    rows += [("cold", 500 + i, "Zed", False) for i in range(7)]
    df = spark.createDataFrame(rows, "puuid string, gameCreation long, championName string, win boolean")
    tiebreak = ["championName", "win"]
    plain = df.withColumn(
        "recency", F.row_number().over(Window.partitionBy("puuid").orderBy(*recency_order(tiebreak)))
    ).withColumn("wins", F.sum(F.col("win").cast("long")).over(
        Window.partitionBy("puuid").orderBy(*recency_order(tiebreak)).rowsBetween(Window.unboundedPreceding, 0)))
    ranked = recency_rank(df, tiebreak=tiebreak, bucket_rows=5, running={"wins": F.col("win").cast("long")})
    assert ranked.count() == df.count()
    assert plain.exceptAll(ranked.select(*plain.columns)).isEmpty()


def test_distinct_rows_tied_at_one_time_are_numbered_in_slices(spark):
    # Made-up history: one player with 200 distinct rows sharing one match time
    # (with some repeated copies and null tie-break values), next to short histories.
    rows = [("hot", 2000, f"C{i % 37:02d}", i % 3 == 0, i % 11) for i in range(200)]
    rows += [("hot", 2000, "C05", True, 5)] * 25 + [("hot", 2000, None, None, None)] * 3
    rows += [("hot", 1000 + i, "Lux", i % 2 == 0, i) for i in range(40)]
    rows += [("cold", 500 + i, "Zed", False, i) for i in range(7)]
    df = spark.createDataFrame(rows, "puuid string, gameCreation long, championName string, win boolean, kills int")
    tiebreak = ["championName", "win", "kills"]
    order = Window.partitionBy("puuid").orderBy(*recency_order(tiebreak))
    # Running totals treat nulls as adding nothing, so an all-null prefix sums to 0.
    plain = df.withColumn("recency", F.row_number().over(order)).withColumn(
        "kills_so_far", F.coalesce(F.sum("kills").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    )
    ranked = recency_rank(df, tiebreak=tiebreak, bucket_rows=4, running={"kills_so_far": F.col("kills")})
    got = ranked.select(*plain.columns)
    assert got.count() == df.count()
    # Rows equal in every column may swap numbers; compare numbers and running totals per row value.
    key = ["puuid", "gameCreation", "championName", "win", "kills"]
    def numbered(frame):
        return frame.groupBy(*key).agg(
            F.sort_array(F.collect_list("recency")).alias("r"), F.sort_array(F.collect_list("kills_so_far")).alias("s")
        )
    assert numbered(plain).exceptAll(numbered(got)).isEmpty()
    assert numbered(got).exceptAll(numbered(plain)).isEmpty()


def test_repeat_rows_chunks(spark):
    from matchform.operators.expand import repeat_rows

    df = spark.createDataFrame([("a", 7), ("b", 2), ("c", 0)], "k string, n long")
    got = sorted((r.k, r._copy) for r in repeat_rows(df, "n", chunk=3).collect())
    assert got == [("a", i) for i in range(1, 8)] + [("b", 1), ("b", 2)]


@pytest.mark.parametrize("report", [history.match_history, history.rolling_form, history.win_streaks])
def test_no_task_gets_a_whole_history(spark, silver, report):
    """Without broadcasts, rows are dealt by player and day or by player and block; only sums are dealt by player."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = report(silver)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    dealt = [i for i, line in enumerate(plan) if "hashpartitioning(puuid" in line]
    assert dealt
    for i in dealt:
        by_part = any(name in plan[i] for name in ("_bucket", "_block", "_island"))
        assert by_part or "partial_" in plan[i + 1], plan[i]
