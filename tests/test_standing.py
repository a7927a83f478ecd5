"""Shares of the team, nested figures and standings against plain Python over the stored and small made-up tables."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pytest

from matchform.config import RAW_COLUMNS, RAW_SCHEMA
from matchform.operators import snapshots
from matchform.operators.repair import latest_fetches, repaired_silver
from matchform.operators.standing import challenge_profile, with_standings
from matchform.plans import gold, inputs, silver
from matchform.sources.tables import read_table
from tests.fixtures import raw_row


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def table(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def plain_profile(rows):
    figures = defaultdict(list)
    for row in rows:
        try:
            fields = json.loads(row["challenges"] or "")
        except ValueError:
            continue
        if row["queueId"] in (420, 440) and isinstance(fields, dict):
            for name, value in fields.items():
                if isinstance(value, (int, float)) and not isinstance(value, bool):
                    figures[row["puuid"], name].append(value)
    return {key: (len(values), math.fsum(values) / len(values)) for key, values in figures.items()}


def assert_profile(found, expected):
    found = {(r["puuid"], r["metric"]): (r["matches"], r["mean_value"]) for r in found}
    assert found.keys() == expected.keys()
    for key, (matches, mean) in expected.items():
        assert found[key] == (matches, pytest.approx(mean, rel=1e-9))


def test_challenge_profile_of_stored_rows(spark, tables):
    latest = latest_fetches(inputs.raw_participants(spark, tables)).select("puuid", "queueId", "challenges").collect()
    assert_profile(gold.challenge_profile_report(spark, tables).collect(), plain_profile(latest))


def test_challenge_profile_of_odd_objects(spark):
    # Made-up challenge texts: wrong types, unusual names, a repeated name, and texts that are no object.
    texts = ['{"a":1,"b":"2","c":1.5,"d":null,"e":[1],"f":{"g":1},"h":true}', '{"a":2,"":7,"x.y":1e3,"a":4}', '{"a":9} x', "[1]", "", None, "{}"]
    rows = [raw_row("A", n, "Ahri", "TOP", 420, True, 1, 1, 1, 1, challenges=t) for n, t in enumerate(texts)]
    rows.append(raw_row("A", 20, "Ahri", "TOP", 450, True, 1, 1, 1, 1, challenges='{"a":100}'))
    assert_profile(challenge_profile(table(spark, rows)).collect(), plain_profile(rows))


def test_team_contribution(spark, tables):
    ranked = defaultdict(dict)
    order = lambda r: (r["requested_at"], r["response_id"])
    for response in sorted(inputs.responses(spark, tables).where("status = 200").collect(), key=order):
        try:
            document = json.loads(response["body"] or "")
        except ValueError:
            continue
        if isinstance(document, dict):
            ranked.setdefault(response["match_id"], (document.get("info") or {}))
    tracked = {r["puuid"] for r in inputs.accounts(spark, tables).collect()}
    fields = ("kills", "totalDamageDealtToChampions", "goldEarned")
    sums = defaultdict(lambda: [0] * 7)
    for info in ranked.values():
        if info.get("queueId") not in (420, 440):
            continue
        members = [p for p in info.get("participants") or [] if p.get("teamId") is not None]
        for one in members:
            team = [p for p in members if p["teamId"] == one["teamId"]]
            own = [(one.get("kills") or 0) + (one.get("assists") or 0), one.get(fields[1]) or 0, one.get(fields[2]) or 0]
            whole = [sum(p.get(f) or 0 for p in team) for f in fields]
            if one.get("puuid") in tracked:
                sums[one["puuid"]] = [a + b for a, b in zip(sums[one["puuid"]], [1, *own, *whole])]
    expected = {
        player: (s[0], *[None if s[i + 3] == 0 else pytest.approx(100 * s[i] / s[i + 3]) for i in (1, 2, 3)])
        for player, s in sums.items()
    }
    assert {r[0]: tuple(r[1:]) for r in gold.team_contribution_report(spark, tables).collect()} == expected


def test_standings_with_ties_and_nulls(spark):
    values = [3.0, 1.0, None, 3.0, 2.0, 1.0, 7.5, 1.0]
    players = spark.createDataFrame([(str(i), v, 5.0 if i == 3 else None) for i, v in enumerate(values)], "puuid string, a double, b double")
    found = {r["puuid"]: (r["a_standing"], r["b_standing"]) for r in with_standings(players, ["a", "b"]).collect()}
    known = [v for v in values if v is not None]
    for i, value in enumerate(values):
        expected = None if value is None else sum(k < value for k in known) / (len(known) - 1) * 100
        assert found[str(i)] == (expected, 0.0 if i == 3 else None)


def test_second_repair_and_compaction_change_nothing(spark, tables, tmp_path):
    raw = inputs.raw_participants(spark, tables)
    once = latest_fetches(raw)
    assert latest_fetches(once).exceptAll(once).isEmpty() and once.exceptAll(latest_fetches(once)).isEmpty()
    path = str(tmp_path / "silver")
    for run in ("first", "second"):
        silver.repair_silver(spark, raw, path, str(tmp_path / run))
        rows = sorted(map(str, read_table(spark, path).collect()))
        assert run == "first" or rows == before
        before = rows
    assert len(set(before)) == len(before)


def test_neighbours_reach_over_months(spark):
    times = ["2025-01-03", "2025-01-09", "2025-04-01", "2025-04-02", "2025-09-09"]
    rows = spark.createDataFrame([("A", t) for t in times] + [("B", times[0])], "puuid string, t string").selectExpr("puuid", "timestamp(t) AS t")
    for following, expected in ((False, [None, *times[:-1]]), (True, [*times[1:], None])):
        found = snapshots.with_neighbour(rows, ["t"], ["t"], "beside", following).orderBy("puuid", "t")
        assert [r[0] and r[0][:10] for r in found.selectExpr("string(beside.t)").collect()] == [*expected, None]
