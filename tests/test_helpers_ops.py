"""Smaller operators: flattening, display labels, unions, previews, response parsers."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from matchform.functions.json import flatten
from matchform.operators import champions, documents, reports
from matchform.operators.cleaning import silver_transform
from matchform.sources.tables import union_batches
from tests.fixtures import golden_raw


def test_flatten_keeps_lists_whole(spark):
    df = spark.createDataFrame([('{"a": {"b": 1}, "c": [1, 2]}',)], "j string").select(
        F.from_json("j", "a struct<b: int>, c array<int>").alias("d")
    ).select("d.*")
    flat = flatten(df)
    assert flat.columns == ["a.b", "c"]
    row = flat.first()
    assert row["a.b"] == 1 and row["c"] == [1, 2]


def test_display_labels(spark):
    pool = champions.champion_pool(silver_transform(golden_raw(spark)))
    shown = reports.champion_table_for_display(pool)
    assert shown.columns == ["puuid", "Partidas Jugadas", "Campeón", "Winrate (%)", "KDA", "position"]
    first = shown.where("puuid = 'A'").first()
    assert first["Campeón"] == "Ahri" and first["Partidas Jugadas"] == 3


def test_union_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "y")], "x int, z string")
    got = sorted(tuple(r) for r in union_batches([a, b]).collect())
    assert got == [(1, None), (2, "y")]


def test_preview(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "x int")
    assert [r.x for r in reports.preview(df, 3, [F.col("x").desc()]).collect()] == [9, 8, 7]


def test_account_and_list_parsers(spark):
    t = datetime.datetime(2025, 1, 1)
    # Made-up API answers.
    answers = spark.createDataFrame(
        [
            ("p1", 200, json.dumps({"puuid": "p1", "gameName": "Ana", "tagLine": "100"}), t),
            ("p2", 404, "{}", t),
            ("p3", 200, "{bad", t),
        ],
        "puuid string, status int, body string, fetched_at timestamp",
    )
    accounts = documents.parse_account_responses(answers).collect()
    assert [(r.puuid, r.gameName, r.tagLine) for r in accounts] == [("p1", "Ana", "100")]
    lists = spark.createDataFrame(
        [("p1", 200, '["M2", "M1"]', t), ("p2", 200, "oops", t)], "puuid string, status int, body string, fetched_at timestamp"
    )
    got = {r.puuid: r.match_ids for r in documents.parse_match_id_responses(lists).collect()}
    assert got == {"p1": ["M2", "M1"], "p2": None}
