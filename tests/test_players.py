"""Typed ids, URL encoding, profiles and id resolution (names are made up)."""

from __future__ import annotations

import datetime

import pytest

from matchform.operators import players


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        (1, " Ana # 100 "),
        (2, "a#b#c"),
        (3, "#"),
        (4, "abc"),
        (5, None),
        (6, " Corvel#NA1\t"),
        (7, "ana#100"),
        (8, "Nobody#000"),
        (9, " Ça va　#x y"),
    ]
    return spark.createDataFrame(rows, "request_id long, riot_id string")


@pytest.fixture(scope="module")
def accounts(spark):
    t = datetime.datetime
    rows = [
        ("p-ana", "OldName", "100", t(2025, 1, 1)),
        ("p-ana", "ANA", "100", t(2025, 2, 1)),
        ("p-corvel", "Corvel", "NA1", t(2025, 1, 1)),
        ("p-corvel", None, "NA1", t(2025, 1, 1)),
        ("p-old", "Ana", "100", t(2024, 1, 1)),
        ("p-old", "Renamed", "100", t(2024, 6, 1)),
    ]
    return spark.createDataFrame(rows, "puuid string, gameName string, tagLine string, fetched_at timestamp")


def test_parse(requests):
    got = {r.request_id: (r.game_name, r.tag_line, r.is_valid) for r in players.parse_player_ids(requests).collect()}
    assert got[1] == ("Ana", "100", True)
    assert got[2] == ("a", "b#c", True)
    assert got[3] == ("", "", True)
    assert got[4] == (None, None, False)
    assert got[5] == (None, None, False)
    assert got[6] == ("Corvel", "NA1", True)
    assert got[9] == ("Ça va", "x y", True)


def test_urls(requests):
    got = {r.request_id: r.url for r in players.request_urls(requests, "api.example.org").collect()}
    prefix = "https://americas.api.example.org/riot/account/v1/accounts/by-riot-id/"
    assert got[1] == prefix + "Ana/100"
    assert got[2] == prefix + "a/b%23c"
    assert got[3] == prefix + "/"
    assert got[9] == prefix + "%C3%87a%20va/x%20y"
    assert 4 not in got and 5 not in got


def test_url_encoding_keeps_unreserved(spark):
    from pyspark.sql import functions as F

    from matchform.functions.text import percent_encode

    row = spark.createDataFrame([("a-b.c_d~e*f+g",)], "s string").select(percent_encode(F.col("s")).alias("e")).first()
    assert row.e == "a-b.c_d~e%2Af%2Bg"


def test_latest_profiles(accounts):
    got = {r.puuid: r.gameName for r in players.latest_profiles(accounts).collect()}
    assert got == {"p-ana": "ANA", "p-corvel": "Corvel", "p-old": "Renamed"}


def test_lookup_keeps_unresolved_visible(requests, accounts):
    got = sorted((r.request_id, r.puuid, r.resolved) for r in players.account_lookup(requests, accounts).collect())
    assert got == [
        (1, "p-ana", True),
        (2, None, False),
        (3, None, False),
        (4, None, False),
        (5, None, False),
        (6, "p-corvel", True),
        (7, "p-ana", True),
        (8, None, False),
        (9, None, False),
    ]
