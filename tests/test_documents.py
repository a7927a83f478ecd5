"""Landed responses: classification, validation, unnesting (documents are made up)."""

from __future__ import annotations

import datetime
import json

import pytest

from matchform.operators import documents


def participant(puuid, **extra):
    body = {"puuid": puuid, "participantId": 1, "teamId": 100, "championName": "Ahri", "lane": "MIDDLE",
            "teamPosition": "MIDDLE", "win": True, "kills": 3, "deaths": 1, "assists": 2,
            "totalDamageDealtToChampions": 100, "goldEarned": 900, "visionScore": 130,
            "totalMinionsKilled": 50, "summonerLevel": 30, "perks": {"styles": [{"style": 8100}]},
            "gameCreation": -1, "queueId": -1}
    for i in range(7):
        body[f"item{i}"] = i
    body.update(extra)
    return body


def document(match_id, n=10, queue=True, tracked="T1"):
    info = {"gameCreation": 1750000000000, "gameDuration": 1200, "platformId": "LA1",
            "participants": [participant(tracked if i == 0 else f"X{i}", challenges={"k": i}) for i in range(n)]}
    if queue:
        info["queueId"] = 420
    return json.dumps({"metadata": {"dataVersion": "2", "matchId": match_id, "participants": []}, "info": info})


@pytest.fixture(scope="module")
def responses(spark):
    t = datetime.datetime
    rows = [
        (1, "M1", t(2025, 1, 1, 0, 0, 1), 1, 429, None, None),
        (2, "M1", t(2025, 1, 1, 0, 0, 2), 2, 200, document("M1"), None),
        (3, "M1", t(2025, 1, 1, 0, 0, 3), 1, 200, document("M1"), None),
        (4, "M2", t(2025, 1, 1, 0, 0, 1), 1, 200, document("M2")[:50], None),
        (5, "M3", t(2025, 1, 1, 0, 0, 1), 1, 200, "[1, 2]", None),
        (6, "M4", t(2025, 1, 1, 0, 0, 1), 1, None, None, "timeout"),
        (7, "M5", t(2025, 1, 1, 0, 0, 1), 1, 404, "{}", None),
        (8, "M6", t(2025, 1, 1, 0, 0, 1), 1, 200, document("M6", n=9, queue=False, tracked="U"), None),
        (9, "M7", t(2025, 1, 1, 0, 0, 1), 1, 503, None, None),
        (10, "M8", t(2025, 1, 1, 0, 0, 1), 1, 200, document("OTHER"), None),
    ]
    schema = "response_id long, match_id string, requested_at timestamp, attempt int, status int, body string, error string"
    return spark.createDataFrame(rows, schema)


def test_decode(responses):
    got = {r.response_id: (r.outcome, r.retryable) for r in documents.response_decode(responses).collect()}
    assert got == {
        1: ("http_error", True), 2: ("ok", False), 3: ("ok", False), 4: ("bad_json", False),
        5: ("bad_json", False), 6: ("transport_error", True), 7: ("http_error", False), 8: ("ok", False),
        9: ("http_error", True), 10: ("ok", False),
    }


def test_fetch_outcome(responses):
    got = {r.match_id: (r.requests, r.retries, r.ok, r.first_ok_response_id, r.last_status)
           for r in documents.fetch_outcome(responses).collect()}
    assert got["M1"] == (3, 1, True, 2, 200)
    assert got["M2"] == (1, 0, False, None, 200)
    assert got["M4"] == (1, 0, False, None, None)


def test_validation(responses):
    got = {r.response_id: (r.participants, list(r.missing), r.id_mismatch, r.valid)
           for r in documents.document_validation(responses).collect()}
    assert got[2] == (10, [], False, True)
    assert got[8] == (9, ["info.queueId"], False, False)
    assert got[10] == (10, [], True, False)
    assert set(got) == {2, 3, 8, 10}


def test_unnest_first_ok_once(responses):
    rows = documents.unnest_participants(documents.first_ok_responses(responses)).collect()
    by_match = {}
    for r in rows:
        by_match.setdefault(r.matchId, []).append(r)
    assert sorted(by_match) == ["M1", "M6", "M8"]
    assert len(by_match["M1"]) == 10
    first = next(r for r in by_match["M1"] if r.puuid == "T1")
    assert first.gameCreation == 1750000000000 and first.queueId == 420
    assert first.ingested_at == datetime.datetime(2025, 1, 1, 0, 0, 2)
    assert json.loads(first.perks) == {"styles": [{"style": 8100}]}
    assert json.loads(first.challenges) == {"k": 0}
    assert all(r.queueId is None for r in by_match["M6"])


def test_tracked_only(spark, responses):
    accounts = spark.createDataFrame([("T1",), ("U",)], "puuid string")
    rows = documents.tracked_participants(documents.first_ok_responses(responses), accounts).collect()
    assert sorted((r.matchId, r.puuid) for r in rows) == [("M1", "T1"), ("M6", "U"), ("M8", "T1")]


def test_parsing_before_the_choice_gives_the_same_rows(responses):
    texts = documents.unnest_participants(documents.first_ok_responses(responses))
    parsed = documents.unnest_participants(documents.first_documents(responses))
    assert sorted(map(str, parsed.collect())) == sorted(map(str, texts.collect()))


def test_flat_documents(responses):
    got = {r["response_id"]: r for r in documents.flat_documents(responses).collect()}
    assert set(got) == {2, 3, 8, 10}
    assert got[10]["match_id"] == "M8" and got[10]["metadata.matchId"] == "OTHER"
    assert got[2]["info.gameDuration"] == 1200 and got[2]["info.queueId"] == 420 and got[8]["info.queueId"] is None
    assert got[2]["metadata.participants"] == []
