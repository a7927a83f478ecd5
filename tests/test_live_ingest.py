"""The live ingest against a replayed API built from the stored tables (no socket is opened)."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from matchform.config import RAW_COLUMNS
from matchform.operators import documents, players
from matchform.plans import ingest, inputs
from matchform.plans.live import ingest_live, landed_answers

HOST, REGION = "api.example.org", "americas"


class StoredApi:
    """Answers account, match id list and match requests from prepared dictionaries."""

    def __init__(self, answers: dict):
        self.answers = answers

    def __call__(self, url, headers, timeout):
        return self.answers.get(url, (404, '{"status": "not found"}', None))


def build_api(spark, tables) -> StoredApi:
    answers = {}
    urls = players.request_urls(inputs.player_requests(spark, tables), HOST, REGION)
    parsed = players.parse_player_ids(inputs.player_requests(spark, tables))
    profiles = players.latest_profiles(inputs.accounts(spark, tables)).collect()
    for u, p in zip(
        sorted(urls.collect(), key=lambda r: r.request_id),
        sorted(parsed.where("is_valid").collect(), key=lambda r: r.request_id),
    ):
        hits = [a for a in profiles if a.gameName is not None and a.tagLine is not None
                and a.gameName.lower() == p.game_name.lower() and a.tagLine.lower() == p.tag_line.lower()]
        if hits:
            a = hits[0]
            answers[u.url] = (200, json.dumps({"puuid": a.puuid, "gameName": a.gameName, "tagLine": a.tagLine}), None)
    lists = {}
    for r in inputs.id_lists(spark, tables).collect():
        lists.setdefault(r.puuid, [])
        for m in r.match_ids or []:
            if m is not None and m not in lists[r.puuid]:
                lists[r.puuid].append(m)
    for puuid, ids in lists.items():
        answers[f"https://{REGION}.{HOST}/lol/match/v5/matches/by-puuid/{puuid}/ids"] = (200, json.dumps(ids), None)
    for r in documents.first_ok_responses(inputs.responses(spark, tables)).collect():
        answers[f"https://{REGION}.{HOST}/lol/match/v5/matches/{r.match_id}"] = (200, r.body, None)
    return StoredApi(answers)


def test_live_ingest_equals_landed_ingest(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    api = build_api(spark, tables)
    out = os.path.join(scratch, "live", uuid.uuid4().hex)
    result = ingest_live(
        spark, inputs.player_requests(spark, tables), f"{out}/raw", out, HOST, REGION, transport=api, partitions=2
    )
    cols = [c for c in RAW_COLUMNS if c not in ("ingested_at", "challenges", "perks")]
    live = result.landed.select(*cols)
    landed = ingest.bronze_ingest_job(spark, tables).select(*cols)
    assert live.count() == landed.count() > 0
    assert live.exceptAll(landed).isEmpty()
    assert spark.read.parquet(f"{out}/raw").count() == live.count()


class CountedApi:
    """Notes every call as a file; breaks down at one URL, and has too much to do at others."""

    def __init__(self, calls: str, broken: str = "", busy: tuple = ()):
        self.calls, self.broken, self.busy = calls, broken, busy

    def __call__(self, url, headers, timeout):
        if url == self.broken:
            raise RuntimeError("the worker is gone")
        with open(os.path.join(self.calls, f"{url}-{uuid.uuid4().hex}"), "w"):
            return (503 if url in self.busy else 200), "{}", None


def called(folder):
    return sorted(name.rpartition("-")[0] for name in os.listdir(folder))


def test_a_stopped_fetch_goes_on_where_it_stopped(spark, tmp_path):
    urls = [f"u{i}" for i in range(40)]
    requests = spark.createDataFrame([(u.upper(), u) for u in urls * 2], "request_key string, url string")
    path, folders = str(tmp_path / "answers"), [str(tmp_path / name) for name in ("one", "two", "three")]
    for folder in folders:
        os.mkdir(folder)
    options = {"portion_requests": 8, "partitions": 2, "max_attempts": 1}
    last = requests.orderBy(F.expr("pmod(xxhash64(url), 5)").desc(), "url").first()["url"]
    with pytest.raises(Exception, match="the worker is gone"):
        landed_answers(requests, path, CountedApi(folders[0], broken=last), **options)
    landed = {r["url"] for r in spark.read.parquet(path).collect()}
    assert 20 < len(landed) < 40

    answers = landed_answers(requests, path, CountedApi(folders[1], busy=(last, "u8")), **options)
    assert called(folders[1]) == sorted(set(urls) - landed)
    found = {r["url"]: (r["request_key"], r["status"]) for r in answers.collect()}
    busy = {last, "u8"} - landed
    assert found == {u: (u.upper(), 503 if u in busy else 200) for u in urls} and answers.count() == 40

    answers = landed_answers(requests, path, CountedApi(folders[2]), **options)
    assert called(folders[2]) == sorted(busy)
    assert answers.count() == answers.where("status = 200").count() == 40
