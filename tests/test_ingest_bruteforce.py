"""Ingest-side jobs against plain-Python versions over the stored tables."""

from __future__ import annotations

import json
import os
import urllib.parse

import pytest

from matchform.config import RAW_COLUMNS
from matchform.operators import documents, players
from matchform.plans import inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def split_id(riot_id):
    if riot_id is None or "#" not in riot_id:
        return None, None, False
    name, tag = riot_id.split("#", 1)
    return name.strip(), tag.strip(), True


def parse_object(body):
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parse_player_ids(spark, tables):
    requests = inputs.player_requests(spark, tables)
    got = {r.request_id: (r.game_name, r.tag_line, r.is_valid) for r in players.parse_player_ids(requests).collect()}
    for r in requests.collect():
        assert got[r.request_id] == split_id(r.riot_id), repr(r.riot_id)


def test_request_urls(spark, tables):
    requests = inputs.player_requests(spark, tables)
    got = {r.request_id: r.url for r in players.request_urls(requests, "h.example").collect()}
    want = {}
    for r in requests.collect():
        name, tag, ok = split_id(r.riot_id)
        if ok:
            want[r.request_id] = (
                "https://americas.h.example/riot/account/v1/accounts/by-riot-id/"
                + urllib.parse.quote(name, safe="~") + "/" + urllib.parse.quote(tag, safe="~")
            )
    assert got == want


def test_account_lookup(spark, tables):
    requests = inputs.player_requests(spark, tables)
    accounts = inputs.accounts(spark, tables).collect()
    latest = {}
    for a in accounts:
        key = (a.fetched_at, a.gameName is not None, a.gameName or "")
        if a.puuid not in latest or key > latest[a.puuid][0]:
            latest[a.puuid] = (key, a)
    want = []
    for r in requests.collect():
        name, tag, ok = split_id(r.riot_id)
        hits = []
        if ok:
            hits = [p for p, (_, a) in latest.items()
                    if a.gameName is not None and a.tagLine is not None
                    and a.gameName.lower() == name.lower() and a.tagLine.lower() == tag.lower()]
        want += [(r.request_id, p, True) for p in hits] or [(r.request_id, None, False)]
    got = [(r.request_id, r.puuid, r.resolved) for r in players.account_lookup(requests, inputs.accounts(spark, tables)).collect()]
    key = lambda t: (t[0], t[1] or "")
    assert sorted(got, key=key) == sorted(want, key=key)


def test_decode_and_outcomes(spark, tables):
    responses = inputs.responses(spark, tables)
    rows = responses.collect()
    got = {r.response_id: (r.outcome, r.retryable) for r in documents.response_decode(responses).collect()}
    for r in rows:
        if r.status is None:
            outcome = "transport_error"
        elif r.status != 200:
            outcome = "http_error"
        elif parse_object(r.body) is None:
            outcome = "bad_json"
        else:
            outcome = "ok"
        retry = r.status is None or r.status == 429 or 500 <= r.status <= 599
        assert got[r.response_id] == (outcome, retry), r.response_id
    outcome = {r.match_id: r for r in documents.fetch_outcome(responses).collect()}
    by_match = {}
    for r in rows:
        by_match.setdefault(r.match_id, []).append(r)
    for match_id, group in by_match.items():
        oks = sorted((r.requested_at, r.response_id) for r in group if r.status == 200 and parse_object(r.body) is not None)
        last = max(group, key=lambda r: (r.requested_at, r.response_id))
        o = outcome[match_id]
        assert (o.requests, o.retries, o.ok, o.first_ok_response_id, o.last_status) == (
            len(group), sum(r.attempt > 1 for r in group), bool(oks), oks[0][1] if oks else None, last.status
        )


def test_validation(spark, tables):
    responses = inputs.responses(spark, tables)
    got = {r.response_id: r for r in documents.document_validation(responses).collect()}
    seen = set()
    for r in responses.collect():
        doc = parse_object(r.body) if r.status == 200 else None
        if doc is None:
            continue
        seen.add(r.response_id)
        info = doc.get("info") if isinstance(doc.get("info"), dict) else {}
        meta = doc.get("metadata") if isinstance(doc.get("metadata"), dict) else {}
        parts = info.get("participants")
        n = len(parts) if isinstance(parts, list) else None
        missing = [p for p, v in (("metadata.matchId", meta.get("matchId")), ("info.gameCreation", info.get("gameCreation")),
                                  ("info.queueId", info.get("queueId")), ("info.participants", parts)) if v is None]
        mismatch = meta.get("matchId") is not None and str(meta.get("matchId")) != r.match_id
        g = got[r.response_id]
        assert (g.participants, list(g.missing), g.id_mismatch, g.valid) == (
            n, missing, mismatch, not missing and not mismatch and n == 10
        ), r.response_id
    assert seen == set(got)


def test_unnest(spark, tables):
    responses = inputs.responses(spark, tables)
    first = {}
    for r in responses.collect():
        if r.status == 200 and parse_object(r.body) is not None:
            k = (r.requested_at, r.response_id)
            if r.match_id not in first or k < first[r.match_id][0]:
                first[r.match_id] = (k, r)
    want = []
    for _, r in first.values():
        doc = parse_object(r.body)
        info = doc.get("info", {})
        for p in info.get("participants", []):
            row = []
            for c in RAW_COLUMNS:
                if c == "matchId":
                    row.append(r.match_id)
                elif c in ("gameCreation", "queueId"):
                    row.append(info.get(c))
                elif c == "ingested_at":
                    row.append(r.requested_at)
                elif c in ("challenges", "perks"):
                    row.append(json.dumps(p[c], sort_keys=True) if p.get(c) is not None else None)
                else:
                    row.append(p.get(c))
            want.append(tuple(row))
    got = []
    for r in documents.unnest_participants(documents.first_ok_responses(responses)).collect():
        d = r.asDict()
        for c in ("challenges", "perks"):
            d[c] = json.dumps(json.loads(d[c]), sort_keys=True) if d[c] is not None else None
        got.append(tuple(d[c] for c in RAW_COLUMNS))
    key = lambda t: tuple((v is None, str(v)) for v in t)
    assert sorted(got, key=key) == sorted(want, key=key)
