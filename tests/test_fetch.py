"""The fetch job with a replayed transport: no socket is opened (answers are made up)."""

from __future__ import annotations

import time

import pandas as pd
import pytest

from matchform.operators.documents import response_decode
from matchform.sources import fetch


class Replay:
    """Answers in order per URL; the last answer repeats."""

    def __init__(self, script):
        self.script = script

    def __call__(self, url, headers, timeout):
        answers = self.script[url]
        calls = self.calls.setdefault(url, 0)
        self.calls[url] = calls + 1
        answer = answers[min(calls, len(answers) - 1)]
        if isinstance(answer, Exception):
            raise answer
        return answer

    calls: dict = {}


@pytest.fixture()
def requests(spark):
    rows = [("1", "u/ok"), ("2", "u/bad"), ("3", "u/forbidden"), ("4", "u/busy"), ("5", "u/down"), ("6", "u/ok")]
    return spark.createDataFrame(rows, "request_key string, url string")


def test_replayed_fetch(spark, requests):
    replay = Replay({
        "u/ok": [(200, '{"a": 1}', None)],
        "u/bad": [(200, '{"a": ', None)],
        "u/forbidden": [(403, "{}", None)],
        "u/busy": [(429, None, 0.0), (200, '{"b": 2}', None)],
        "u/down": [OSError("connection refused")],
    })
    replay.calls = {}
    got = fetch.fetch_responses(requests, transport=replay, partitions=2, max_attempts=3, backoff=0.0).toPandas()
    by_url = {row.url: row for row in got.itertuples()}
    assert len(got) == 5  # one call per distinct URL
    assert by_url["u/ok"].status == 200 and by_url["u/ok"].attempt == 1
    assert by_url["u/forbidden"].status == 403 and by_url["u/forbidden"].attempt == 1
    assert by_url["u/busy"].status == 200 and by_url["u/busy"].attempt == 2
    assert by_url["u/down"].error.startswith("OSError") and by_url["u/down"].attempt == 3
    decoded = response_decode(
        spark.createDataFrame(got[["status", "body"]].assign(response_id=range(5), match_id="m", attempt=1))
    ).toPandas().set_index("response_id")
    outcomes = dict(zip(got["url"], decoded["outcome"]))
    assert outcomes == {"u/ok": "ok", "u/bad": "bad_json", "u/forbidden": "http_error", "u/busy": "ok",
                        "u/down": "transport_error"}


def test_requests_do_not_wait_for_the_repeats_of_others():
    calls = []

    def transport(url, headers, timeout):
        calls.append(url)
        raise OSError("no connection")

    batch = pd.DataFrame({"request_key": range(120), "url": [f"u/{n}" for n in range(120)]})
    began = time.monotonic()
    frames = list(fetch.fetch_partition(transport, {}, max_attempts=2, backoff=0.3)(iter([batch])))
    assert time.monotonic() - began < 5  # one after the other, the pauses alone take 36 seconds
    got = pd.concat(frames)
    assert sorted(got["url"]) == sorted(batch["url"]) and set(got["attempt"]) == {2}
    assert len(calls) == 240 and max(map(len, frames)) <= fetch.GROUP_ROWS


def test_a_rate_limit_holds_up_all_requests_of_a_task():
    sent = []

    def transport(url, headers, timeout):
        sent.append((url, time.monotonic()))
        return (429, None, 0.4) if len(sent) == 1 else (200, "{}", None)

    batch = pd.DataFrame({"request_key": ["1", "2"], "url": ["u/1", "u/2"]})
    got = pd.concat(fetch.fetch_partition(transport, {})(iter([batch])))
    assert [url for url, _ in sent] == ["u/1", "u/1", "u/2"] and sent[1][1] - sent[0][1] >= 0.4
    assert dict(zip(got["url"], got["attempt"])) == {"u/1": 2, "u/2": 1}
