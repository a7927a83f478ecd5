"""Live fetching from the match REST API, as a Spark job over a table of requests.

Each row of the request table names one URL.  ``fetch_responses`` runs the
HTTP calls inside ``mapInPandas`` tasks: a round-robin repartition spreads
the requests over ``partitions`` tasks (a fixed count that adaptive execution
does not merge), each with its own rate limit, and every request
gives exactly one row with its status, body and error, so one failed call
never loses the rest of the batch.  Responses should be landed (written)
before they are parsed: a retried task or a re-evaluated plan repeats its
calls.
"""

from __future__ import annotations

import heapq
import math
import sys
import time
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from http.client import HTTPException
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from urllib.parse import urlencode

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "request_key string, url string, attempt int, status int, body string, error string, fetched_at timestamp"

# The longest wait between two attempts, whatever the server asks for.
MAX_WAIT_SECONDS = 120.0
# Answers handed on together; a task holds no more bodies than these.
GROUP_ROWS = 50

# A transport returns (status, body, retry_after_seconds) or raises one of FAILURES.
FAILURES = (OSError, HTTPException, ValueError)
Transport = Callable[[str, dict, float], tuple]


def retryable(status: int | None) -> bool:
    """Whether another attempt can help: no answer, rate limiting or a failure of the server."""
    return status is None or status == 429 or 500 <= status <= 599


def seconds_to_wait(retry_after: str | None) -> float | None:
    """A ``Retry-After`` header, which holds seconds or a date; None if it is absent or neither."""
    try:
        return max(0.0, float(retry_after))
    except (TypeError, ValueError):
        pass
    try:
        moment = parsedate_to_datetime(retry_after)
    except (TypeError, ValueError):
        return None
    moment = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return max(0.0, (moment - datetime.now(timezone.utc)).total_seconds())


def urllib_transport(url: str, headers: dict, timeout: float) -> tuple:
    """GET ``url`` with the standard library; HTTP errors are returned, not raised."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as answer:
            return answer.status, answer.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as failure:
        retry_after = failure.headers.get("Retry-After") if failure.headers else None
        body = failure.read().decode("utf-8", "replace") if failure.fp else None
        return failure.code, body, seconds_to_wait(retry_after)


def _answers(
    requests: Iterable[tuple],
    transport: Transport,
    headers: dict,
    timeout: float,
    max_attempts: int,
    backoff: float,
    min_interval: float = 0.0,
) -> Iterator[tuple]:
    """(key, url, attempt, status, body, error) of the last attempt for each (key, url), in the order they end.

    While a failed request waits for its next attempt, others are sent.  Only a
    server that limits the rate or names a time to wait holds up all of them.
    """
    requests, last, number = iter(requests), -math.inf, 0
    waiting: list[tuple] = []  # a heap: when to send again, number of the call, key, url, attempts so far
    while True:
        if waiting and waiting[0][0] <= time.monotonic():
            key, url, attempt = heapq.heappop(waiting)[2:]
        elif request := next(requests, None):
            (key, url), attempt = request, 0
        elif waiting:
            time.sleep(max(0.0, waiting[0][0] - time.monotonic()))
            continue
        else:
            return
        time.sleep(max(0.0, min_interval - (time.monotonic() - last)))
        last, number, attempt = time.monotonic(), number + 1, attempt + 1
        try:
            status, body, retry_after = transport(url, headers, timeout)
            error = None
        except FAILURES as failure:  # no connection, a timeout, an answer that breaks off or makes no sense
            status, body, retry_after, error = None, None, None, f"{type(failure).__name__}: {failure}"
        if not retryable(status) or attempt >= max_attempts:
            yield key, url, attempt, status, body, error
            continue
        pause = min(MAX_WAIT_SECONDS, retry_after if retry_after is not None else backoff * (2 ** (attempt - 1)))
        heapq.heappush(waiting, (time.monotonic() + pause, number, key, url, attempt))
        if status == 429 or retry_after is not None:
            time.sleep(pause)


def _fetch_one(url: str, transport: Transport, headers: dict, timeout: float, max_attempts: int, backoff: float):
    """(attempt, status, body, error) of the last attempt for a single URL."""
    return next(_answers([(None, url)], transport, headers, timeout, max_attempts, backoff))[2:]


def fetch_partition(
    transport: Transport,
    headers: dict,
    timeout: float = 10.0,
    max_attempts: int = 3,
    backoff: float = 0.5,
    min_interval: float = 0.0,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the per-partition fetch function for ``mapInPandas``.

    ``min_interval`` spaces the calls of one task; the cluster-wide rate is
    partitions / ``min_interval``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        requests = (request for batch in batches for request in zip(batch["request_key"], batch["url"]))
        answers = _answers(requests, transport, headers, timeout, max_attempts, backoff, min_interval)
        rows = ((*answer, pd.Timestamp.now(tz="UTC")) for answer in answers)
        while group := list(islice(rows, GROUP_ROWS)):
            frame = pd.DataFrame(group, columns=["request_key", "url", "attempt", "status", "body", "error", "fetched_at"])
            frame["attempt"] = frame["attempt"].astype("int32")
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return run


def fetch_responses(
    requests: DataFrame,
    transport: Transport = urllib_transport,
    headers: dict | None = None,
    partitions: int = 8,
    **options,
) -> DataFrame:
    """Fetch every distinct URL of ``requests`` (columns ``request_key``, ``url``) once.

    The task function is shipped by value, so executors need only the
    standard library and pandas, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    unique = requests.select("request_key", "url").dropDuplicates(["url"])
    return unique.repartition(partitions).mapInPandas(
        fetch_partition(transport, headers or {}, **options), RESPONSE_SCHEMA
    )


def api_headers(token: str | None) -> dict:
    """Request headers carrying the API token (passed as configuration, never as data)."""
    return {"X-Riot-Token": token} if token else {}


def match_ids_url(host: str, region: str, puuid_col: str = "puuid", **parameters: int):
    """URL of a player's match id list; ``start``, ``count``, ``queue`` and the like select older or other matches."""
    query = f"?{urlencode(parameters)}" if parameters else ""
    return F.concat(
        F.lit(f"https://{region}.{host}/lol/match/v5/matches/by-puuid/"), F.col(puuid_col), F.lit(f"/ids{query}")
    )


def match_url(host: str, region: str, match_col: str = "match_id"):
    """URL of one match document."""
    return F.concat(F.lit(f"https://{region}.{host}/lol/match/v5/matches/"), F.col(match_col))


def fetch_match_documents(
    pending: DataFrame, host: str, region: str, token: str | None = None, **options
) -> DataFrame:
    """Fetch every pending match id (column ``match_id``) once; returns one response row per id."""
    requests = pending.select(F.col("match_id").alias("request_key"), match_url(host, region).alias("url"))
    return fetch_responses(requests, headers=api_headers(token), **options)


def fetch_match_id_lists(
    players: DataFrame, host: str, region: str, token: str | None = None, parameters: dict | None = None, **options
) -> DataFrame:
    """Fetch a match id list of every player (column ``puuid``) once: the latest, or as ``parameters`` say."""
    url = match_ids_url(host, region, **(parameters or {}))
    requests = players.select(F.col("puuid").alias("request_key"), url.alias("url"))
    return fetch_responses(requests, headers=api_headers(token), **options)
