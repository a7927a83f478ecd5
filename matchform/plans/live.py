"""Ingest straight from the live match API: typed ids to raw participant rows.

Three fetch stages run in order.  Answers are landed in portions, because a
retried task or a re-evaluated plan repeats its HTTP calls; a run that stopped is
started again with the same folder and asks only for what is still open:

1. account lookups for the distinct valid typed ids;
2. the match id list of every resolved player;
3. each listed match document, once however many players list it.

The landed answers have the shapes of the stored ``accounts``,
``match_id_lists`` and ``match_responses`` tables, so the rest of the job is
:func:`matchform.plans.ingest.ingest_landed_responses`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.config import ACCOUNT_REGION, DEFAULT_API_HOST
from matchform.operators import documents, players, quality
from matchform.plans import inputs
from matchform.plans.common import land
from matchform.plans.ingest import IngestResult, ingest_landed_responses
from matchform.session import checkpoint_root, work_dir
from matchform.sources import fetch
from matchform.sources.tables import read_or_empty, read_table


# Requests whose answers are landed together, at most about so many; a stop costs no more calls than these.
PORTION_REQUESTS = 20_000


def landed_answers(
    requests: DataFrame,
    path: str,
    transport: fetch.Transport = fetch.urllib_transport,
    headers: dict | None = None,
    portion_requests: int = PORTION_REQUESTS,
    **options,
) -> DataFrame:
    """The latest answer to every distinct URL of ``requests``, fetching those that ``path`` does not hold yet.

    Each portion is stored at ``path`` before the next one is asked for.  Answers
    that may turn out better next time (no connection, too many requests, server
    errors) are asked for again by the next run, all others never.
    """
    spark = requests.sparkSession
    checkpoint_root(spark)
    wanted = requests.groupBy("url").agg(F.min("request_key").alias("request_key")).checkpoint()
    portions = max(1, -(-wanted.count() // portion_requests))
    portion = F.pmod(F.xxhash64("url"), F.lit(portions))
    schema = T.StructType.fromDDL(fetch.RESPONSE_SCHEMA)
    final = F.col("status").isNotNull() & (F.col("status") != 429) & ~F.col("status").between(500, 599)
    settled = read_or_empty(spark, path, schema).where(final).select("url")
    open_ = wanted.join(settled, "url", "left_anti").checkpoint()
    for number in range(portions):
        answers = fetch.fetch_responses(open_.where(portion == number), transport, headers, **options)
        answers.write.mode("append").parquet(path)
    latest = F.max_by(F.struct(*schema.names), "fetched_at").alias("answer")
    return read_table(spark, path).join(wanted.select("url"), "url", "left_semi").groupBy("url").agg(latest).select("answer.*")


def ingest_live(
    spark: SparkSession,
    requests: DataFrame,
    raw_path: str,
    out_root: str,
    host: str = DEFAULT_API_HOST,
    region: str = ACCOUNT_REGION,
    token: str | None = None,
    transport: fetch.Transport = fetch.urllib_transport,
    **fetch_options,
) -> IngestResult:
    """Fetch accounts, match id lists and match documents, then land tracked participant rows.

    The answers stay under ``out_root``/answers.  A run with the same folder
    goes on from there; to see new matches, take a new one.
    """
    run = f"{out_root}/runs/{uuid.uuid4().hex}"
    headers = fetch.api_headers(token)
    urls = players.request_urls(requests, host, region).select(
        F.col("request_id").cast("string").alias("request_key"), "url"
    )
    account_answers = landed_answers(urls, f"{out_root}/answers/accounts", transport, headers, **fetch_options)
    accounts = land(documents.parse_account_responses(account_answers), f"{run}/accounts")

    resolved = players.resolved_players(requests, accounts)
    list_requests = resolved.select(
        F.col("puuid").alias("request_key"), fetch.match_ids_url(host, region).alias("url")
    )
    list_answers = landed_answers(list_requests, f"{out_root}/answers/match_ids", transport, headers, **fetch_options)
    id_lists = land(
        documents.parse_match_id_responses(list_answers.withColumnRenamed("request_key", "puuid")),
        f"{run}/match_id_lists",
    )

    wanted = quality.listed_pairs(id_lists).select("match_id").distinct()
    match_requests = wanted.select(F.col("match_id").alias("request_key"), fetch.match_url(host, region).alias("url"))
    match_answers = landed_answers(match_requests, f"{out_root}/answers/matches", transport, headers, **fetch_options)
    responses = match_answers.select(
        F.xxhash64("request_key", "fetched_at").alias("response_id"),
        F.col("request_key").alias("match_id"),
        F.col("fetched_at").alias("requested_at"),
        "attempt",
        "status",
        "body",
        "error",
    )
    return ingest_landed_responses(spark, requests, accounts, id_lists, responses, raw_path, f"{run}/ingest")


def rest_json_fetch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live ingest for the typed ids of a folder and return every API answer it landed.

    Accounts are fetched first, then the match id lists of resolved players,
    then each listed match once; ``endpoint`` tells the three apart.  The API
    token is read from the session setting ``spark.matchform.apiToken``.
    Without network access every account call ends as a transport-error row,
    so the later stages have nothing to fetch.
    """
    out = work_dir(spark, "rest_json_fetch")
    token = spark.conf.get("spark.matchform.apiToken", None)
    ingest_live(
        spark,
        inputs.player_requests(spark, tables_dir),
        f"{out}/match_participants",
        out,
        token=token,
        timeout=5.0,
        max_attempts=2,
        backoff=0.2,
    )
    answers = [
        spark.read.parquet(f"{out}/answers/{endpoint}").withColumn("endpoint", F.lit(endpoint))
        for endpoint in ("accounts", "match_ids", "matches")
    ]
    return answers[0].unionByName(answers[1]).unionByName(answers[2])
