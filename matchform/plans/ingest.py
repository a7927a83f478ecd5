"""Ingest jobs: typed ids, accounts, match id lists and landed match responses (bronze)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.config import ACCOUNT_REGION, DEFAULT_API_HOST, RAW_COLUMNS
from matchform.operators import champions, documents, players, quality, repair, snapshots
from matchform.plans import inputs
from matchform.plans.common import land, working_table
from matchform.session import work_dir
from matchform.sinks.writes import append_merging_schema, replace_table
from matchform.sources.tables import StoredTable, read_table


@dataclass
class IngestResult:
    """Outcome of one ingest run."""

    landed: DataFrame  # participant rows appended to the raw table
    profiles_path: str
    rejected_requests_path: str
    fetch_errors_path: str


def ingest_landed_responses(
    spark: SparkSession,
    requests: DataFrame,
    accounts: DataFrame,
    id_lists: DataFrame,
    responses: DataFrame,
    raw_path: str | StoredTable,
    out_root: str,
) -> IngestResult:
    """Typed ids to tracked players' participant rows, from landed API responses.

    * ids are resolved through the latest profiles; invalid and unresolved
      requests go to a quarantine table;
    * the profile table is replaced by every resolved player's latest account;
    * each listed match id is read once, however many players list it, from
      its first ok response; failed responses are kept as error rows;
    * participant rows whose (player, match) was listed are landed once and
      appended to the raw table with schema merge.
    """
    lookup = land(players.account_lookup(requests, accounts), f"{out_root}/lookup")
    rejected_path = f"{out_root}/rejected_requests"
    lookup.where(~F.col("resolved")).write.mode("error").parquet(rejected_path)
    resolved = lookup.where("resolved").select("puuid").distinct()

    profiles_path = f"{out_root}/profile"
    replace_table(spark, players.latest_profiles(accounts).join(resolved, "puuid", "left_semi"), profiles_path)

    pairs = quality.listed_pairs(id_lists).join(resolved, "puuid", "left_semi")
    wanted_ids = pairs.select("match_id").distinct()
    wanted_responses = responses.join(wanted_ids, "match_id", "left_semi")
    errors_path = f"{out_root}/fetch_errors"
    failed = documents.with_outcome(wanted_responses).where(F.col("outcome") != "ok")
    failed.drop("body", "requested_at").write.mode("error").parquet(errors_path)

    rows = documents.unnest_participants(documents.first_documents(wanted_responses))
    listed = pairs.select("puuid", F.col("match_id").alias("matchId"))
    batch = land(rows.join(listed, ["puuid", "matchId"], "left_semi").select(*RAW_COLUMNS), f"{out_root}/batch")
    append_merging_schema(spark, batch, raw_path)
    return IngestResult(batch, profiles_path, rejected_path, errors_path)


def parse_player_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.parse_player_ids(inputs.player_requests(spark, tables_dir))


def account_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve typed ids; invalid and unresolved requests are also written to a quarantine table."""
    out = work_dir(spark, "account_lookup")
    lookup = land(
        players.account_lookup(inputs.player_requests(spark, tables_dir), inputs.accounts(spark, tables_dir)),
        f"{out}/lookup",
    )
    lookup.where(~F.col("resolved")).write.mode("error").parquet(f"{out}/rejected_requests")
    return lookup


def request_urls_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.request_urls(inputs.player_requests(spark, tables_dir), DEFAULT_API_HOST, ACCOUNT_REGION)


def profile_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the profile table (rows and schema) by each player's latest account row."""
    out = work_dir(spark, "profile_snapshot")
    path = f"{out}/profile"
    replace_table(spark, players.latest_profiles(inputs.accounts(spark, tables_dir)), path)
    return spark.read.parquet(path)


def match_id_list_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.match_id_list(inputs.id_lists(spark, tables_dir))


def pending_match_fetches_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.pending_match_fetches(inputs.id_lists(spark, tables_dir), inputs.responses(spark, tables_dir))


def response_decode_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.response_decode(inputs.responses(spark, tables_dir))


def fetch_outcome_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.fetch_outcome(inputs.responses(spark, tables_dir))


def document_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate usable documents; invalid ones are written to a quarantine table."""
    out = work_dir(spark, "document_validation")
    checked = land(documents.document_validation(inputs.responses(spark, tables_dir)), f"{out}/validation")
    bad = checked.where(~F.col("valid")).select("response_id")
    inputs.responses(spark, tables_dir).join(bad, "response_id", "left_semi").write.mode("error").parquet(
        f"{out}/quarantine"
    )
    return checked


def unnest_participants_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.unnest_participants(documents.first_documents(inputs.responses(spark, tables_dir)))


def flat_documents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The head of every usable landed match document, flattened into dotted columns."""
    return documents.flat_documents(inputs.responses(spark, tables_dir))


def champion_matchups_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every tracked player's champions do against each champion met in the same position."""
    participants = unnest_participants_report(spark, tables_dir)
    return champions.champion_matchups(participants, inputs.accounts(spark, tables_dir))


def tracked_participants_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents.first_documents(inputs.responses(spark, tables_dir))
    return documents.tracked_participants(docs, inputs.accounts(spark, tables_dir))


def bronze_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bronze_duplicates(inputs.raw_participants(spark, tables_dir))


def ingest_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ingest_coverage(
        inputs.id_lists(spark, tables_dir), inputs.responses(spark, tables_dir), inputs.raw_participants(spark, tables_dir)
    )


def bronze_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole ingest from the landed tables into a fresh raw table; returns the landed rows."""
    out = work_dir(spark, "bronze_ingest")
    result = ingest_landed_responses(
        spark,
        inputs.player_requests(spark, tables_dir),
        inputs.accounts(spark, tables_dir),
        inputs.id_lists(spark, tables_dir),
        inputs.responses(spark, tables_dir),
        f"{out}/match_participants",
        out,
    )
    return result.landed


def bronze_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append freshly parsed tracked rows to the raw table and read it back whole."""
    out = work_dir(spark, "bronze_append")
    raw_path = working_table(tables_dir, "match_participants", out)
    docs = documents.first_documents(inputs.responses(spark, tables_dir))
    batch = land(documents.tracked_participants(docs, inputs.accounts(spark, tables_dir)), f"{out}/batch")
    append_merging_schema(spark, batch, raw_path)
    return read_table(spark, raw_path, merge_schema=True).select(*RAW_COLUMNS)


def queue_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and queue: raw rows, distinct matches, and whether the queue is ranked."""
    return quality.queue_mix(inputs.raw_participants(spark, tables_dir))


def bronze_compact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the raw table by the latest fetch of each player's match, as a new version in a work folder."""
    target = working_table(tables_dir, "match_participants", work_dir(spark, "bronze_compact"))
    replace_table(spark, repair.latest_fetches(read_table(spark, target, merge_schema=True)), target)
    return read_table(spark, target.rewritten())


def history_gaps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of every player's match history that no fetched list covers, with the request that starts filling each."""
    return snapshots.history_gaps(inputs.id_lists(spark, tables_dir))
