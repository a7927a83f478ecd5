"""Typed access to the stored input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.config import SILVER_SCHEMA
from matchform.sources.paths import table_location
from matchform.sources.tables import read_named, read_or_empty


def raw_participants(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "match_participants")


def ranked_matches(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table; a missing table reads as empty."""
    return read_or_empty(spark, table_location(root, "ranked_matches"), SILVER_SCHEMA)


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "match_responses")


def id_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "match_id_lists")


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "accounts")


def player_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "player_requests")
