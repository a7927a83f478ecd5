"""Putting stored tables right: one row per fetched match, and a cleaned table that agrees with the raw one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.config import SILVER_COLUMNS
from matchform.operators.cleaning import silver_transform

FETCH_KEY = ("puuid", "matchId")


def latest_fetches(raw: DataFrame, time_col: str = "ingested_at") -> DataFrame:
    """The latest raw row of each player and match, whole and as stored.

    Of several latest rows, the one that is smallest by the other columns in
    table order is taken, nulls first.  Each task keeps one candidate per match,
    so a match with very many copies never gathers in one place.
    """
    rest = [c for c in raw.columns if c not in (*FETCH_KEY, time_col)]
    newest_first = [F.col(time_col).isNull().alias("_unknown"), (-F.unix_micros(time_col)).alias("_age")]
    row = F.min(F.struct(*newest_first, *rest, time_col)).alias("_row")
    return raw.groupBy(*FETCH_KEY).agg(row).select(*[c if c in FETCH_KEY else F.col(f"_row.`{c}`") for c in raw.columns])


def repaired_silver(fresh: DataFrame, silver: DataFrame) -> DataFrame:
    """The cleaned table after a repair: all ``fresh`` rows, and the distinct stored rows of matches that they lack.

    ``fresh`` holds distinct cleaned rows.  A match is a player and a match
    start, so late matches come in, outdated rows give way, and a second repair
    changes nothing.
    """
    same_match = [F.col(f"stored.{c}").eqNullSafe(F.col(f"fresh.{c}")) for c in ("puuid", "gameCreation")]
    unmatched = silver.select(*SILVER_COLUMNS).alias("stored").join(fresh.alias("fresh"), same_match, "left_anti")
    return fresh.select(*SILVER_COLUMNS).unionByName(unmatched.distinct())


def fresh_silver(raw: DataFrame) -> DataFrame:
    """Ranked matches cleaned from the latest fetch of each."""
    return silver_transform(latest_fetches(raw))
