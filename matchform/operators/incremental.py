"""Incremental loading of raw rows into the cleaned table by a per-player high-water mark.

The mark of a player is the latest match start already stored in the cleaned
table.  Raw rows strictly newer than the mark (or of players without one) are
pending.  Marks are one row per player; joining them to the raw table is a
per-player equi-join that AQE turns into a broadcast when the measured mark
table is small, or a sort-merge join with skewed partitions split otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.config import SILVER_COLUMNS
from matchform.functions.time import epoch_ms_to_utc_wall_time
from matchform.operators.cleaning import silver_transform


def marks(silver: DataFrame) -> DataFrame:
    """Per player: the greatest stored match start (``mark``)."""
    return silver.groupBy("puuid").agg(F.max("gameCreation").alias("mark"))


def stored_summary(silver: DataFrame) -> DataFrame:
    """Per player: the mark and the number of stored rows, in one pass over the cleaned table."""
    return silver.groupBy("puuid").agg(F.max("gameCreation").alias("mark"), F.count(F.lit(1)).alias("rows"))


def high_water_mark(silver: DataFrame) -> DataFrame:
    """Per player: latest stored match start as epoch ms and as UTC wall time, and row count."""
    grouped = silver.groupBy("puuid").agg(
        F.max("gameCreation").alias("latest_game"), F.count(F.lit(1)).alias("rows")
    )
    return grouped.select(
        "puuid",
        F.col("latest_game").cast("long"),
        epoch_ms_to_utc_wall_time(F.col("latest_game")).alias("latest_game_utc"),
        F.col("rows").cast("long"),
    )


def pending_rows(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Raw rows the next load would pick up, exactly as stored (no filter, no de-duplication)."""
    return rows_after_marks(raw, marks(silver))


def rows_after_marks(raw: DataFrame, player_marks: DataFrame) -> DataFrame:
    """Raw rows strictly newer than their player's ``mark``, or of players without one."""
    joined = raw.join(player_marks.select("puuid", "mark"), "puuid", "left")
    return joined.where(F.col("mark").isNull() | (F.col("gameCreation") > F.col("mark"))).select(*raw.columns)


def refresh_batch(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """The cleaned rows an incremental load appends: pending rows cleaned."""
    return silver_transform(pending_rows(raw, silver))


def pending_status(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Per player: stored rows, latest stored match, pending raw rows and whether to run."""
    stored = silver.groupBy("puuid").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.max("gameCreation").alias("latest_game")
    )
    # Pre-aggregate raw rows per (player, match time) before meeting the marks:
    # the join then carries one row per distinct time, not every raw row.
    raw_times = raw.groupBy("puuid", "gameCreation").agg(F.count(F.lit(1)).alias("_n"))
    pending = (
        raw_times.join(stored.select("puuid", "latest_game"), "puuid", "left")
        .groupBy("puuid")
        .agg(
            F.sum(
                F.when(
                    F.col("latest_game").isNull() | (F.col("gameCreation") > F.col("latest_game")), F.col("_n")
                ).otherwise(0)
            ).alias("pending_rows")
        )
    )
    joined = stored.join(pending, "puuid", "full")
    return joined.select(
        "puuid",
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
        F.col("latest_game").cast("long"),
        F.coalesce(F.col("pending_rows"), F.lit(0)).cast("long").alias("pending_rows"),
        (F.coalesce(F.col("pending_rows"), F.lit(0)) > 0).alias("has_pending"),
    )


def load_audit(silver_before: DataFrame, batch: DataFrame) -> DataFrame:
    """Per player with any rows: rows before the load, rows the load adds, rows after."""
    return audit_from_counts(silver_before.groupBy("puuid").agg(F.count(F.lit(1)).alias("rows")), batch)


def audit_from_counts(stored_rows: DataFrame, batch: DataFrame) -> DataFrame:
    """The load audit from per-player stored row counts (``rows``) and the appended batch."""
    before = stored_rows.select("puuid", F.col("rows").alias("rows_before"))
    added = batch.groupBy("puuid").agg(F.count(F.lit(1)).alias("rows_added"))
    joined = before.join(added, "puuid", "full")
    rb = F.coalesce(F.col("rows_before"), F.lit(0)).cast("long")
    ra = F.coalesce(F.col("rows_added"), F.lit(0)).cast("long")
    return joined.select("puuid", rb.alias("rows_before"), ra.alias("rows_added"), (rb + ra).alias("rows_after")).where(
        F.col("rows_after") > 0
    )


def late_rows(raw: DataFrame, silver: DataFrame, player_marks: DataFrame | None = None) -> DataFrame:
    """Cleaned rows at or below their player's mark that the cleaned table lacks.

    These arrived after newer matches were loaded, so the incremental load
    will never pick them up; an insert-only merge can backfill them.
    ``player_marks`` can hold the players' marks if these are stored already.
    """
    player_marks = marks(silver) if player_marks is None else player_marks
    cleaned = silver_transform(raw)
    stored_keys = silver.select("puuid", "gameCreation").distinct()
    candidates = cleaned.join(player_marks, "puuid").where(F.col("gameCreation") <= F.col("mark"))
    # Dealt by match as well, so that the next join does not hold one player's rows together.
    candidates = candidates.repartition("puuid", "gameCreation")
    return candidates.join(stored_keys, ["puuid", "gameCreation"], "left_anti").select(*SILVER_COLUMNS)
