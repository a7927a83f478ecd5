"""Cleaning and incremental-load jobs (silver)."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


from matchform.config import SILVER_SCHEMA
from matchform.operators import cleaning, incremental, metrics, quality, repair
from matchform.plans import inputs
from matchform.plans.common import land, working_table
from matchform.session import work_dir
from matchform.sources.paths import matching_paths, read_text, rename, write_text
from matchform.sinks.writes import append_merging_schema, replace_table
from matchform.sources.tables import StoredTable, as_table, read_or_empty, read_table


@dataclass
class RefreshResult:
    """Outcome of one incremental load."""

    appended: DataFrame  # the rows appended (read back from where they were landed)
    audit: DataFrame  # per player: rows before, rows added, rows after
    wrote: bool  # False when nothing was pending


def finish_loads(spark: SparkSession, silver_path: str | StoredTable) -> None:
    """Complete appends that stopped half-way.

    Every load leaves a note beside the table that names its landed batch and
    is renamed once the append is through.  A note that still says "started"
    means that some of the batch's files may be missing, while the others
    already move the players' marks; the missing rows are appended here.
    """
    path = as_table(silver_path).path.rstrip("/")
    for note in matching_paths(spark, f"{path}.__loads/*.started"):
        batch = spark.read.parquet(read_text(spark, note))
        stored = read_or_empty(spark, silver_path, batch.schema, merge_schema=True)
        missing = batch.subtract(stored.select(batch.columns))
        append_merging_schema(spark, missing, silver_path)
        rename(spark, note, note.removesuffix("started") + "done")


def refresh_silver(
    spark: SparkSession, raw: DataFrame, silver_path: str | StoredTable, staging_path: str
) -> RefreshResult:
    """Load raw rows newer than each player's mark into the cleaned table at ``silver_path``.

    The batch is landed under ``staging_path`` first: the audit counts and the
    append both read the landed rows, so the counts never see the appended
    rows and a retried append does not re-run the cleaning.  Nothing is
    written to the table when no row is pending; a second run adds nothing.
    Appended files are sorted by player and match time within each task, so
    Parquet row-group statistics let per-player reads skip most of a file.
    A load that stopped while appending is completed by the next one, so
    ``staging_path`` must be a new folder for each load and stay until then.
    """
    finish_loads(spark, silver_path)
    silver = read_or_empty(spark, silver_path, SILVER_SCHEMA, merge_schema=True)
    # Marks and row counts come from one pass over the cleaned table, landed
    # as a small per-player table that both the batch and the audit read.
    stored = land(incremental.stored_summary(silver), f"{staging_path}/stored")
    # Dealt by match as well as player, so that equal rows meet but one player's rows spread over many tasks.
    pending = incremental.rows_after_marks(raw, stored).repartition("puuid", "gameCreation", "championName")
    batch = land(cleaning.silver_transform(pending), f"{staging_path}/batch")
    audit = land(incremental.audit_from_counts(stored, batch), f"{staging_path}/audit")
    wrote = not batch.isEmpty()
    if wrote:
        note = f"{as_table(silver_path).path.rstrip('/')}.__loads/{uuid.uuid4().hex}"
        write_text(spark, f"{note}.started", f"{staging_path}/batch")
        append_merging_schema(spark, batch.sortWithinPartitions("puuid", "gameCreation"), silver_path)
        rename(spark, f"{note}.started", f"{note}.done")
    return RefreshResult(batch, audit, wrote)


def silver_transform_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole raw table cleaned into typed, distinct ranked matches."""
    return cleaning.silver_transform(inputs.raw_participants(spark, tables_dir))


def silver_transform_narrow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table cleaned with the original narrow, wrapping counter types."""
    return cleaning.silver_transform_narrow(inputs.raw_participants(spark, tables_dir))


def silver_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every raw row cleaning leaves out to a quarantine table, with its reason."""
    out = work_dir(spark, "silver_rejects")
    return land(cleaning.silver_rejects(inputs.raw_participants(spark, tables_dir)), f"{out}/quarantine")


def silver_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the cleaned table by its distinct rows, atomically, as a new version in a work folder."""
    target = working_table(tables_dir, "ranked_matches", work_dir(spark, "silver_dedup"))
    replace_table(spark, read_table(spark, target, merge_schema=True).distinct(), target)
    return read_table(spark, target.rewritten())


def silver_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental load of the raw table into the cleaned table, appending to a work folder."""
    out = work_dir(spark, "silver_refresh")
    target = working_table(tables_dir, "ranked_matches", out)
    result = refresh_silver(spark, inputs.raw_participants(spark, tables_dir), target, f"{out}/staging")
    return result.appended


def load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-player counts before and after an incremental load."""
    out = work_dir(spark, "load_audit")
    target = working_table(tables_dir, "ranked_matches", out)
    result = refresh_silver(spark, inputs.raw_participants(spark, tables_dir), target, f"{out}/staging")
    return result.audit


def pending_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that the next load would pick up."""
    # Beside a stored table, unlike beside an aggregate, adaptive execution can split a player with very many rows.
    marks = incremental.marks(inputs.ranked_matches(spark, tables_dir))
    stored = land(marks, f"{work_dir(spark, 'pending_rows')}/marks")
    return incremental.rows_after_marks(inputs.raw_participants(spark, tables_dir), stored)


def pending_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.pending_status(
        inputs.raw_participants(spark, tables_dir), inputs.ranked_matches(spark, tables_dir)
    )


def high_water_mark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.high_water_mark(inputs.ranked_matches(spark, tables_dir))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows that arrived too late for the incremental load."""
    silver = inputs.ranked_matches(spark, tables_dir)
    stored = land(incremental.marks(silver), f"{work_dir(spark, 'late_rows')}/marks")
    return incremental.late_rows(inputs.raw_participants(spark, tables_dir), silver, stored)


def reconcile_silver_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_silver(
        inputs.raw_participants(spark, tables_dir), inputs.ranked_matches(spark, tables_dir)
    )


def narrow_type_overflow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.narrow_type_overflow(inputs.ranked_matches(spark, tables_dir))


def changed_player_kpis(updated_silver: DataFrame, appended: DataFrame) -> DataFrame:
    """KPIs over the full updated history of only the players the load touched."""
    # Aggregating first sends a few rows per player through the join instead of whole histories.
    return metrics.player_kpis(updated_silver).join(appended.select("puuid").distinct(), "puuid", "left_semi")


def changed_player_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run an incremental load, then recompute KPIs of the players who gained rows."""
    out = work_dir(spark, "changed_player_kpis")
    target = working_table(tables_dir, "ranked_matches", out)
    result = refresh_silver(spark, inputs.raw_participants(spark, tables_dir), target, f"{out}/staging")
    return changed_player_kpis(read_table(spark, target, merge_schema=True), result.appended)


def repair_silver(spark: SparkSession, raw: DataFrame, silver_path: str | StoredTable, staging_path: str) -> None:
    """Replace the cleaned table by its repaired rows, in one step.

    The raw table is cleaned once and landed under ``staging_path``, a new
    folder, since both what is added and what gives way depend on it.
    """
    finish_loads(spark, silver_path)
    fresh = land(repair.fresh_silver(raw), f"{staging_path}/fresh")
    stored = read_or_empty(spark, silver_path, SILVER_SCHEMA, merge_schema=True)
    replace_table(spark, repair.repaired_silver(fresh, stored), silver_path)


def silver_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the cleaned table from the raw one, as a new version in a work folder."""
    out = work_dir(spark, "silver_repair")
    target = working_table(tables_dir, "ranked_matches", out)
    repair_silver(spark, inputs.raw_participants(spark, tables_dir), target, f"{out}/staging")
    return read_table(spark, target.rewritten())
