"""The whole refresh: ingest, incremental load, then reports, each stage also runnable alone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import champions, metrics
from matchform.plans import inputs
from matchform.plans.common import land, working_table
from matchform.plans.ingest import ingest_landed_responses
from matchform.plans.silver import refresh_silver
from matchform.session import work_dir
from matchform.sources.tables import StoredTable, read_table


@dataclass
class TablePaths:
    """Where the layers of one deployment live."""

    raw: str | StoredTable
    silver: str | StoredTable
    out_root: str


def run_gold(spark: SparkSession, silver_path: str | StoredTable, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Recompute every player's KPIs and champion pool from the cleaned table."""
    silver = read_table(spark, silver_path, merge_schema=True)
    pool = land(champions.champion_pool(silver), f"{out_root}/champion_pool")
    kpis = land(metrics.player_kpis(silver), f"{out_root}/player_kpis")
    return kpis, pool


def run_refresh(spark: SparkSession, tables_dir: str, paths: TablePaths) -> DataFrame:
    """Ingest landed responses into the raw table, load new ranked rows, recompute KPIs."""
    ingest_landed_responses(
        spark,
        inputs.player_requests(spark, tables_dir),
        inputs.accounts(spark, tables_dir),
        inputs.id_lists(spark, tables_dir),
        inputs.responses(spark, tables_dir),
        paths.raw,
        f"{paths.out_root}/ingest",
    )
    raw = read_table(spark, paths.raw, merge_schema=True)
    refresh_silver(spark, raw, paths.silver, f"{paths.out_root}/silver_staging")
    kpis, _ = run_gold(spark, paths.silver, f"{paths.out_root}/gold")
    return kpis


def end_to_end_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole refresh; appends to the raw and cleaned tables go to a work folder."""
    out = work_dir(spark, "end_to_end_refresh")
    paths = TablePaths(
        working_table(tables_dir, "match_participants", out), working_table(tables_dir, "ranked_matches", out), out
    )
    return run_refresh(spark, tables_dir, paths)
