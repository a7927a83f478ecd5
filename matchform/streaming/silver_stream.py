"""Streaming incremental load: raw rows in, insert-only merge into the cleaned table per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.config import RAW_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from matchform.operators.cleaning import silver_transform
from matchform.operators.merge import KEY_PREDICATE, merge_insert_only
from matchform.plans.common import working_table
from matchform.session import work_dir
from matchform.sources.paths import table_location
from matchform.sources.tables import StoredTable
from matchform.streaming.files import read_table_stream


def run_silver_stream(
    spark: SparkSession,
    raw_path: str,
    silver_path: str | StoredTable,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every raw file available now; each batch is cleaned and insert-only merged.

    A row is inserted only when the cleaned table has no row with the same
    (puuid, gameCreation), so late rows below a player's mark are accepted
    and a batch re-run after a failure inserts nothing twice.  Progress is
    kept in ``checkpoint_path``; a restart resumes with the next files.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = silver_transform(batch)
        merge_insert_only(spark, cleaned, silver_path, KEY_PREDICATE)

    stream = read_table_stream(spark, raw_path, RAW_SCHEMA, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def silver_refresh_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw table into the cleaned table (inserts go to a work folder); return the table after."""
    out = work_dir(spark, "silver_refresh_stream")
    target = working_table(tables_dir, "ranked_matches", out)
    run_silver_stream(spark, table_location(tables_dir, "match_participants"), target, f"{out}/checkpoint")
    return spark.read.schema(SILVER_SCHEMA).parquet(*target.folders(spark)).select(*SILVER_COLUMNS)
