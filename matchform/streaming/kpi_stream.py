"""Streaming KPIs: raw rows in, every player's KPIs republished after each micro-batch.

State is two small per-player tables, versioned by batch id: running totals
(games, wins and counter sums) and the player's newest five cleaned rows.
Version N is computed from version N-1 and the batch's new rows only, so the
work per batch grows with the batch and the number of players, never with the
history.  Cleaned rows seen before are removed by Spark's streaming
de-duplication, whose state is kept in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.config import KPI_SCHEMA, PLAYER_KEY, RAW_SCHEMA, RECENT_MATCHES, SILVER_COLUMNS, SILVER_SCHEMA
from matchform.operators.cleaning import filter_ranked_rows, silver_columns
from matchform.operators.metrics import counters, kpis_from_counters
from matchform.operators.ordering import top_recent
from matchform.session import work_dir
from matchform.sources.paths import delete_folder, table_location
from matchform.streaming.files import batch_folder, batch_ids, read_table_stream

_TOTALS_SCHEMA = T.StructType(
    [T.StructField(PLAYER_KEY, T.StringType())]
    + [T.StructField(f"t_{n}", T.LongType()) for n in ("games", "wins", "kills", "deaths", "assists", "vision")]
)


def _latest_below(spark: SparkSession, root: str, batch_id: int) -> int | None:
    ids = [i for i in batch_ids(spark, root) if i < batch_id]
    return ids[-1] if ids else None


def _read_version(spark: SparkSession, root: str, version: int | None, schema: T.StructType) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(root, version))


def run_kpi_stream(
    spark: SparkSession, raw_path: str, out_root: str, max_files_per_trigger: int | None = None, recent: int = RECENT_MATCHES
) -> None:
    """Consume every raw file available now, publishing ``out_root/kpis/batch_id=N`` after each batch.

    Of the versions that a run writes, the last two stay: the newest, and the
    one from which a batch that stopped half-way is computed again.
    """
    written: list[int] = []

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        # Both tables below are computed from the batch, which is cleaned and de-duplicated once.
        batch = batch.persist()
        previous = _latest_below(spark, f"{out_root}/totals", batch_id)
        old_totals = _read_version(spark, f"{out_root}/totals", previous, _TOTALS_SCHEMA)
        old_top = _read_version(spark, f"{out_root}/newest", previous, SILVER_SCHEMA)
        batch_totals = batch.groupBy(PLAYER_KEY).agg(*counters("t_"))
        totals = old_totals.unionByName(batch_totals).groupBy(PLAYER_KEY).agg(
            *[F.sum(f"t_{n}").alias(f"t_{n}") for n in ("games", "wins", "kills", "deaths", "assists", "vision")]
        )
        newest = top_recent(old_top.unionByName(batch.select(*SILVER_COLUMNS)), recent).select(*SILVER_COLUMNS)
        totals.write.mode("overwrite").parquet(batch_folder(f"{out_root}/totals", batch_id))
        newest.write.mode("overwrite").parquet(batch_folder(f"{out_root}/newest", batch_id))
        saved_totals = spark.read.parquet(batch_folder(f"{out_root}/totals", batch_id))
        saved_newest = spark.read.parquet(batch_folder(f"{out_root}/newest", batch_id))
        kpis = kpis_from_counters(saved_totals, saved_newest.groupBy(PLAYER_KEY).agg(*counters("r_")))
        kpis.write.mode("overwrite").parquet(batch_folder(f"{out_root}/kpis", batch_id))
        batch.unpersist()
        written.append(batch_id)
        while len(written) > 2:
            old = written.pop(0)
            for table in ("totals", "newest", "kpis"):
                delete_folder(spark, batch_folder(f"{out_root}/{table}", old))

    raw = read_table_stream(spark, raw_path, RAW_SCHEMA, max_files_per_trigger)
    cleaned = filter_ranked_rows(raw).select(*silver_columns(raw)).dropDuplicates(SILVER_COLUMNS)
    query = (
        cleaned.writeStream.foreachBatch(fold_batch)
        .outputMode("append")
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def published_kpis(spark: SparkSession, out_root: str) -> DataFrame:
    """The KPI table published by the latest completed batch."""
    ids = batch_ids(spark, f"{out_root}/kpis")
    if not ids:
        return spark.createDataFrame([], KPI_SCHEMA)
    return spark.read.parquet(batch_folder(f"{out_root}/kpis", ids[-1]))


def player_kpis_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw table of a folder through the KPI stream; return the final published KPIs."""
    out = work_dir(spark, "player_kpis_stream")
    run_kpi_stream(spark, table_location(tables_dir, "match_participants"), out)
    return published_kpis(spark, out)
