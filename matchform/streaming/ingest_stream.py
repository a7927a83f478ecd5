"""Streaming ingest: landed match responses in, tracked players' participant rows out, each match once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.config import RAW_COLUMNS, RAW_SCHEMA
from matchform.functions.json import is_ok_response
from matchform.operators import documents
from matchform.plans import inputs
from matchform.session import work_dir
from matchform.sources.paths import table_location
from matchform.streaming.files import batch_folder, read_batches, read_table_stream

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
_IDS_SCHEMA = T.StructType([T.StructField("match_id", T.StringType())])


def run_ingest_stream(
    spark: SparkSession,
    responses_path: str,
    accounts: DataFrame,
    out_root: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Unnest each match's first usable response to arrive, once, into ``out_root/rows``.

    Per micro-batch N, three folders named after N are written: rejected
    responses (``errors``), landed rows (``rows``) and the match ids unnested
    by the batch (``unnested``).  Matches unnested by earlier batches are
    skipped by an anti-join on the ``unnested`` folders of batches below N,
    so re-running batch N after a failure rewrites exactly the same folders.
    """
    tracked = accounts.select("puuid").where(F.col("puuid").isNotNull()).distinct()

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        ok = is_ok_response(F.col("status"), F.col("body"))
        batch.where(~ok).write.mode("overwrite").parquet(batch_folder(f"{out_root}/errors", batch_id))
        done = read_batches(spark, f"{out_root}/unnested", _IDS_SCHEMA, below=batch_id)
        fresh = documents.first_ok_responses(batch.where(ok)).join(done, "match_id", "left_anti")
        fresh = fresh.persist()
        rows = documents.unnest_participants(fresh).join(tracked, "puuid", "left_semi").select(*RAW_COLUMNS)
        rows.write.mode("overwrite").parquet(batch_folder(f"{out_root}/rows", batch_id))
        fresh.select("match_id").write.mode("overwrite").parquet(batch_folder(f"{out_root}/unnested", batch_id))
        fresh.unpersist()

    stream = read_table_stream(spark, responses_path, RESPONSE_SCHEMA, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(ingest_batch)
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """All participant rows the stream has appended so far."""
    return read_batches(spark, f"{out_root}/rows", RAW_SCHEMA).select(*RAW_COLUMNS)


def bronze_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed responses of a folder; return the participant rows appended."""
    out = work_dir(spark, "bronze_stream_ingest")
    run_ingest_stream(spark, table_location(tables_dir, "match_responses"), inputs.accounts(spark, tables_dir), out)
    return ingested_rows(spark, out)
