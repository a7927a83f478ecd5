"""Streaming reads of stored Parquet tables and versioned batch folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchform.sources.paths import _fs_and_path, matching_paths


def read_table_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of a table.  A single-file table is streamed through its folder and a name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batch folders present under ``root`` (folders written completely carry _SUCCESS)."""
    complete = matching_paths(spark, f"{root}/batch_id=*/_SUCCESS")
    return sorted(int(path.split("/")[-2].split("=", 1)[1]) for path in complete)


def read_batches(spark: SparkSession, root: str, schema: T.StructType, below: int | None = None) -> DataFrame:
    """Union of the complete batch folders under ``root`` (only ids below ``below`` when given)."""
    ids = [i for i in batch_ids(spark, root) if below is None or i < below]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_folder(root, i) for i in ids])
