"""Writing tables.

Parquet has no transaction log, so a table is replaced by writing a complete
sibling folder and renaming it into place; readers never see a half-written
table.  Appends add files, so they assume a single writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.functions.time import month_text
from matchform.sources.paths import matching_paths, path_exists, rename, write_text
from matchform.sources.tables import (
    StoredTable,
    as_table,
    finish_file_swaps,
    partition_columns,
    read_table,
    schema_folder,
    stored_schema,
)

# Partition columns that follow from another column of a row: name -> (that column, expression).
DERIVED_PARTITIONS = {"month": ("fecha_local", month_text)}

SAVE_MODES = ("overwrite", "append", "error", "ignore")


class TableExists(RuntimeError):
    """Save mode ``error`` met a table that already holds rows."""


def write_table(
    df: DataFrame,
    path: str | StoredTable,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> StoredTable:
    """Write ``df`` under one of the save modes, optionally partitioned by columns.

    Returns the table as it stands after the write.  For a table with base
    folders, ``error`` and ``ignore`` look at every folder (raising
    :class:`TableExists` for ``error``), ``append`` adds files to the own
    folder and ``overwrite`` replaces the table by the own folder alone.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    table = as_table(path)
    if table.base and table.exists(df.sparkSession):
        if mode == "error":
            raise TableExists(f"table at {table.path} already exists")
        if mode == "ignore":
            return table
    if mode == "append" and not partition_by and table.exists(df.sparkSession):
        append_rows(df.sparkSession, df, table, fmt)
        return table
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(table.path)
    return table.rewritten() if mode == "overwrite" else table


def conform_to(df: DataFrame, target_schema) -> DataFrame:
    """Cast the batch's columns that the target already has to the target's types.

    Columns missing from the batch are left out (they read back as null);
    extra batch columns keep their own type and join the table's schema.
    """
    target_types = {f.name: f.dataType for f in target_schema.fields}
    return df.select(
        *[
            F.col(c).cast(target_types[c]).alias(c) if c in target_types else F.col(c)
            for c in df.columns
        ]
    )


def laid_out(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the partition columns of a table, derived from the rows where there is a rule."""
    for name in columns:
        source, derive = DERIVED_PARTITIONS.get(name, (None, None))
        if source in df.columns:
            df = df.withColumn(name, derive(F.col(source)))
        elif name not in df.columns:
            raise ValueError(f"the table is partitioned by {name!r}, which the rows to write lack")
    return df


def note_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Note the columns of a table beside its files, as a new version if they changed."""
    if stored_schema(spark, path) != schema:
        folder = schema_folder(path)
        number = len(matching_paths(spark, f"{folder}/*.json"))
        write_text(spark, f"{folder}/{number:08}.part", schema.json())
        rename(spark, f"{folder}/{number:08}.part", f"{folder}/{number:08}.json")


def _with_new_columns(schema: T.StructType, batch: T.StructType) -> T.StructType:
    known = set(schema.names)
    return T.StructType([*schema.fields, *(T.StructField(f.name, f.dataType) for f in batch.fields if f.name not in known)])


def append_rows(spark: SparkSession, df: DataFrame, table: StoredTable, fmt: str = "parquet") -> None:
    """Add files to the table's own folder in the table's partition layout, without which they could not be read."""
    columns = partition_columns(spark, table)
    noted = stored_schema(spark, table)
    if noted:
        # Noted first: a column without values does no harm, values without a column would be lost to readers.
        note_schema(spark, table.path, _with_new_columns(noted, df.schema))
    writer = laid_out(df, columns).write.format(fmt).mode("append")
    (writer.partitionBy(*columns) if columns else writer).save(table.path)


def append_merging_schema(spark: SparkSession, df: DataFrame, path: str | StoredTable, fmt: str = "parquet") -> None:
    """Append a batch; new columns join the table and older rows read them as null.

    The batch is cast to the table's existing column types first, because a
    merged read fails on conflicting types (e.g. bigint against int).  The first
    append reads the types from all files and notes them, later ones open none.
    Files that something else adds to the table must keep to the noted columns.
    """
    table = as_table(path)
    if table.exists(spark):
        existing = read_table(spark, table, fmt, merge_schema=True).schema
        df = conform_to(df, existing)
        if not table.base:
            note_schema(spark, table.path, existing)
    append_rows(spark, df, table, fmt)


def replace_table(spark: SparkSession, df: DataFrame, path: str | StoredTable, fmt: str = "parquet") -> str | None:
    """Replace the table at ``path`` by ``df`` without ever exposing a partial table.

    ``df`` may read the table it replaces: it is written completely to a
    sibling folder first, then the old folder is renamed aside and the new one
    renamed into place.  The previous version is kept at the returned path so
    its owner can decide when to drop it.  The partition layout stays.  A table's base folders are never
    touched; after the replacement the table is its own folder alone.
    """
    columns = partition_columns(spark, path)
    path = as_table(path).path
    token = uuid.uuid4().hex
    staging = f"{path.rstrip('/')}.__staging-{token}"
    writer = laid_out(df, columns).write.format(fmt).mode("error")
    (writer.partitionBy(*columns) if columns else writer).save(staging)
    previous = None
    if path_exists(spark, path):
        previous = f"{path.rstrip('/')}.__previous-{token}"
        rename(spark, path, previous)
    rename(spark, staging, path)
    return previous


def replace_files(spark: SparkSession, df: DataFrame, path: str, old_files: list[str], fmt: str = "parquet") -> str:
    """Put the rows of ``df`` in the place of some of a table's data files; all others stay as they are.

    ``old_files`` are relative to ``path``.  The new files are written
    completely beside the table, then a note settles the exchange.  If it stops
    half-way, the next reader or writer of the table completes it.  Returns the
    folder that keeps the old files.
    """
    path = path.rstrip("/")
    columns = partition_columns(spark, path)
    swap = f"{path}.__swaps/{uuid.uuid4().hex}"
    writer = laid_out(df, columns).write.format(fmt).mode("error")
    (writer.partitionBy(*columns) if columns else writer).save(f"{swap}.new")
    write_text(spark, f"{swap}.note", "\n".join(old_files))
    rename(spark, f"{swap}.note", f"{swap}.started")
    finish_file_swaps(spark, path)
    return f"{swap}.old"
