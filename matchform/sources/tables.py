"""Reading stored tables."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchform.sources.paths import (
    data_files,
    folder_names,
    holds_data,
    matching_paths,
    move_file,
    path_exists,
    read_text,
    rename,
    table_location,
)


@dataclass(frozen=True)
class StoredTable:
    """A table whose rows are the files of ``path`` plus those of read-only ``base`` folders.

    In production a table is one folder: ``StoredTable(path)``, or simply the
    path.  A run that must leave its input untouched (a backfill against a
    published snapshot, a rehearsal of a load) names the input as ``base``
    and a folder of its own as ``path``: reads see both, appends and inserts
    add files to ``path`` only, so the input is never copied.  A full rewrite
    (upsert, overwrite, de-duplication) writes the new version to ``path``;
    from then on the table is ``StoredTable(path)``.
    """

    path: str
    base: tuple[str, ...] = ()

    def folders(self, spark: SparkSession) -> list[str]:
        """The folders (or files) holding the table's rows; a folder without data files has none."""
        finish_replacement(spark, self.path)
        finish_file_swaps(spark, self.path)
        return [p for p in (*self.base, self.path) if holds_data(spark, p)]

    def exists(self, spark: SparkSession) -> bool:
        return bool(self.folders(spark))

    def rewritten(self) -> StoredTable:
        """The table after a full rewrite into its own folder."""
        return StoredTable(self.path)


def finish_replacement(spark: SparkSession, path: str) -> bool:
    """Put a table's new version in place if its replacement stopped between the two renames.

    Then the old version has been renamed aside and the complete new one not
    yet into place, and the table would seem to be missing.
    """
    path = path.rstrip("/")
    if path_exists(spark, path):
        return False
    for previous in matching_paths(spark, f"{path}.__previous-*"):
        staging = f"{path}.__staging-{previous.rpartition('-')[2]}"
        if path_exists(spark, staging):
            rename(spark, staging, path)
            return True
    return False


def finish_file_swaps(spark: SparkSession, path: str) -> None:
    """Complete exchanges of single data files that were decided on but stopped half-way.

    A note beside the table names the files that leave.  They are kept in a
    folder next to the note, and those in its folder of new files come in.
    """
    path = path.rstrip("/")
    for note in matching_paths(spark, f"{path}.__swaps/*.started"):
        folder = note.removesuffix(".started")
        for name in read_text(spark, note).splitlines():
            move_file(spark, f"{path}/{name}", f"{folder}.old/{name}")
        for name in list(data_files(spark, f"{folder}.new")):
            move_file(spark, f"{folder}.new/{name}", f"{path}/{name}")
        rename(spark, note, f"{folder}.done")


def partition_columns(spark: SparkSession, table: str | StoredTable) -> list[str]:
    """The columns by whose values the table's files are laid out in folders, outermost first."""
    folders = as_table(table).folders(spark)
    columns: list[str] = []
    at = folders[0] if folders else None
    while at:
        inner = next((name for name in folder_names(spark, at) if "=" in name), None)
        if inner:
            columns.append(inner.partition("=")[0])
        at = inner and f"{at}/{inner}"
    return columns


def as_table(table: str | StoredTable) -> StoredTable:
    """A path, or a table as it is."""
    return table if isinstance(table, StoredTable) else StoredTable(table)


def schema_folder(path: str) -> str:
    """Where a table keeps its schema; Spark's readers skip names with an underscore in front."""
    return f"{path.rstrip('/')}/_schema"


def stored_schema(spark: SparkSession, table: str | StoredTable) -> T.StructType | None:
    """The columns of all files of a table, as the last append noted them; None if there is no note."""
    table = as_table(table)
    notes = [] if table.base else matching_paths(spark, f"{schema_folder(table.path)}/*.json")
    return T.StructType.fromJson(json.loads(read_text(spark, notes[-1]))) if notes else None


def read_table(
    spark: SparkSession, path: str | StoredTable, fmt: str = "parquet", merge_schema: bool = False
) -> DataFrame:
    """Read a stored table.  ``merge_schema`` unions the columns of all files.

    A table that notes its schema gives them without opening the files.
    """
    reader = spark.read.format(fmt)
    if merge_schema:
        schema = stored_schema(spark, path)
        reader = reader.schema(schema) if schema else reader.option("mergeSchema", "true")
    # A table without data files reads its own path, which fails as a missing or empty one.
    table = as_table(path)
    return reader.load(table.folders(spark) or [table.path])


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under folder ``root``."""
    return read_table(spark, table_location(root, name))


def read_or_empty(
    spark: SparkSession, path: str | StoredTable, schema: T.StructType, fmt: str = "parquet", merge_schema: bool = False
) -> DataFrame:
    """Read a table, or an empty one with ``schema`` when it has no data files yet.

    That is so before the first load and after a first load that stopped early.
    Read errors are raised, so a storage outage never looks like an empty table.
    """
    if as_table(path).exists(spark):
        return read_table(spark, path, fmt, merge_schema)
    return spark.createDataFrame([], schema)


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Union batches by column name; a column missing from a batch reads as null."""
    result = batches[0]
    for batch in batches[1:]:
        result = result.unionByName(batch, allowMissingColumns=True)
    return result
