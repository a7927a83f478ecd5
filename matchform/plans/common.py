"""Helpers shared by jobs that write."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchform.sources.paths import table_location
from matchform.sources.tables import StoredTable


def working_table(tables_dir: str, name: str, out_root: str) -> StoredTable:
    """Table ``name`` of a read-only folder, with this run's writes going to ``out_root``.

    Nothing is copied: reads see the stored files and the run's own, appends
    add files under ``out_root`` only.
    """
    return StoredTable(f"{out_root}/{name}", base=(table_location(tables_dir, name),))


def land(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` once and return it read back.

    Landing cuts the lineage: later steps (and retried tasks) read stored
    files instead of re-running the plan, and a result that is both counted
    and appended is computed exactly once.
    """
    df.write.format(fmt).mode("error").save(path)
    return df.sparkSession.read.format(fmt).load(path)
