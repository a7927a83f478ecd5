"""Merges, save modes, schema drift and atomic replacement on small made-up tables."""

from __future__ import annotations

import os
import uuid

import pytest
from matchform.sinks.writes import TableExists, append_merging_schema, replace_table, write_table
from matchform.sources.tables import StoredTable, read_table

PRED = "source.id = target.id"


@pytest.fixture()
def folder(scratch):
    path = os.path.join(scratch, "storage", uuid.uuid4().hex)
    os.makedirs(path)
    return path


def table(spark, rows):
    return spark.createDataFrame(rows, "id int, v string")


def read(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_save_modes(spark, folder):
    batch = table(spark, [(9, "b")])
    outcomes = {}
    for mode in ("overwrite", "append", "error", "ignore"):
        path = f"{folder}/{mode}"
        table(spark, [(1, "x"), (2, "y")]).write.parquet(path)
        try:
            write_table(batch, path, mode)
            raised = False
        except Exception:
            raised = True
        outcomes[mode] = (raised, spark.read.parquet(path).count())
    assert outcomes == {"overwrite": (False, 1), "append": (False, 3), "error": (True, 2), "ignore": (False, 2)}


def test_schema_drift(spark, folder):
    path = f"{folder}/t"
    append_merging_schema(spark, spark.createDataFrame([(1,)], "a long"), path)
    append_merging_schema(spark, spark.createDataFrame([(2, "n")], "a int, b string"), path)
    back = spark.read.option("mergeSchema", "true").parquet(path)
    assert dict(back.dtypes) == {"a": "bigint", "b": "string"}
    assert sorted(tuple(r) for r in back.select("a", "b").collect()) == [(1, None), (2, "n")]


def test_replace_reads_its_own_table(spark, folder):
    path = f"{folder}/t"
    table(spark, [(1, "x"), (1, "x"), (2, "y")]).write.parquet(path)
    replace_table(spark, spark.read.parquet(path).distinct(), path)
    assert read(spark, path) == [(1, "x"), (2, "y")]


def test_save_modes_over_a_base(spark, folder):
    base = f"{folder}/base"
    table(spark, [(1, "x"), (2, "y")]).write.parquet(base)
    batch = table(spark, [(9, "b")])
    outcomes = {}
    for mode in ("overwrite", "append", "error", "ignore"):
        working = StoredTable(f"{folder}/{mode}", base=(base,))
        try:
            working = write_table(batch, working, mode)
            raised = False
        except TableExists:
            raised = True
        outcomes[mode] = (raised, read_table(spark, working).count())
    assert outcomes == {"overwrite": (False, 1), "append": (False, 3), "error": (True, 2), "ignore": (False, 2)}
    assert read(spark, base) == [(1, "x"), (2, "y")]


def _listing(root):
    out = []
    for folder, _, files in os.walk(root):
        for name in files:
            path = os.path.join(folder, name)
            stat = os.stat(path)
            out.append((os.path.relpath(path, root), stat.st_size, stat.st_mtime_ns))
    return sorted(out)
