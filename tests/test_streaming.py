"""Streams fed in several micro-batches, with a stop and restart in the middle."""

from __future__ import annotations

import glob
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from matchform.config import RAW_COLUMNS, SILVER_COLUMNS
from matchform.operators import cleaning, documents, metrics
from matchform.plans import inputs
from matchform.streaming.ingest_stream import ingested_rows, run_ingest_stream
from matchform.streaming.kpi_stream import published_kpis, run_kpi_stream
from matchform.streaming.silver_stream import run_silver_stream
from tests.helpers import assert_same_rows


@pytest.fixture()
def folder(scratch):
    return os.path.join(scratch, "streams", uuid.uuid4().hex)


def split_files(df, folder, parts=4):
    """Write ``df`` as ``parts`` files and return their paths in a fixed order."""
    df.repartition(parts).write.parquet(f"{folder}/all")
    return sorted(glob.glob(f"{folder}/all/part-*.parquet"))


def feed(files, into):
    os.makedirs(into, exist_ok=True)
    for path in files:
        shutil.copy(path, into)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_kpi_stream_equals_batch_after_restart(spark, tables, folder):
    raw = inputs.raw_participants(spark, tables)
    files = split_files(raw, folder)
    source, out = f"{folder}/source", f"{folder}/out"
    feed(files[:2], source)
    run_kpi_stream(spark, source, out, max_files_per_trigger=1)
    feed(files[2:], source)
    run_kpi_stream(spark, source, out, max_files_per_trigger=1)
    assert_same_rows(published_kpis(spark, out).toPandas(), metrics.player_kpis(cleaning.silver_transform(raw)).toPandas())


def test_kpi_stream_keeps_two_versions(spark, tables, folder):
    raw = inputs.raw_participants(spark, tables).limit(400)
    feed(split_files(raw, folder, parts=5), f"{folder}/source")
    run_kpi_stream(spark, f"{folder}/source", f"{folder}/out", max_files_per_trigger=1)
    for table in ("totals", "newest", "kpis"):
        assert len(glob.glob(f"{folder}/out/{table}/batch_id=*")) == 2
    assert published_kpis(spark, f"{folder}/out").count() > 0


def test_silver_stream_inserts_each_new_key_once(spark, tables, folder):
    raw = inputs.raw_participants(spark, tables)
    target = f"{folder}/silver"
    inputs.ranked_matches(spark, tables).write.parquet(target)
    files = split_files(raw, folder, parts=3)
    source = f"{folder}/source"
    feed(files[:1], source)
    run_silver_stream(spark, source, target, f"{folder}/cp", max_files_per_trigger=1)
    feed(files[1:], source)
    run_silver_stream(spark, source, target, f"{folder}/cp", max_files_per_trigger=1)
    result = spark.read.parquet(target).select(*SILVER_COLUMNS)
    stored = inputs.ranked_matches(spark, tables)
    assert result.exceptAll(stored).count() == result.count() - stored.count()
    added = result.exceptAll(stored)
    cleaned = cleaning.silver_transform(raw)
    new_keys = cleaned.join(
        stored.select("puuid", "gameCreation").distinct(), ["puuid", "gameCreation"], "left_anti"
    ).select(*SILVER_COLUMNS)
    assert added.select("puuid", "gameCreation").distinct().count() == new_keys.select("puuid", "gameCreation").distinct().count()
    assert added.exceptAll(new_keys).isEmpty()
    single = new_keys.groupBy("puuid", "gameCreation").count().where("count = 1").drop("count")
    assert added.join(single, ["puuid", "gameCreation"], "left_semi").groupBy("puuid", "gameCreation").count().where(
        "count > 1"
    ).isEmpty()


def test_ingest_stream_unnests_each_match_once(spark, tables, folder):
    responses = inputs.responses(spark, tables)
    accounts = inputs.accounts(spark, tables)
    files = split_files(responses, folder, parts=3)
    source, out = f"{folder}/source", f"{folder}/out"
    feed(files[:1], source)
    run_ingest_stream(spark, source, accounts, out, max_files_per_trigger=1)
    feed(files[1:], source)
    run_ingest_stream(spark, source, accounts, out, max_files_per_trigger=1)
    got = ingested_rows(spark, out)
    want = documents.tracked_participants(documents.first_ok_responses(responses), accounts)
    cols = [c for c in RAW_COLUMNS if c not in ("ingested_at", "challenges", "perks")]
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).isEmpty()
    per_match = got.groupBy("matchId").agg(F.count_distinct("ingested_at").alias("n"))
    assert per_match.where("n > 1").isEmpty()
    assert len(glob.glob(f"{out}/errors/batch_id=*")) >= 1
