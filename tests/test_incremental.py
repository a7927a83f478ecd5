"""Incremental load scenarios on the golden rows."""

from __future__ import annotations

import os
import uuid

import pytest

from matchform.operators import incremental
from matchform.plans.silver import refresh_silver
from tests.fixtures import golden_raw


@pytest.fixture()
def folder(scratch):
    return os.path.join(scratch, "incremental", uuid.uuid4().hex)


def test_first_load_then_rerun(spark, folder):
    raw = golden_raw(spark)
    first = refresh_silver(spark, raw, f"{folder}/silver", f"{folder}/s1")
    assert first.appended.count() == 9 and first.wrote
    second = refresh_silver(spark, raw, f"{folder}/silver", f"{folder}/s2")
    assert second.appended.count() == 0 and not second.wrote
    assert spark.read.parquet(f"{folder}/silver").count() == 9


def test_two_loads(spark, folder):
    early = golden_raw(spark, keep=lambda r: r[1] <= 4)
    assert refresh_silver(spark, early, f"{folder}/silver", f"{folder}/s1").appended.count() == 6
    result = refresh_silver(spark, golden_raw(spark), f"{folder}/silver", f"{folder}/s2")
    assert result.appended.count() == 3
    audit = {r.puuid: (r.rows_before, r.rows_added, r.rows_after) for r in result.audit.collect()}
    assert audit == {"A": (4, 3, 7), "B": (2, 0, 2)}


def test_late_row_is_skipped_and_reported(spark, folder):
    without = golden_raw(spark, keep=lambda r: not (r[0] == "A" and r[1] == 4))
    refresh_silver(spark, without, f"{folder}/silver", f"{folder}/s1")
    result = refresh_silver(spark, golden_raw(spark), f"{folder}/silver", f"{folder}/s2")
    assert result.appended.count() == 0
    silver = spark.read.parquet(f"{folder}/silver")
    late = incremental.late_rows(golden_raw(spark), silver).collect()
    assert [(r.puuid, r.championName) for r in late] == [("A", "Garen")]


def test_new_player_older_rows_load(spark, folder):
    refresh_silver(spark, golden_raw(spark, keep=lambda r: r[0] == "A"), f"{folder}/silver", f"{folder}/s1")
    result = refresh_silver(spark, golden_raw(spark), f"{folder}/silver", f"{folder}/s2")
    assert sorted(r.puuid for r in result.appended.collect()) == ["B", "B"]


def test_pending_status(spark, folder):
    refresh_silver(spark, golden_raw(spark, keep=lambda r: r[1] <= 4), f"{folder}/silver", f"{folder}/s1")
    silver = spark.read.parquet(f"{folder}/silver")
    status = {r.puuid: (r.stored_rows, r.pending_rows, r.has_pending)
              for r in incremental.pending_status(golden_raw(spark), silver).collect()}
    assert status == {"A": (4, 5, True), "B": (2, 0, False)}
