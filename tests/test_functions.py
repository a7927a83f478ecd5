"""Column functions against plain Python: local wall clock, half-even rounding, KDA, text formatting."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.config import LOCAL_TIME_ZONE
from matchform.functions.numeric import match_kda, pooled_kda, round_half_even, wrap_integer, zero_guard
from matchform.functions.text import two_decimals
from matchform.functions.time import epoch_ms_to_local_wall_time, epoch_ms_to_utc_wall_time


def _ms(*parts) -> int:
    return int(dt.datetime(*parts, tzinfo=dt.timezone.utc).timestamp() * 1000)


# Instants inside and outside the zone's 2008-2009 daylight saving period, at
# both of its clock changes, plus a millisecond fraction and the epoch.
INSTANTS = [
    _ms(2008, 1, 15, 12),
    _ms(2010, 1, 15, 12),
    _ms(2008, 10, 19, 2, 59, 59),
    _ms(2008, 10, 19, 3, 0, 0),
    _ms(2009, 3, 15, 1, 59, 59),
    _ms(2009, 3, 15, 2, 0, 0),
    _ms(2024, 6, 1, 23, 30) + 123,
    0,
]


def test_local_wall_time_follows_the_zone_history(spark):
    df = spark.createDataFrame([(ms,) for ms in INSTANTS], "ms long")
    got = df.select("ms", epoch_ms_to_local_wall_time(F.col("ms")).alias("local")).collect()
    zone = ZoneInfo(LOCAL_TIME_ZONE)
    for row in got:
        instant = dt.datetime.fromtimestamp(row.ms / 1000, tz=dt.timezone.utc)
        assert row.local == instant.astimezone(zone).replace(tzinfo=None), row.ms


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_wall_times_do_not_depend_on_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(ms,) for ms in INSTANTS], "ms long")
        got = df.select(
            "ms", epoch_ms_to_utc_wall_time(F.col("ms")).alias("utc"), epoch_ms_to_local_wall_time(F.col("ms")).alias("local")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    local = ZoneInfo(LOCAL_TIME_ZONE)
    for row in got:
        instant = dt.datetime.fromtimestamp(row.ms / 1000, tz=dt.timezone.utc)
        assert row.utc == instant.replace(tzinfo=None)
        assert row.local == instant.astimezone(local).replace(tzinfo=None)


# Kills, deaths, assists: exact halves (0.125, 0.375, 2.5 / 8), zero deaths, nulls.
KDA_ROWS = [(1, 8, 0), (3, 8, 0), (20, 8, 0), (1, 0, 1), (0, 0, 0), (2, 3, 0), (7, 3, 3), (None, 1, 1), (5, None, 0)]


def test_match_kda_rounds_half_to_even_like_numpy(spark):
    df = spark.createDataFrame(KDA_ROWS, "k int, d int, a int")
    got = df.select(match_kda(F.col("k"), F.col("d"), F.col("a")).alias("kda")).collect()
    for (k, d, a), row in zip(KDA_ROWS, got):
        if k is None or d is None or a is None:
            assert row.kda is None
            continue
        expected = np.float32(np.rint((k + a) / (d if d != 0 else 1) * 100) / 100)
        assert np.float32(row.kda) == expected, (k, d, a)


def test_round_half_even_and_zero_guard(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.675,), (-0.125,), (0.0,), (None,)], "x double")
    got = df.select(
        round_half_even(F.col("x"), 2).alias("r"), zero_guard(F.col("x")).alias("g")
    ).collect()
    for (x,), row in zip(df.collect(), got):
        if x is None:
            assert row.r is None and row.g is None
            continue
        assert row.r == float(np.rint(x * 100) / 100)
        assert row.g == (1 if x == 0 else x)


def test_pooled_kda_reads_zero_deaths_as_one(spark):
    df = spark.createDataFrame([(10, 0, 5), (10, 4, 6)], "k long, d long, a long")
    got = [r.v for r in df.select(pooled_kda(F.col("k"), F.col("d"), F.col("a")).alias("v")).collect()]
    assert got == [15.0, 4.0]


def test_two_decimals_matches_python_formatting(spark):
    values = [0.125, 0.375, -0.001, -0.005, 1234567.891, 99.995, 0.0, 12.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(two_decimals(F.col("x")).alias("t")).collect()]
    assert got == [f"{v:.2f}" for v in values]


def test_wrap_integer_wraps_like_a_c_cast(spark):
    values = [127, 128, 130, -129, 255, 256, None]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    got = [r.w for r in df.select(wrap_integer(F.col("x"), "tinyint").alias("w")).collect()]
    assert got == [None if v is None else int(np.array(v).astype(np.int8)) for v in values]
