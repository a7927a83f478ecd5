"""Small hand-made raw tables for the tests (all values are made up)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from matchform.config import RAW_COLUMNS, RAW_SCHEMA

BASE_MS = 1704067200000
HOUR_MS = 3600000

# puuid, n, championName, lane, queueId, win, kills, deaths, assists, visionScore
GOLDEN = [
    ("A", 1, "Ahri", "MIDDLE", 420, True, 10, 2, 5, 20),
    ("A", 1, "Ahri", "MIDDLE", 420, True, 10, 2, 5, 20),
    ("A", 2, "Ahri", "MIDDLE", 420, False, 1, 8, 0, 15),
    ("A", 3, "Lux", "BOTTOM", 440, True, 4, 0, 12, 130),
    ("A", 4, "Garen", "TOP", 420, False, 2, 3, 0, 10),
    ("A", 5, "Ahri", None, 420, True, 7, 4, 6, 25),
    ("A", 6, "Garen", "TOP", 440, True, 5, 5, 5, 12),
    ("A", 7, "Zed", "MIDDLE", 420, False, 0, 0, 0, 5),
    ("A", 8, "Ahri", "NONE", 420, True, 9, 1, 9, 30),
    ("A", 9, "Ahri", "MIDDLE", 450, True, 20, 10, 30, 0),
    ("B", 1, "Lux", "BOTTOM", 420, True, 3, 0, 4, 40),
    ("B", 2, "Lux", "BOTTOM", 420, False, 1, 0, 2, 50),
]


def raw_row(puuid, n, champion, lane, queue, win, kills, deaths, assists, vision, **extra) -> dict:
    row = {c: None for c in RAW_COLUMNS}
    row.update(
        puuid=puuid,
        matchId=f"M{puuid}{n}",
        gameCreation=BASE_MS + n * HOUR_MS,
        queueId=queue,
        participantId=1,
        teamId=100,
        championName=champion,
        lane=lane,
        teamPosition=lane,
        win=win,
        kills=kills,
        deaths=deaths,
        assists=assists,
        totalDamageDealtToChampions=0,
        goldEarned=0,
        visionScore=vision,
        totalMinionsKilled=0,
        summonerLevel=0,
        ingested_at=datetime.datetime(2024, 2, 1, 0, 0, n),
    )
    for i in range(7):
        row[f"item{i}"] = 0
    row.update(extra)
    return row


def golden_raw(spark: SparkSession, keep=lambda row: True) -> DataFrame:
    rows = [raw_row(*r) for r in GOLDEN if keep(r)]
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)
