"""Names, column lists and defaults shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Queue ids of ranked games (420 solo/duo, 440 flex); other queues are dropped.
RANKED_QUEUES = (420, 440)

# Lane values that mark a participant row as junk.  Compared exactly; a real
# null lane is kept.
JUNK_LANES = ("NONE", "nan", "null", "NA", "")

# Wall clock used for the local match start.
LOCAL_TIME_ZONE = "America/Argentina/Buenos_Aires"

# Number of newest matches left out of the baseline of the trend deltas.
RECENT_MATCHES = 5

# Routing region of the account lookup endpoint.
ACCOUNT_REGION = "americas"

# Default API host of the match service.
DEFAULT_API_HOST = "api.riotgames.com"

PLAYER_KEY = "puuid"
MATCH_TIME = "gameCreation"

ITEM_COLUMNS = [f"item{i}" for i in range(7)]

# Columns of the raw participant table, in stored order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("puuid", T.StringType()),
        T.StructField("matchId", T.StringType()),
        T.StructField("gameCreation", T.LongType()),
        T.StructField("queueId", T.LongType()),
        T.StructField("participantId", T.LongType()),
        T.StructField("teamId", T.LongType()),
        T.StructField("championName", T.StringType()),
        T.StructField("lane", T.StringType()),
        T.StructField("teamPosition", T.StringType()),
        T.StructField("win", T.BooleanType()),
        T.StructField("kills", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("assists", T.LongType()),
        T.StructField("totalDamageDealtToChampions", T.LongType()),
        T.StructField("goldEarned", T.LongType()),
        T.StructField("visionScore", T.LongType()),
        T.StructField("totalMinionsKilled", T.LongType()),
    ]
    + [T.StructField(c, T.LongType()) for c in ITEM_COLUMNS]
    + [
        T.StructField("summonerLevel", T.LongType()),
        T.StructField("challenges", T.StringType()),
        T.StructField("perks", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Columns of the cleaned ranked-match table, in stored order.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("puuid", T.StringType()),
        T.StructField("fecha_local", T.TimestampNTZType()),
        T.StructField("championName", T.StringType()),
        T.StructField("lane", T.StringType()),
        T.StructField("kda", T.FloatType()),
        T.StructField("win", T.BooleanType()),
        T.StructField("kills", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("totalDamageDealtToChampions", T.IntegerType()),
        T.StructField("goldEarned", T.IntegerType()),
        T.StructField("visionScore", T.IntegerType()),
        T.StructField("totalMinionsKilled", T.IntegerType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in ITEM_COLUMNS]
    + [T.StructField("gameCreation", T.LongType())]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Silver columns that break ties after gameCreation when ordering a player's
# matches: every column except the player key and the match time, in order.
SILVER_TIEBREAK_COLUMNS = [c for c in SILVER_COLUMNS if c not in (PLAYER_KEY, MATCH_TIME)]

# Counters and the narrow integer type the original cleaned schema gave them.
NARROW_TYPES = {
    "kills": "tinyint",
    "deaths": "tinyint",
    "assists": "tinyint",
    "totalDamageDealtToChampions": "int",
    "goldEarned": "int",
    "visionScore": "tinyint",
    "totalMinionsKilled": "smallint",
    **{c: "smallint" for c in ITEM_COLUMNS},
}

# Bit widths of the narrow integer types.
NARROW_BITS = {"tinyint": 8, "smallint": 16, "int": 32}

KPI_SCHEMA = T.StructType(
    [
        T.StructField("puuid", T.StringType()),
        T.StructField("games", T.LongType()),
        T.StructField("win_rate", T.DoubleType()),
        T.StructField("win_rate_delta", T.DoubleType()),
        T.StructField("kda", T.DoubleType()),
        T.StructField("kda_delta", T.DoubleType()),
        T.StructField("vision", T.DoubleType()),
        T.StructField("vision_delta", T.DoubleType()),
    ]
)
KPI_COLUMNS = [f.name for f in KPI_SCHEMA.fields]

# Table names of the landed inputs.
TABLES = (
    "match_participants",
    "ranked_matches",
    "match_responses",
    "match_id_lists",
    "accounts",
    "player_requests",
)
