"""Cleaning raw participant rows into ranked matches (bronze to silver)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.config import (
    ITEM_COLUMNS,
    JUNK_LANES,
    LOCAL_TIME_ZONE,
    NARROW_TYPES,
    RANKED_QUEUES,
    SILVER_COLUMNS,
)
from matchform.functions.numeric import match_kda, wrap_integer
from matchform.functions.time import epoch_ms_to_local_wall_time
from matchform.operators.expand import repeat_rows

COUNTER_COLUMNS = [
    "kills",
    "deaths",
    "assists",
    "totalDamageDealtToChampions",
    "goldEarned",
    "visionScore",
    "totalMinionsKilled",
    *ITEM_COLUMNS,
]


def is_ranked(queue_id: Column, queues=RANKED_QUEUES) -> Column:
    """True for a ranked queue id; a null queue is not ranked."""
    return F.coalesce(queue_id.isin(*queues), F.lit(False))


def is_junk_lane(lane: Column, junk=JUNK_LANES) -> Column:
    """True when the lane is exactly one of the junk markers; a null lane is fine."""
    return F.coalesce(lane.isin(*junk), F.lit(False))


def keep_ranked_queues(raw: DataFrame, queues=RANKED_QUEUES) -> DataFrame:
    """Ranked rows only.  Written as a plain ``IN`` (a null queue fails it) so
    that Parquet scans receive the predicate and skip row groups."""
    return raw.where(F.col("queueId").isin(*queues))


def drop_junk_lanes(raw: DataFrame, junk=JUNK_LANES) -> DataFrame:
    """Drop junk lanes, keep null lanes; ``IS NULL OR NOT IN`` pushes down to the scan."""
    return raw.where(F.col("lane").isNull() | ~F.col("lane").isin(*junk))


def silver_columns(raw: DataFrame, zone: str = LOCAL_TIME_ZONE, narrow: bool = False) -> list[Column]:
    """The cleaned columns computed from a raw row, in silver order."""
    out = []
    for name in SILVER_COLUMNS:
        if name == "fecha_local":
            out.append(epoch_ms_to_local_wall_time(F.col("gameCreation"), zone).alias(name))
        elif name == "kda":
            out.append(match_kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias(name))
        elif name in COUNTER_COLUMNS:
            if narrow:
                out.append(wrap_integer(F.col(name), NARROW_TYPES[name]).alias(name))
            else:
                out.append(F.col(name).cast("int").alias(name))
        elif name == "gameCreation":
            out.append(F.col(name).cast("long").alias(name))
        else:
            out.append(F.col(name).alias(name))
    return out


def cast_columns(df: DataFrame, types: dict[str, str], on_overflow: str = "error") -> DataFrame:
    """Cast columns by a name-to-type mapping, choosing what happens to values that do not fit.

    ``error`` raises (ANSI cast), ``null`` gives null (``try_cast``) and ``wrap``
    wraps integers the way a C cast does.  Columns not in ``types`` are kept.
    """
    if on_overflow not in ("error", "null", "wrap"):
        raise ValueError(f"unknown overflow policy {on_overflow!r}")

    def cast(name: str, kind: str) -> Column:
        if on_overflow == "null":
            return F.col(name).try_cast(kind)
        if on_overflow == "wrap" and kind in ("tinyint", "smallint", "int"):
            return wrap_integer(F.col(name), kind)
        return F.col(name).cast(kind)

    return df.select(*[cast(c, types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def filter_ranked_rows(raw: DataFrame) -> DataFrame:
    """Ranked queues only, then junk lanes dropped (null lanes kept)."""
    return drop_junk_lanes(keep_ranked_queues(raw))


def silver_transform(raw: DataFrame, zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Clean raw participant rows into typed, de-duplicated ranked matches.

    Filters run before any derived column, so Parquet scans receive the queue
    predicate.  ``distinct`` hashes on all columns, so a player holding many
    rows is spread over every shuffle partition and pre-aggregated map-side.
    """
    return filter_ranked_rows(raw).select(*silver_columns(raw, zone)).distinct()


def silver_transform_narrow(raw: DataFrame, zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Clean as :func:`silver_transform` but with the original narrow counter types.

    Counters wrap on overflow the way a C cast does (130 becomes -126 as a
    tinyint); KDA is computed from the original values before wrapping.
    """
    return filter_ranked_rows(raw).select(*silver_columns(raw, zone, narrow=True)).distinct()


def silver_rejects(raw: DataFrame, zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Every raw row that cleaning leaves out, with the first reason that applies.

    'unranked_queue', then 'junk_lane', then 'duplicate' for all but the
    earliest-ingested raw row among those that clean to the same row.  Raw
    rows are first counted per (cleaned row, puuid, matchId, ingested_at) by
    a partial aggregate, so a huge group of copies collapses before any
    shuffle; the kept row of each cleaned row is found by a second partial
    aggregate, and the reported copies are expanded back in chunks.
    """
    reason = (
        F.when(~is_ranked(F.col("queueId")), F.lit("unranked_queue"))
        .when(is_junk_lane(F.col("lane")), F.lit("junk_lane"))
    )
    tagged = raw.withColumn("reason", reason)
    dropped = tagged.where(F.col("reason").isNotNull()).select("puuid", "matchId", "ingested_at", "reason")

    cleaned = [c.alias(f"_s{i}") for i, c in enumerate(silver_columns(raw, zone))]
    key_cols = [f"_s{i}" for i in range(len(SILVER_COLUMNS))]
    kept = tagged.where(F.col("reason").isNull()).select(
        *cleaned, F.col("puuid").alias("_p"), F.col("matchId").alias("_m"), F.col("ingested_at").alias("_t")
    )
    counted = kept.groupBy(*key_cols, "_p", "_m", "_t").agg(F.count(F.lit(1)).alias("_n"))
    first = F.struct(F.col("_t").isNull().alias("_late"), F.col("_t"), F.col("_p"), F.col("_m"))
    keepers = counted.groupBy(*key_cols).agg(F.min(first).alias("_keep"))
    keepers = keepers.select(*[F.col(c).alias(f"_k{c}") for c in key_cols], "_keep")
    # Cleaned rows may hold nulls (a null lane is kept), so keys match null-safely.
    same_row = [F.col(c).eqNullSafe(F.col(f"_k{c}")) for c in key_cols]
    joined = counted.join(keepers, same_row, "inner")
    is_keeper = F.coalesce(
        (F.col("_keep._t").eqNullSafe(F.col("_t")))
        & (F.col("_keep._p").eqNullSafe(F.col("_p")))
        & (F.col("_keep._m").eqNullSafe(F.col("_m"))),
        F.lit(False),
    )
    extra = joined.select("_p", "_m", "_t", (F.col("_n") - F.when(is_keeper, 1).otherwise(0)).alias("_extra"))
    duplicates = repeat_rows(extra.where(F.col("_extra") > 0), "_extra").select(
        F.col("_p").alias("puuid"), F.col("_m").alias("matchId"), F.col("_t").alias("ingested_at"),
        F.lit("duplicate").alias("reason"),
    )
    return dropped.unionByName(duplicates)
