"""Numbering a player's matches newest first, without one task per player.

A plain ``row_number() OVER (PARTITION BY puuid ...)`` sends every row of a
player to one task; a player holding a third of the table would then be
sorted by a single core.  :func:`recency_rank` splits each player's history
into days, numbers the rows of each day in parallel and adds the number of
rows of newer days.  The result equals the plain window.  Rows are counted per
player and day by a partial aggregate, and the counts are checkpointed to the
shared checkpoint folder.  The rows themselves are then shuffled once, by
player and day, which serves both the join with the counts and the numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.config import MATCH_TIME, PLAYER_KEY, SILVER_TIEBREAK_COLUMNS
from matchform.operators.expand import repeat_rows
from matchform.session import checkpoint_root

# Buckets are days of match time, in its unit.
BUCKET_MS = 24 * 60 * 60 * 1000
# Rows that sort comfortably in one task.
DEFAULT_BUCKET_ROWS = 2_000_000


def recency_order(tiebreak: list[str] | None = None, time_col: str = MATCH_TIME) -> list[Column]:
    """Newest first by match time, ties broken by the other columns ascending, nulls first."""
    cols = SILVER_TIEBREAK_COLUMNS if tiebreak is None else tiebreak
    return [F.col(time_col).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in cols]


def recency_window(key: str = PLAYER_KEY, tiebreak: list[str] | None = None) -> Window:
    return Window.partitionBy(key).orderBy(*recency_order(tiebreak))


def top_recent(df: DataFrame, n: int, key: str = PLAYER_KEY, tiebreak: list[str] | None = None) -> DataFrame:
    """The ``n`` newest rows of every player, with their ``recency`` (1 = newest).

    Spark plans ``row_number() <= n`` with a partial group limit before the
    shuffle, so each map task sends at most ``n`` rows per player: the cost
    does not grow with the size of the largest player.
    """
    ranked = df.withColumn("recency", F.row_number().over(recency_window(key, tiebreak)))
    return ranked.where(F.col("recency") <= n)


# A bucket holding more than this many times ``bucket_rows`` rows is numbered
# in slices, after its identical copies were counted map-side.
HOT_BUCKET_FACTOR = 2


def recency_rank(
    df: DataFrame,
    key: str = PLAYER_KEY,
    tiebreak: list[str] | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    time_col: str = MATCH_TIME,
    running: dict[str, Column] | None = None,
) -> DataFrame:
    """Add ``recency`` (1 for the newest row of each key, counting up) to every row.

    ``running`` maps output names to numeric columns; each output is the sum
    of its column over the row and every newer row of the key (a running
    total in recency order, nulls adding nothing), computed with the same
    buckets.

    Buckets are days of ``time_col`` (epoch milliseconds), so ties on the
    match time always share a bucket and bucket order agrees with row order.
    Steps: bucket sizes (partial aggregation) and their prefix sums, then a
    window over (key, bucket).  In buckets of more than twice ``bucket_rows``
    rows, identical rows are first counted by a partial aggregate, numbered
    once, and expanded back to one row per copy.
    Whether such buckets exist is checked on the bucket sizes before the
    plan is built, so the common case runs a single window stage.
    """
    running = running or {}
    checkpoint_root(df.sparkSession)
    order = recency_order(tiebreak, time_col)
    columns = df.columns
    values = [f"_v{i}" for i in range(len(running))]
    base = df.select("*", *[value.alias(v) for v, value in zip(values, running.values())])

    # A null match time sorts last; its bucket lies below every day.
    day = F.coalesce(F.floor(F.col(time_col) / F.lit(BUCKET_MS)), F.lit(-(1 << 40)))
    bucketed = base.withColumn("_bucket", day)
    sizes = bucketed.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_size"), *[F.sum(v).alias(f"_s{v}") for v in values]
    )
    newer = Window.partitionBy(key).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        key,
        "_bucket",
        "_size",
        F.coalesce(F.sum("_size").over(newer), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_s{v}").over(newer), F.lit(0)).alias(f"_o{v}") for v in values],
    ).checkpoint()
    tagged = bucketed.join(offsets, [key, "_bucket"])
    limit = HOT_BUCKET_FACTOR * bucket_rows
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    normal = tagged.where(F.col("_size") <= limit).select(
        "*",
        F.row_number().over(inside).alias("_local"),
        *[F.sum(v).over(upto).alias(f"_l{v}") for v in values],
    )
    normal = normal.select(
        *columns,
        (F.col("_offset") + F.col("_local")).cast("int").alias("recency"),
        *[
            (F.col(f"_o{v}") + F.coalesce(F.col(f"_l{v}"), F.lit(0))).alias(name)
            for v, name in zip(values, running)
        ],
    )

    # Oversized buckets are rare; their branch is planned only when the bucket
    # sizes (a small table) show one.
    if offsets.where(F.col("_size") > limit).isEmpty():
        return normal

    grouping = [*columns, *values, "_bucket", "_offset", *[f"_o{v}" for v in values]]
    collapsed = tagged.where(F.col("_size") > limit).groupBy(*grouping).agg(F.count(F.lit(1)).alias("_copies"))
    # Distinct rows tied at one match time may still be many.  They are
    # range-partitioned on the full order, so each task holds a contiguous
    # slice of a bucket (rows equal in every column were collapsed above, so
    # no two rows tie); slices are numbered locally and offset by the copies
    # in earlier slices.  The slices are checkpointed so that a recomputed
    # task always sees the same slice membership.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        collapsed.repartitionByRange(tasks, F.col(key), F.col("_bucket"), *order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint()
    )
    weights = {v: F.coalesce(F.col(v), F.lit(0)) * F.col("_copies") for v in values}
    slice_totals = sliced.groupBy(key, "_bucket", "_slice").agg(
        F.sum("_copies").alias("_n"), *[F.sum(w).alias(f"_t{v}") for v, w in weights.items()]
    )
    earlier = Window.partitionBy(key, "_bucket").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_offsets = slice_totals.select(
        key,
        "_bucket",
        "_slice",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_so"),
        *[F.coalesce(F.sum(f"_t{v}").over(earlier), F.lit(0)).alias(f"_so{v}") for v in values],
    )
    in_slice = Window.partitionBy(key, "_bucket", "_slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weighted = sliced.join(slice_offsets, [key, "_bucket", "_slice"]).select(
        "*",
        F.sum("_copies").over(in_slice).alias("_through"),
        *[F.sum(w).over(in_slice).alias(f"_l{v}") for v, w in weights.items()],
    )
    copies = repeat_rows(weighted, "_copies", "_copy")
    hot = copies.select(
        *columns,
        (F.col("_offset") + F.col("_so") + F.col("_through") - F.col("_copies") + F.col("_copy"))
        .cast("int")
        .alias("recency"),
        *[
            (
                F.col(f"_o{v}")
                + F.col(f"_so{v}")
                + F.coalesce(F.col(f"_l{v}"), F.lit(0))
                - F.coalesce(F.col(v), F.lit(0)) * F.col("_copies")
                + F.coalesce(F.col(v), F.lit(0)) * F.col("_copy")
            ).alias(name)
            for v, name in zip(values, running)
        ],
    )
    return normal.unionByName(hot)
