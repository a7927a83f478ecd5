"""What changed between consecutive snapshots of a player: names, and listed matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.config import PLAYER_KEY
from matchform.functions.text import percent_encode

# A match id list shows the newest matches only, at most this many.
LISTED_MATCHES = 20


def with_neighbour(
    df: DataFrame, columns: list[str], order: list[str], name: str, following: bool = False, key: str = PLAYER_KEY
) -> DataFrame:
    """Add a struct ``name`` with ``columns`` of the key's previous row, or the next one if ``following``; null if none.

    ``order`` starts with a timestamp and leaves no ties between different
    rows.  Each month of a key is ordered by itself, and its first row is served
    from the last row of the month before, so the many rows of a busy key spread
    over tasks.
    """
    month = F.date_trunc("month", F.col(order[0])).alias("_month")
    dated = df.select("*", month)
    taken = F.struct(*columns)
    edge = F.min_by(taken, F.struct(*order)) if following else F.max_by(taken, F.struct(*order))
    step = F.lead if following else F.lag
    months = dated.groupBy(key, "_month").agg(edge.alias("_edge"))
    beside = months.select(key, "_month", step("_edge").over(Window.partitionBy(key).orderBy("_month")).alias("_beside"))
    inside = step(taken).over(Window.partitionBy(key, "_month").orderBy(*order))
    placed = dated.withColumn(name, inside).join(beside, [key, "_month"])
    return placed.select(*df.columns, F.coalesce(name, "_beside").alias(name))


def name_periods(accounts: DataFrame) -> DataFrame:
    """Every name a player has gone by, with the first snapshot that shows it and the first that shows the next name.

    Snapshots without a name are left out.  The current name has no end, and a
    name taken up again later gets a period of its own.
    """
    order = ["fetched_at", "gameName", "tagLine"]
    named = accounts.where("gameName IS NOT NULL").select("puuid", *order).distinct()
    known = with_neighbour(named, ["gameName", "tagLine"], order, "before")
    same = F.col("before.gameName").eqNullSafe(F.col("gameName")) & F.col("before.tagLine").eqNullSafe(F.col("tagLine"))
    starts = known.where(F.col("before").isNull() | ~same).drop("before")
    return with_neighbour(starts, ["fetched_at"], order, "after", following=True).select(
        "puuid", "gameName", "tagLine", F.col("fetched_at").alias("valid_from"), F.col("after.fetched_at").alias("valid_to")
    )


def history_gaps(id_lists: DataFrame) -> DataFrame:
    """Stretches of match history between two fetched lists, or before the first, that no list covers.

    A full list that shares no match with the one before it leaves a gap.
    ``endpoint`` is the request that starts fetching it, right behind the
    matches listed.  Lists fetched at the same time count as one.
    """
    lists = (
        id_lists.where("match_ids IS NOT NULL")
        .select("puuid", "fetched_at", F.explode_outer("match_ids").alias("id"))
        .groupBy("puuid", "fetched_at")
        .agg(F.collect_set("id").alias("ids"))
    )
    known = with_neighbour(lists, ["fetched_at", "ids"], ["fetched_at"], "before")
    full = F.size("ids") >= LISTED_MATCHES
    gaps = known.where(full & (F.col("before").isNull() | ~F.arrays_overlap("ids", "before.ids"))).select(
        "puuid", F.col("before.fetched_at").alias("gap_from"), F.col("fetched_at").alias("gap_to"), F.size("ids").alias("listed")
    )
    endpoint = F.concat(
        F.lit("lol/match/v5/matches/by-puuid/"),
        percent_encode(F.col("puuid")),
        F.lit("/ids?start="),
        F.col("listed").cast("string"),
        F.lit(f"&count={LISTED_MATCHES}&endTime="),
        F.unix_seconds("gap_to").cast("string"),
        F.coalesce(F.concat(F.lit("&startTime="), F.unix_seconds("gap_from").cast("string")), F.lit("")),
    )
    return gaps.withColumn("endpoint", endpoint)
