"""Per-champion summaries: a player's champion pool and the cross-player meta."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.config import ITEM_COLUMNS, RANKED_QUEUES
from matchform.functions.numeric import pooled_kda, round_half_even
from matchform.functions.time import month_text


def champion_matchups(participants: DataFrame, players: DataFrame) -> DataFrame:
    """Per tracked player, own champion and champion met in the same position: games and win rate.

    ``participants`` are all participants of the fetched matches, ``players``
    the tracked ones (``puuid``).  Only ranked matches count.  The tracked side
    is reduced to a few columns before it meets its opponents by match and
    position, where at most a handful of rows share a key.
    """
    seats = participants.where(F.col("queueId").isin(*RANKED_QUEUES) & (F.col("teamPosition") != "")).select(
        "matchId", "teamPosition", "teamId", "puuid", "championName", "win"
    )
    tracked = players.select("puuid").where(F.col("puuid").isNotNull()).distinct()
    opponents = seats.select(
        "matchId", "teamPosition", F.col("teamId").alias("_team"), F.col("championName").alias("opponentChampion")
    )
    met = (
        seats.join(tracked, "puuid", "left_semi")
        .join(opponents, ["matchId", "teamPosition"])
        .where(F.col("teamId") != F.col("_team"))
        .where(F.col("championName").isNotNull() & F.col("opponentChampion").isNotNull())
    )
    won = F.sum(F.when(F.col("win"), 1).otherwise(0))
    return met.groupBy("puuid", "championName", "opponentChampion").agg(
        F.count(F.lit(1)).alias("games"), (won / F.count(F.lit(1)) * 100).alias("win_rate")
    )


def champion_pool(silver: DataFrame) -> DataFrame:
    """Per player and champion: games, win rate, kills per death and rank by games.

    games counts rows with a match time; win rate is rounded to 1 decimal and
    the kills-per-death ratio (no assists) to 2, both half to even; the ratio
    is null when no deaths were recorded.  ``position`` ranks a player's
    champions by games, then name.  The aggregate is partial per task; the
    rank window runs over one row per (player, champion).
    """
    grouped = (
        silver.where(F.col("championName").isNotNull())
        .groupBy("puuid", "championName")
        .agg(
            F.count("fecha_local").alias("games"),
            F.count_if(F.coalesce(F.col("win"), F.lit(False))).alias("wins"),
            F.sum("kills").alias("kills"),
            F.sum("deaths").alias("deaths"),
        )
    )
    rank = Window.partitionBy("puuid").orderBy(F.col("games").desc(), F.col("championName").asc())
    return grouped.select(
        "puuid",
        "championName",
        F.col("games").cast("long").alias("games"),
        round_half_even(F.try_divide(F.col("wins").cast("double"), F.col("games").cast("double")) * 100.0, 1).alias(
            "win_rate"
        ),
        round_half_even(
            F.when(F.col("deaths") != 0, F.col("kills").cast("double") / F.col("deaths").cast("double")), 2
        ).alias("kda"),
        F.row_number().over(rank).alias("position"),
    )


def champion_bar_data(silver: DataFrame) -> DataFrame:
    """Rows behind the bar chart: ``bar_order`` 1 is the least played champion."""
    pool = champion_pool(silver)
    count = F.count(F.lit(1)).over(Window.partitionBy("puuid"))
    return pool.select(
        "puuid", "championName", "games", "win_rate", "kda", (count - F.col("position") + 1).cast("int").alias("bar_order")
    )


def champion_treemap_data(silver: DataFrame) -> DataFrame:
    """Rows behind the treemap: each champion's share of the player's games."""
    pool = champion_pool(silver)
    total = F.sum("games").over(Window.partitionBy("puuid"))
    return pool.select(
        "puuid",
        "championName",
        "games",
        "win_rate",
        "kda",
        F.try_divide(F.col("games").cast("double"), total.cast("double")).alias("share"),
    )


def champion_meta(silver: DataFrame) -> DataFrame:
    """Across players, per champion: distinct players, games, win rate and pooled KDA.

    The distinct count is planned as a two-level aggregate on
    (champion, player) then champion, so a popular champion is still
    pre-aggregated on every task.
    """
    grouped = (
        silver.where(F.col("championName").isNotNull())
        .groupBy("championName")
        .agg(
            F.count_distinct("puuid").alias("players"),
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.coalesce(F.col("win"), F.lit(False))).alias("wins"),
            F.sum("kills").alias("kills"),
            F.sum("deaths").alias("deaths"),
            F.sum("assists").alias("assists"),
        )
    )
    return grouped.select(
        "championName",
        F.col("players").cast("long").alias("players"),
        F.col("games").cast("long").alias("games"),
        (F.col("wins").cast("double") / F.col("games").cast("double") * 100.0).alias("win_rate"),
        pooled_kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda"),
    )


def champion_reach_approx(silver: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per champion: exact games and a HyperLogLog++ estimate of distinct players."""
    return (
        silver.where(F.col("championName").isNotNull())
        .groupBy("championName")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.approx_count_distinct("puuid", relative_sd).alias("players_approx"),
        )
        .select("championName", F.col("games").cast("long"), F.col("players_approx").cast("long"))
    )


def lane_breakdown(silver: DataFrame) -> DataFrame:
    """Per player and lane (null lane kept as its own group): games, win rate and pooled KDA."""
    grouped = silver.groupBy("puuid", "lane").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.coalesce(F.col("win"), F.lit(False))).alias("wins"),
        F.sum("kills").alias("k"),
        F.sum("deaths").alias("d"),
        F.sum("assists").alias("a"),
    )
    return grouped.select(
        "puuid",
        "lane",
        F.col("games").cast("long"),
        (F.col("wins").cast("double") / F.col("games").cast("double") * 100.0).alias("win_rate"),
        pooled_kda(F.col("k"), F.col("d"), F.col("a")).alias("kda"),
    )


def champion_trend(silver: DataFrame) -> DataFrame:
    """Per champion and local month ('yyyy-MM'): games, distinct players and win rate across all players."""
    grouped = (
        silver.where(F.col("championName").isNotNull())
        .groupBy("championName", month_text(F.col("fecha_local")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_distinct("puuid").alias("players"),
            F.count_if(F.coalesce(F.col("win"), F.lit(False))).alias("wins"),
        )
    )
    return grouped.select(
        "championName",
        "month",
        F.col("games").cast("long"),
        F.col("players").cast("long"),
        (F.col("wins").cast("double") / F.col("games").cast("double") * 100.0).alias("win_rate"),
    )


def item_popularity(silver: DataFrame) -> DataFrame:
    """Per champion and item id: games with the item in any slot (0 = empty slot) and their win rate.

    The seven slots become one row each; an item in two slots of one match
    counts once, so slots are de-duplicated per row before counting.
    """
    slots = F.array_distinct(F.array(*[F.col(c) for c in ITEM_COLUMNS]))
    items = (
        silver.where(F.col("championName").isNotNull())
        .select("championName", F.coalesce(F.col("win"), F.lit(False)).alias("won"), F.explode(slots).alias("item"))
        .where(F.col("item").isNotNull() & (F.col("item") != 0))
    )
    grouped = items.groupBy("championName", "item").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins")
    )
    return grouped.select(
        "championName",
        F.col("item").cast("int"),
        F.col("games").cast("long"),
        (F.col("wins").cast("double") / F.col("games").cast("double") * 100.0).alias("win_rate"),
    )
