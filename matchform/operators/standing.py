"""Measures that a player's own rows can't show: ranks among all players, shares of the team, nested figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.json import parses_as_object
from matchform.functions.numeric import percent
from matchform.operators.cleaning import keep_ranked_queues
from matchform.operators.repair import latest_fetches
from matchform.session import checkpoint_root

# Types that Spark names for a JSON number.
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def lower_counts(df: DataFrame, measures: list[str]) -> DataFrame:
    """Per ``measure`` and ``value``: how many rows of ``df`` have a ``lower`` value, and how many have any (``known``).

    Equal values are counted first.  The distinct ones are dealt out in ranges,
    and each range is summed up by itself on top of the ranges below it, so no
    task sorts a whole measure.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    named = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])
    counts = df.select(F.inline(named)).where("value IS NOT NULL").groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that a task that runs again finds the same ranges.
    ranges = counts.repartitionByRange(tasks, "measure", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy("measure")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("measure", "range").agg(F.sum("n").alias("n"))
    below = totals.select("measure", "range", F.sum("n").over(before).alias("below"), F.sum("n").over(whole).alias("known"))
    smaller = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    inside = ranges.withColumn("inside", F.sum("n").over(smaller))
    lower = F.coalesce("below", F.lit(0)) + F.coalesce("inside", F.lit(0))
    return inside.join(below, ["measure", "range"]).select("measure", "value", lower.alias("lower"), "known")


def with_standings(players: DataFrame, measures: list[str]) -> DataFrame:
    """``players`` with a ``<measure>_standing`` each: the share of the other players whose measure is lower, in percent.

    The lowest has 0, a sole best 100; equal measures share a standing.  A null
    measure has none and doesn't count for the others.
    """
    counts = lower_counts(players, measures).checkpoint()
    result = players
    for measure in measures:
        standing = F.when(F.col("known") == 1, F.lit(0.0)).otherwise(percent(F.col("lower"), F.col("known") - 1))
        ranks = counts.where(F.col("measure") == measure).select(
            F.col("value").alias(measure), standing.alias(f"{measure}_standing")
        )
        result = result.join(ranks, measure, "left")
    return result


def player_standing(kpis: DataFrame) -> DataFrame:
    """Where each player's win rate, KDA and vision score stand among all players."""
    measures = ["win_rate", "kda", "vision"]
    checkpoint_root(kpis.sparkSession)
    players = kpis.select("puuid", "games", *measures).checkpoint()
    columns = [column for m in measures for column in (m, f"{m}_standing")]
    return with_standings(players, measures).select("puuid", "games", *columns)


def team_contribution(participants: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per tracked player: kill participation and shares of the team's damage and gold, pooled over ranked matches.

    ``participants`` has every player of each match once.  A team is a handful
    of rows, so its totals are taken beside them in one shuffle.
    """
    damage, gold = "totalDamageDealtToChampions", "goldEarned"
    team = Window.partitionBy("matchId", "teamId")
    rows = keep_ranked_queues(participants).where("teamId IS NOT NULL")
    rows = rows.select(
        "puuid", "matchId", "teamId", "kills", "assists", damage, gold,
        *[F.sum(c).over(team).alias(f"team_{c}") for c in ("kills", damage, gold)],
    )
    tracked = accounts.select("puuid").where("puuid IS NOT NULL").distinct()
    summed = ["kills", "assists", damage, gold, "team_kills", f"team_{damage}", f"team_{gold}"]
    pooled = rows.groupBy("puuid").agg(
        F.count(F.lit(1)).alias("games"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in summed]
    )
    return pooled.join(tracked, "puuid", "left_semi").select(
        "puuid",
        "games",
        percent(F.col("kills") + F.col("assists"), F.col("team_kills")).alias("kill_participation"),
        percent(F.col(damage), F.col(f"team_{damage}")).alias("damage_share"),
        percent(F.col(gold), F.col(f"team_{gold}")).alias("gold_share"),
    )


def challenge_profile(raw: DataFrame) -> DataFrame:
    """Per player and field of the nested challenge data: the ranked matches in which it is a number, and their mean.

    Field names need not be known beforehand.  The latest fetch of each match
    counts; of a name that occurs twice in one object, the last value does.
    """
    latest = keep_ranked_queues(latest_fetches(raw))
    fields = F.map_entries(F.from_json("challenges", "map<string,variant>"))
    names = F.transform("fields", lambda field: field["key"])
    last = F.filter("fields", lambda field, i: ~F.exists(F.slice(names, i + 2, F.size(names)), lambda name: name == field["key"]))
    parsed = latest.where(parses_as_object(F.col("challenges"))).select("puuid", fields.alias("fields"))
    once = F.when(F.size(F.array_distinct(names)) == F.size(names), F.col("fields")).otherwise(last)
    figures = parsed.select("puuid", F.inline(once)).where(F.schema_of_variant("value").rlike(NUMBER_TYPES))
    number = F.try_variant_get("value", "$", "double")
    return figures.groupBy("puuid", F.col("key").alias("metric")).agg(
        F.count(F.lit(1)).alias("matches"), F.avg(number).alias("mean_value")
    )
