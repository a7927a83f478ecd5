"""Match-history views: numbered history, recent matches, rolling and daily form, streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.config import PLAYER_KEY, RECENT_MATCHES, SILVER_TIEBREAK_COLUMNS
from matchform.functions.numeric import pooled_kda
from matchform.operators.ordering import DEFAULT_BUCKET_ROWS, recency_rank, top_recent

HISTORY_COLUMNS = ["puuid", "gameCreation", "fecha_local", "championName", "win", "kda"]


def match_history(silver: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every stored match with ``recency`` (1 = newest of the player)."""
    return recency_rank(silver, bucket_rows=bucket_rows).select(*HISTORY_COLUMNS, "recency")


def recent_matches(silver: DataFrame, n: int = RECENT_MATCHES) -> DataFrame:
    """The ``n`` newest matches of every player (all of them for shorter histories)."""
    return top_recent(silver, n).select(*HISTORY_COLUMNS, F.col("recency").cast("int"))


def rolling_form(silver: DataFrame, span: int = 10, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """For every match, win rate and pooled KDA over it and the ``span - 1`` matches before it.

    After numbering, rows are cut into blocks of consecutive recency.  Each
    block also receives copies of the first ``span - 1`` rows of the next
    (older) block, so a bounded window inside (player, block) sees every row
    it needs while a long history still spreads over many tasks.  Own rows
    and copies come from one pass over the numbered rows.
    """
    block_rows = max(bucket_rows, span)
    ranked = recency_rank(silver, bucket_rows=bucket_rows).select(
        "puuid", "gameCreation", "recency", "win", "kills", "deaths", "assists"
    )
    block = F.floor((F.col("recency") - 1) / F.lit(block_rows)).cast("long")
    ranked = ranked.withColumn("_block", block)
    in_halo = (F.col("_block") > 0) & ((F.col("recency") - 1) - F.col("_block") * F.lit(block_rows) < F.lit(span - 1))
    # Shift 0 is the row itself; shift 1 is its copy into the newer block.
    shifts = F.when(in_halo, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = (
        ranked.withColumn("_shift", F.explode(shifts))
        .withColumn("_block", F.col("_block") - F.col("_shift"))
        .withColumn("_own", F.col("_shift") == 0)
    )
    frame = Window.partitionBy("puuid", "_block").orderBy("recency").rowsBetween(0, span - 1)
    measured = rows.select(
        "puuid",
        "gameCreation",
        "recency",
        "_own",
        F.count(F.lit(1)).over(frame).alias("games_in_window"),
        F.count_if(F.coalesce(F.col("win"), F.lit(False))).over(frame).alias("_wins"),
        F.sum("kills").over(frame).alias("_k"),
        F.sum("deaths").over(frame).alias("_d"),
        F.sum("assists").over(frame).alias("_a"),
    ).where("_own")
    return measured.select(
        "puuid",
        "gameCreation",
        F.col("recency").cast("int"),
        F.col("games_in_window").cast("int"),
        (F.col("_wins").cast("double") / F.col("games_in_window").cast("double") * 100.0).alias("rolling_win_rate"),
        pooled_kda(F.col("_k"), F.col("_d"), F.col("_a")).alias("rolling_kda"),
    )


def win_streaks(silver: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per player: games, the longest run of consecutive wins, and the current run.

    With ``wins_so_far`` the running count of wins in recency order, the win
    rows of one run share ``recency - wins_so_far`` (gaps and islands); the
    run starting at the newest match has the value 0.  Both numbers come from
    one bucketed ranking, so no task holds a whole history.
    """
    won = F.coalesce(F.col("win"), F.lit(False))
    ranked = recency_rank(
        silver.select("puuid", "gameCreation", *SILVER_TIEBREAK_COLUMNS),
        bucket_rows=bucket_rows,
        running={"_wins_so_far": won.cast("long")},
    )
    islands = (
        ranked.where(won)
        .groupBy("puuid", (F.col("recency") - F.col("_wins_so_far")).alias("_island"))
        .agg(F.count(F.lit(1)).alias("_run"))
    )
    runs = islands.groupBy("puuid").agg(
        F.max("_run").alias("longest_win_streak"),
        F.max(F.when(F.col("_island") == 0, F.col("_run"))).alias("current_win_streak"),
    )
    games = silver.groupBy("puuid").agg(F.count(F.lit(1)).alias("games"))
    return games.join(runs, "puuid", "left").select(
        "puuid",
        F.col("games").cast("long"),
        F.coalesce(F.col("longest_win_streak"), F.lit(0)).cast("int").alias("longest_win_streak"),
        F.coalesce(F.col("current_win_streak"), F.lit(0)).cast("int").alias("current_win_streak"),
    )


def daily_form(silver: DataFrame) -> DataFrame:
    """Per player and local calendar day: games, wins, win rate, pooled KDA, mean vision."""
    grouped = silver.groupBy("puuid", F.to_date("fecha_local").alias("day")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.coalesce(F.col("win"), F.lit(False))).alias("wins"),
        F.sum("kills").alias("k"),
        F.sum("deaths").alias("d"),
        F.sum("assists").alias("a"),
        F.coalesce(F.sum("visionScore"), F.lit(0)).alias("v"),
    )
    return grouped.select(
        "puuid",
        "day",
        F.col("games").cast("long"),
        F.col("wins").cast("long"),
        (F.col("wins").cast("double") / F.col("games").cast("double") * 100.0).alias("win_rate"),
        pooled_kda(F.col("k"), F.col("d"), F.col("a")).alias("kda"),
        (F.col("v").cast("double") / F.col("games").cast("double")).alias("vision"),
    )


def kda_quantiles_approx(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per player: count of per-match KDA values and approximate p50 and p90.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a large player costs no more memory than a small one; rank
    error is at most n / ``accuracy``.
    """
    grouped = silver.groupBy(PLAYER_KEY).agg(
        F.count("kda").alias("n"),
        F.percentile_approx("kda", [0.5, 0.9], accuracy).alias("_q"),
    )
    return grouped.select(
        PLAYER_KEY,
        F.col("n").cast("long"),
        F.col("_q")[0].cast("float").alias("kda_p50"),
        F.col("_q")[1].cast("float").alias("kda_p90"),
    )
