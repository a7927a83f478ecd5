"""Data-quality reports over the raw, cleaned and landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.config import NARROW_TYPES, SILVER_COLUMNS
from matchform.functions.json import is_ok_response
from matchform.functions.numeric import fits_type
from matchform.operators.cleaning import is_ranked, silver_transform


def bronze_duplicates(raw: DataFrame) -> DataFrame:
    """Per player: raw rows, distinct matches, re-fetched matches and exact duplicate rows.

    Rows are first grouped on every column (null equal to null), which
    spreads a heavy player over all partitions; later levels only see one
    row per distinct raw row, then per (player, match).
    """
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_match = distinct_rows.groupBy("puuid", "matchId").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    per_player = per_match.groupBy("puuid").agg(
        F.sum("_rows").alias("rows"),
        F.count("matchId").alias("matches"),
        F.count_if(F.col("matchId").isNotNull() & (F.col("_rows") > 1)).alias("refetched_matches"),
        F.sum("_distinct").alias("_distinct"),
    )
    return per_player.select(
        "puuid",
        F.col("rows").cast("long"),
        F.col("matches").cast("long"),
        F.col("refetched_matches").cast("long"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("exact_duplicates"),
    )


def narrow_type_overflow(silver: DataFrame, narrow_types: dict[str, str] = NARROW_TYPES) -> DataFrame:
    """Per counter: values outside its original narrow type, nulls and the maximum.

    One global aggregate computes every column's figures in a single pass
    (partial per task); the one-row result is then turned into a row per
    column.
    """
    aggs = []
    for i, (name, narrow) in enumerate(narrow_types.items()):
        c = F.col(name)
        aggs += [
            F.count_if(c.isNotNull() & ~fits_type(c, narrow)).alias(f"o{i}"),
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.max(c).cast("int").alias(f"m{i}"),
        ]
    one_row = silver.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(narrow).alias("narrow_type"),
                F.col(f"o{i}").cast("long").alias("out_of_range"),
                F.col(f"n{i}").cast("long").alias("nulls"),
                F.col(f"m{i}").alias("max_value"),
            )
            for i, (name, narrow) in enumerate(narrow_types.items())
        ]
    )
    return one_row.select(F.inline(entries))


def reconcile_silver(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare the stored cleaned table with a fresh cleaning of the raw table per (puuid, gameCreation).

    Each side is reduced to one row per key (count of distinct rows and one
    sample row) before the full outer join, so the join is one-to-one.
    """
    key = ["puuid", "gameCreation"]
    others = [c for c in SILVER_COLUMNS if c not in key]

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(*SILVER_COLUMNS).distinct().groupBy(*key).agg(
            F.count(F.lit(1)).alias(f"{tag}_n"), F.min(F.struct(*others)).alias(f"{tag}_row")
        )

    src = side(silver_transform(raw), "s")
    tgt = side(silver, "t")
    joined = src.join(tgt, key, "full")
    status = (
        F.when(F.col("s_n").isNull(), F.lit("only_target"))
        .when(F.col("t_n").isNull(), F.lit("only_source"))
        .when((F.col("s_n") > 1) | (F.col("t_n") > 1), F.lit("ambiguous"))
        .otherwise(F.lit("differs"))
    )
    differing = F.filter(
        F.array(
            *[F.when(~F.col(f"s_row.{c}").eqNullSafe(F.col(f"t_row.{c}")), F.lit(c)) for c in others]
        ),
        lambda x: x.isNotNull(),
    )
    out = joined.select(*key, status.alias("status"), differing.alias("_diff"))
    out = out.where((F.col("status") != "differs") | (F.size("_diff") > 0))
    return out.select(
        *key, "status", F.when(F.col("status") == "differs", F.col("_diff")).alias("differing")
    )


def ok_match_ids(responses: DataFrame) -> DataFrame:
    """Distinct match ids that have at least one ok response."""
    return (
        responses.where(is_ok_response(F.col("status"), F.col("body")))
        .select("match_id")
        .distinct()
    )


def listed_pairs(id_lists: DataFrame) -> DataFrame:
    """Distinct (puuid, match_id) pairs of the listed, non-null match ids."""
    return (
        id_lists.select("puuid", F.explode("match_ids").alias("match_id"))
        .where(F.col("match_id").isNotNull())
        .distinct()
    )


def match_id_list(id_lists: DataFrame) -> DataFrame:
    """One row per element of every list, with its 1-based position (1 = newest match)."""
    return id_lists.select("puuid", "fetched_at", F.posexplode("match_ids").alias("_pos", "match_id")).select(
        "puuid", "fetched_at", (F.col("_pos") + 1).cast("int").alias("position"), "match_id"
    )


def pending_match_fetches(id_lists: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct listed match ids still lacking an ok response, with how many players list them."""
    pairs = listed_pairs(id_lists)
    pending = pairs.join(ok_match_ids(responses), "match_id", "left_anti")
    return pending.groupBy("match_id").agg(F.count(F.lit(1)).cast("long").alias("listed_by"))


def ingest_coverage(id_lists: DataFrame, responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Per listing player: listed ids, those fetched ok, those landed as raw rows, and the gap."""
    players = id_lists.select("puuid").distinct()
    pairs = listed_pairs(id_lists)
    fetched = ok_match_ids(responses).withColumn("_fetched", F.lit(True))
    landed = raw.select("puuid", F.col("matchId").alias("match_id")).distinct().withColumn("_landed", F.lit(True))
    flagged = pairs.join(fetched, "match_id", "left").join(landed, ["puuid", "match_id"], "left")
    counts = flagged.groupBy("puuid").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.coalesce(F.col("_fetched"), F.lit(False))).alias("fetched"),
        F.count_if(F.coalesce(F.col("_landed"), F.lit(False))).alias("landed"),
    )
    joined = players.join(counts, "puuid", "left")
    listed = F.coalesce(F.col("listed"), F.lit(0)).cast("long")
    fetched_n = F.coalesce(F.col("fetched"), F.lit(0)).cast("long")
    return joined.select(
        "puuid",
        listed.alias("listed"),
        fetched_n.alias("fetched"),
        F.coalesce(F.col("landed"), F.lit(0)).cast("long").alias("landed"),
        (listed - fetched_n).alias("missing_fetch"),
    )


def queue_mix(raw: DataFrame) -> DataFrame:
    """Per player and queue of the raw table: rows, distinct matches, and whether cleaning keeps the queue.

    Shows how much of each player's raw history the ranked-queue filter
    drops.  The distinct match count is planned as a two-level aggregate
    keyed by (player, queue, match), so a large player spreads over tasks.
    """
    grouped = raw.groupBy("puuid", "queueId").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("matchId").alias("matches")
    )
    return grouped.select(
        "puuid",
        "queueId",
        F.col("rows").cast("long"),
        F.col("matches").cast("long"),
        is_ranked(F.col("queueId")).alias("ranked"),
    )
