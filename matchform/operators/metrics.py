"""Per-player KPIs: win rate, pooled KDA and vision, with recent-form deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.config import PLAYER_KEY, RECENT_MATCHES
from matchform.functions.numeric import pooled_kda
from matchform.operators.ordering import top_recent


def _counters(prefix: str) -> list:
    return [
        F.count(F.lit(1)).alias(f"{prefix}games"),
        F.count_if(F.coalesce(F.col("win"), F.lit(False))).alias(f"{prefix}wins"),
        F.coalesce(F.sum("kills"), F.lit(0)).alias(f"{prefix}kills"),
        F.coalesce(F.sum("deaths"), F.lit(0)).alias(f"{prefix}deaths"),
        F.coalesce(F.sum("assists"), F.lit(0)).alias(f"{prefix}assists"),
        F.coalesce(F.sum("visionScore"), F.lit(0)).alias(f"{prefix}vision"),
    ]


def counters(prefix: str) -> list:
    """Aggregates behind the KPIs: games, wins and counter sums (nulls add 0)."""
    return _counters(prefix)


def player_kpis(silver: DataFrame, recent: int = RECENT_MATCHES, key: str = PLAYER_KEY) -> DataFrame:
    """One row per player: games, win rate, pooled KDA, mean vision and their deltas.

    Each delta is the measure over all matches minus the measure over the
    baseline, i.e. all but the ``recent`` newest matches.  The baseline is
    never materialised: its counters are the totals minus the counters of the
    newest matches.  Totals are a partial (map-side) aggregate and the newest
    matches come from a partial group limit, so no task ever sorts a whole
    player's history.  Both sides are one row per player and join on the key.
    """
    totals = silver.groupBy(key).agg(*_counters("t_"))
    newest = top_recent(silver.select(*silver.columns), recent, key).groupBy(key).agg(*_counters("r_"))
    return kpis_from_counters(totals, newest, key)


def kpis_from_counters(totals: DataFrame, newest: DataFrame, key: str = PLAYER_KEY) -> DataFrame:
    """KPIs from per-player totals (``t_*``) and counters of the newest matches (``r_*``).

    The join is null-safe: a plain equi-join would infer a not-null filter on
    the newest-match side only, and that filter, pushed down to the scan, makes
    the two sides' plans differ, so a shared input (such as a freshly cleaned
    table) could no longer be read and de-duplicated once for both.
    """
    t, r = totals.alias("_t"), newest.alias("_r")
    joined = t.join(r, F.col(f"_t.{key}").eqNullSafe(F.col(f"_r.{key}")), "left").select(
        F.col(f"_t.{key}").alias(key),
        *[F.col(f"_t.`{c}`") for c in totals.columns if c != key],
        *[F.col(f"_r.`{c}`") for c in newest.columns if c != key],
    )

    def base(name: str):
        return F.col(f"t_{name}") - F.coalesce(F.col(f"r_{name}"), F.lit(0))

    games = F.col("t_games")
    base_games = base("games")
    win_rate = F.col("t_wins").cast("double") / games.cast("double") * F.lit(100.0)
    base_win_rate = F.try_divide(base("wins").cast("double"), base_games.cast("double")) * F.lit(100.0)
    kda = pooled_kda(F.col("t_kills"), F.col("t_deaths"), F.col("t_assists"))
    base_kda = pooled_kda(base("kills"), base("deaths"), base("assists"))
    vision = F.col("t_vision").cast("double") / games.cast("double")
    base_vision = F.try_divide(base("vision").cast("double"), base_games.cast("double"))
    has_base = base_games > 0
    return joined.select(
        F.col(key).alias(key),
        games.cast("long").alias("games"),
        win_rate.alias("win_rate"),
        F.when(has_base, win_rate - base_win_rate).alias("win_rate_delta"),
        kda.alias("kda"),
        (kda - base_kda).alias("kda_delta"),
        vision.alias("vision"),
        F.when(has_base, vision - base_vision).alias("vision_delta"),
    )


def player_economy(silver: DataFrame, key: str = PLAYER_KEY) -> DataFrame:
    """Per player: games, mean damage to champions, gold and minions per match, and damage per gold.

    Each mean is over the matches where that counter is known.  Damage per
    gold pools the matches where both are known; it is null when their gold
    sums to zero.  One partial aggregate, so a large player costs one row per
    task before the shuffle.
    """
    damage, gold, minions = F.col("totalDamageDealtToChampions"), F.col("goldEarned"), F.col("totalMinionsKilled")
    both = damage.isNotNull() & gold.isNotNull()
    grouped = silver.groupBy(key).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(damage).alias("_dmg"),
        F.count(damage).alias("_ndmg"),
        F.sum(gold).alias("_gold"),
        F.count(gold).alias("_ngold"),
        F.sum(minions).alias("_cs"),
        F.count(minions).alias("_ncs"),
        F.sum(F.when(both, damage)).alias("_pdmg"),
        F.sum(F.when(both, gold)).alias("_pgold"),
    )

    def ratio(num: str, den: str):
        return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))

    return grouped.select(
        key,
        F.col("games").cast("long"),
        ratio("_dmg", "_ndmg").alias("avg_damage"),
        ratio("_gold", "_ngold").alias("avg_gold"),
        ratio("_cs", "_ncs").alias("avg_minions"),
        F.when(F.col("_pgold") != 0, ratio("_pdmg", "_pgold")).alias("damage_per_gold"),
    )
