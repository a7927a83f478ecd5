"""Display tables: KPI cards as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.text import two_decimals

# Metrics shown as cards, in display order, and whether they carry a '%'.
CARD_METRICS = (("win_rate", True), ("kda", False), ("vision", False))


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """Three text cards per player: value and delta to two decimals, '%' on win rate only."""
    cards = F.array(
        *[
            F.struct(
                F.lit(metric).alias("metric"),
                F.col(metric).alias("value"),
                F.col(f"{metric}_delta").alias("delta"),
                F.lit(pct).alias("pct"),
            )
            for metric, pct in CARD_METRICS
        ]
    )
    long = kpis.select("puuid", F.inline(cards))

    def text(c):
        suffix = F.when(F.col("pct"), F.lit("%")).otherwise(F.lit(""))
        return F.when(c.isNotNull(), F.concat(two_decimals(c), suffix))

    return long.select("puuid", "metric", text(F.col("value")).alias("value_text"), text(F.col("delta")).alias("delta_text"))


# Display labels of the champion table, as the dashboard shows them.
CHAMPION_LABELS = {
    "games": "Partidas Jugadas",
    "championName": "Campeón",
    "win_rate": "Winrate (%)",
    "kda": "KDA",
}


def champion_table_for_display(pool: DataFrame) -> DataFrame:
    """The champion pool with the dashboard's column labels, most played first per player.

    ``position`` (1 = most played) is kept last, so the order survives in the
    data wherever the rows are read from.
    """
    return pool.orderBy("puuid", "position").select(
        "puuid", *[F.col(c).alias(label) for c, label in CHAMPION_LABELS.items()], "position"
    )


def preview(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows of a table in a stated order (a top-n, planned as a bounded sort)."""
    return df.orderBy(*order).limit(n)
