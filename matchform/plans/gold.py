"""Reporting jobs over the cleaned table (gold)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import champions, documents, history, metrics, players, reports, snapshots, standing
from matchform.operators.cleaning import silver_transform
from matchform.plans import inputs


def player_kpis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's win rate, pooled KDA and vision, with recent-five deltas."""
    return metrics.player_kpis(inputs.ranked_matches(spark, tables_dir))


def player_kpis_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole raw table, then compute every player's KPIs."""
    return metrics.player_kpis(silver_transform(inputs.raw_participants(spark, tables_dir)))


def requested_player_kpis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs of every player that any typed id resolves to."""
    wanted = players.resolved_players(inputs.player_requests(spark, tables_dir), inputs.accounts(spark, tables_dir))
    # Aggregating first sends a few rows per player through the join instead of whole histories.
    return metrics.player_kpis(inputs.ranked_matches(spark, tables_dir)).join(wanted, "puuid", "left_semi")


def player_report(spark: SparkSession, tables_dir: str, riot_id: str | None) -> DataFrame:
    """KPIs of the player(s) one typed id 'name#tag' resolves to."""
    request = spark.createDataFrame([(0, riot_id)], "request_id long, riot_id string")
    wanted = players.resolved_players(request, inputs.accounts(spark, tables_dir))
    # One id has one player, or a few that took the name in turn: as constants they reach the scan.
    found = [row["puuid"] for row in wanted.select("puuid").collect()]
    return metrics.player_kpis(inputs.ranked_matches(spark, tables_dir).where(F.col("puuid").isin(found)))


def most_requested_id(spark: SparkSession, tables_dir: str) -> str | None:
    """The typed id requested most often (ties: smallest text), as users typed it."""
    rows = (
        inputs.player_requests(spark, tables_dir)
        .where(F.col("riot_id").contains("#"))
        .groupBy("riot_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("riot_id"))
        .limit(1)
        .collect()
    )
    return rows[0]["riot_id"] if rows else None


def single_player_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report for the most requested typed id of the request log."""
    return player_report(spark, tables_dir, most_requested_id(spark, tables_dir))


def champion_pool_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return champions.champion_pool(inputs.ranked_matches(spark, tables_dir))


def champion_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return champions.champion_bar_data(inputs.ranked_matches(spark, tables_dir))


def champion_treemap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return champions.champion_treemap_data(inputs.ranked_matches(spark, tables_dir))


def champion_meta_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return champions.champion_meta(inputs.ranked_matches(spark, tables_dir))


def champion_reach_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return champions.champion_reach_approx(inputs.ranked_matches(spark, tables_dir))


def kpi_cards_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_cards(metrics.player_kpis(inputs.ranked_matches(spark, tables_dir)))


def daily_form_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.daily_form(inputs.ranked_matches(spark, tables_dir))


def match_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.match_history(inputs.ranked_matches(spark, tables_dir))


def recent_matches_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.recent_matches(inputs.ranked_matches(spark, tables_dir))


def rolling_form_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rolling_form(inputs.ranked_matches(spark, tables_dir))


def win_streaks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.win_streaks(inputs.ranked_matches(spark, tables_dir))


def kda_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.kda_quantiles_approx(inputs.ranked_matches(spark, tables_dir))


def lane_breakdown_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return champions.lane_breakdown(inputs.ranked_matches(spark, tables_dir))


def champion_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return champions.champion_trend(inputs.ranked_matches(spark, tables_dir))


def item_popularity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return champions.item_popularity(inputs.ranked_matches(spark, tables_dir))


def player_economy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: mean damage to champions, gold and minions per match, and damage per gold."""
    return metrics.player_economy(inputs.ranked_matches(spark, tables_dir))


def champion_pool_display_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The champion pool as the dashboard shows it: display labels, most played first."""
    return reports.champion_table_for_display(champions.champion_pool(inputs.ranked_matches(spark, tables_dir)))


def player_standing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each player's win rate, KDA and vision score stand among all players."""
    return standing.player_standing(player_kpis_report(spark, tables_dir))


def team_contribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tracked player's kill participation and shares of the team's damage and gold."""
    participants = documents.unnest_participants(documents.first_documents(inputs.responses(spark, tables_dir)))
    return standing.team_contribution(participants, inputs.accounts(spark, tables_dir))


def challenge_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, the mean of every figure in the nested challenge data of ranked matches."""
    return standing.challenge_profile(inputs.raw_participants(spark, tables_dir))


def profile_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name each player has gone by, and when."""
    return snapshots.name_periods(inputs.accounts(spark, tables_dir))
