"""Plan checks: built-in expressions only, every window partitioned, filters reach the scan."""

from __future__ import annotations

import os

import pytest

from matchform.plans import gold, ingest, silver

# Read-only report jobs; their plans are inspected without running them.
REPORTS = {
    "silver_transform": silver.silver_transform_report,
    "silver_transform_narrow": silver.silver_transform_narrow_report,
    "pending_rows": silver.pending_rows_report,
    "pending_status": silver.pending_status_report,
    "high_water_mark": silver.high_water_mark_report,
    "late_rows": silver.late_rows_report,
    "reconcile_silver": silver.reconcile_silver_report,
    "narrow_type_overflow": silver.narrow_type_overflow_report,
    "player_kpis": gold.player_kpis_report,
    "player_kpis_from_bronze": gold.player_kpis_from_raw,
    "requested_player_kpis": gold.requested_player_kpis_report,
    "champion_pool": gold.champion_pool_report,
    "champion_bar_data": gold.champion_bar_report,
    "champion_treemap_data": gold.champion_treemap_report,
    "champion_meta": gold.champion_meta_report,
    "champion_reach_approx": gold.champion_reach_report,
    "kpi_cards": gold.kpi_cards_report,
    "daily_form": gold.daily_form_report,
    "match_history": gold.match_history_report,
    "recent_matches": gold.recent_matches_report,
    "rolling_form": gold.rolling_form_report,
    "win_streaks": gold.win_streaks_report,
    "kda_quantiles_approx": gold.kda_quantiles_report,
    "lane_breakdown": gold.lane_breakdown_report,
    "champion_trend": gold.champion_trend_report,
    "item_popularity": gold.item_popularity_report,
    "player_economy": gold.player_economy_report,
    "queue_mix": ingest.queue_mix_report,
    "champion_pool_display": gold.champion_pool_display_report,
    "parse_player_ids": ingest.parse_player_ids_report,
    "request_urls": ingest.request_urls_report,
    "match_id_list": ingest.match_id_list_report,
    "pending_match_fetches": ingest.pending_match_fetches_report,
    "response_decode": ingest.response_decode_report,
    "fetch_outcome": ingest.fetch_outcome_report,
    "unnest_participants": ingest.unnest_participants_report,
    "tracked_participants": ingest.tracked_participants_report,
    "bronze_duplicates": ingest.bronze_duplicates_report,
    "ingest_coverage": ingest.ingest_coverage_report,
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def window_partition_specs(plan: str) -> list[str]:
    """The partition spec text of every Window node of a physical plan string."""
    specs = []
    start = 0
    while (at := plan.find("Window [", start)) >= 0:
        i, depth = at + len("Window "), 0
        groups, current = [], ""
        while i < len(plan) and len(groups) < 2:
            ch = plan[i]
            if ch == "[":
                depth += 1
                if depth == 1:
                    current = ""
                    i += 1
                    continue
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(current)
                    i += 1
                    continue
            if depth >= 1:
                current += ch
            i += 1
        specs.append(groups[1] if len(groups) == 2 else "")
        start = at + 1
    return specs


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_shape(spark, data_root, name):
    df = REPORTS[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name
    assert all(spec.strip() for spec in window_partition_specs(plan)), name


def test_queue_filter_reaches_the_scan(spark, data_root):
    df = silver.silver_transform_report(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [In(queueId, [420,440])" in scan
    assert "Or(IsNull(lane),Not(In(lane" in scan
    assert "summonerLevel" not in scan and "challenges" not in scan


def _final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("+- == Initial Plan ==")[0]


def test_kpis_from_raw_clean_the_raw_table_once(spark, data_root):
    df = gold.player_kpis_from_raw(spark, os.path.join(data_root, "sf0.001"))
    final = _final_plan(df)
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


@pytest.mark.parametrize("name", ["match_history", "rolling_form"])
def test_history_numbering_reads_the_table_once(spark, data_root, name):
    df = REPORTS[name](spark, os.path.join(data_root, "sf0.001"))
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
