"""Test named queries against their reference SQL, on empty tables and by physical plan."""

import re

import pytest

from tests.support import get_physical_plan, rows, run_sql
from voltlake.plans.catalog import load_expected_sql, get_named_queries

QUERIES = get_named_queries()
EMPTY_INPUT_ROW_COUNTS = {
    "gold_headline_metrics": 1,
    "weekday_hour_heatmap": 168,
    "fleet_events_forecast": 10,
}


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    assert len(rows(QUERIES[name](spark, empty_dir))) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "chart_battery_over_time",
        "chart_events_per_minute",
        "table_vehicle_recent",
        "table_fleet_recent",
    ],
)
def test_results_respect_limit_and_sort_order(spark, large_dir, name):
    result = rows(QUERIES[name](spark, large_dir))
    assert len(result) in (100, 10_000)
    assert result == run_sql(large_dir, load_expected_sql(name))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("silver_strict", "GreaterThanOrEqual(payload.battery_percent,0)"),
        ("chart_time_range", "LessThan(event_ts,"),
        ("chart_vehicle_filter", "In(vehicle_id,"),
        ("chart_pivot_by_vehicle", "In(vehicle_id,"),
        ("table_vehicle_recent", "GreaterThanOrEqual(event_ts,"),
    ],
)
def test_predicates_are_pushed_down(spark, sample_dir, name, pushed):
    assert (
        pushed
        in re.search(
            "PushedFilters: .*", get_physical_plan(QUERIES[name](spark, sample_dir))
        )[0]
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("silver_strict", 0),
        ("gold_vehicle_minute", 1),
        ("chart_events_per_minute", 1),
        ("silver_dedup", 1),
    ],
)
def test_plan_has_expected_shuffle_count(spark, sample_dir, name, shuffles):
    assert (
        len(
            re.findall(
                r"\d\) Exchange", get_physical_plan(QUERIES[name](spark, sample_dir))
            )
        )
        == shuffles
    )


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(QUERIES["silver_dedup"](spark, sample_dir))
    assert "row_number(), 1, Partial" in plan


def test_gold_scan_prunes_unused_columns(spark, sample_dir):
    read_schema = re.search(
        "ReadSchema: .*",
        get_physical_plan(QUERIES["gold_fleet_minute"](spark, sample_dir)),
    )[0]
    assert re.findall(r"[<,](\w+):", read_schema) == [
        "event_ts",
        "battery_percent",
        "speed_mph",
    ]


def test_saved_charts_read_materialized_gold(spark, sample_dir):
    assert "telemetry_silver" not in get_physical_plan(
        QUERIES["saved_charts_refresh"](spark, sample_dir)
    )


def test_only_colliding_ids_are_counted_exactly(spark, sample_dir):
    plan = get_physical_plan(QUERIES["event_id_collisions"](spark, sample_dir))
    assert plan.index("Expand") < plan.index("LeftSemi")
