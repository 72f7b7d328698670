"""Tests for the generic chart query and validation of saved chart definitions."""

import pytest

from tests.support import (
    at,
    make_event,
    create_dataframe,
    collect_sorted,
    get_physical_plan,
    rows,
)
from voltlake import schemas
from voltlake.operators import saved_charts
from voltlake.operators.gold import (
    filter_latest_minutes,
    filter_minute_range,
    aggregate_vehicle_minutes,
)


@pytest.fixture(scope="module")
def silver(spark):
    events = [
        make_event(0, "a", speed=10.0),
        make_event(1, "a", speed=20.0),
        make_event(60, "a", speed=45.0),
    ]
    return create_dataframe(
        spark,
        [
            *events,
            make_event(61, "b", battery=9),
            make_event(3600, None),
            make_event(None, "b"),
        ],
    )


def test_range_filter_selects_whole_minutes(silver):
    assert collect_sorted(
        filter_minute_range(silver, at(0.5), at(60.5)), "event_ts"
    ) == [(at(60),), (at(61),)]
    assert len(rows(filter_minute_range(silver, None, at(60)))) == 2
    assert len(rows(filter_minute_range(silver, None, None))) == 6


def test_latest_minutes_include_null_minute_when_limit_allows(silver):
    assert collect_sorted(filter_latest_minutes(silver, 2), "event_ts") == [
        (at(60),),
        (at(61),),
        (at(3600),),
    ]
    assert len(rows(filter_latest_minutes(silver, 4))) == 6


def test_reports_invalid_definitions_and_evaluates_valid_ones(spark, silver, caplog):
    charts = [
        {"chart_id": 1, "metric_aggregate": "COUNT"},
        {
            "chart_id": 2,
            "metric_aggregate": "AVG",
            "metric_column": "avg_battery_level",
        },
        {"chart_id": 3},
    ]
    definitions_df = create_dataframe(spark, charts, schemas.SAVED_CHARTS_SCHEMA)
    points_df = saved_charts.evaluate_charts(
        aggregate_vehicle_minutes(silver), definitions_df
    )
    assert collect_sorted(points_df, "chart_id", "metric_value") == [(1, 5.0)]
    assert dict(
        collect_sorted(
            saved_charts.find_invalid_definitions(definitions_df),
            "chart_id",
            "problems",
        )
    ) == {
        2: ["unknown column 'avg_battery_level'"],
        3: ["missing aggregate", "missing column"],
    }
    saved_charts.log_invalid_definitions(definitions_df)
    assert "chart 2" in caplog.text and "chart 3" in caplog.text


def test_chart_without_limit_skips_sort_and_supports_partial_hours(spark, silver):
    per_vehicle_chart = {
        "metric_aggregate": "COUNT",
        "by_vehicle": True,
        "time_grain": "PT1H",
    }
    charts = [
        per_vehicle_chart | {"chart_id": 1, "time_from": at(30), "time_to": at(3600)}
    ]
    definitions_df = create_dataframe(spark, charts, schemas.SAVED_CHARTS_SCHEMA)
    points_df = saved_charts.evaluate_charts(
        aggregate_vehicle_minutes(silver), definitions_df
    )
    assert collect_sorted(points_df, "bucket_ts", "vehicle_id", "metric_value") == [
        (at(0), "a", 1.0),
        (at(0), "b", 1.0),
    ]
    assert "Window" not in get_physical_plan(points_df)


def test_evaluates_thousands_of_charts_in_one_query(spark, silver):
    charts = [
        {"chart_id": seconds, "metric_aggregate": "COUNT", "time_to": at(seconds)}
        for seconds in range(4000)
    ]
    points_df = saved_charts.evaluate_charts(
        aggregate_vehicle_minutes(silver),
        create_dataframe(spark, charts, schemas.SAVED_CHARTS_SCHEMA),
    )
    expected = [
        (end, sum(start < end for start in (0, 60, 60, 3600))) for end in range(1, 4000)
    ]
    assert collect_sorted(points_df, "chart_id", "metric_value") == expected
