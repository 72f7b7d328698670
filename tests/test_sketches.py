"""Test that sketch estimates stay within their documented error bounds."""

import math
import random

from tests.support import (
    at,
    make_event,
    create_dataframe,
    group_rows,
    collect_sorted,
    rows,
    run_sql,
)
from voltlake.operators import sketches
from voltlake.plans import monitoring

EXACT_ACTIVITY_SQL = """
    SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, event_ts) END AS period_start,
           count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicles,
           count(DISTINCT event_id) AS event_ids
    FROM (SELECT *, unnest(['hour', 'day', 'week', 'all']) AS grain FROM telemetry_silver)
    WHERE event_ts IS NOT NULL
    GROUP BY 1, 2
"""


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    result_df = monitoring.approx_active_vehicles(spark, data_dir)
    exact_rows = collect_sorted(
        run_sql(data_dir, EXACT_ACTIVITY_SQL), *result_df.columns
    )
    for estimated_row, exact_row in zip(
        collect_sorted(result_df, *result_df.columns), exact_rows, strict=True
    ):
        assert estimated_row[:3] == exact_row[:3]
        assert all(
            abs(estimate - count) <= max(3, 0.05 * count)
            for estimate, count in zip(estimated_row[3:], exact_row[3:])
        )


def test_duplicate_summaries_do_not_inflate_distinct_counts(spark):
    silver_df = create_dataframe(
        spark,
        [
            make_event(0, ""),
            make_event(1, "b"),
            make_event(4000, "b"),
            make_event(9000, None, event_id=None),
        ],
    )
    summaries_df = sketches.build_hourly_summaries(silver_df)
    result_df = sketches.estimate_distinct_by_period(
        summaries_df.union(summaries_df)
    ).filter("grain IN ('all', 'hour')")
    assert collect_sorted(
        result_df, "grain", "period_start", "row_count", "vehicles", "event_ids"
    ) == [
        ("all", None, 8, 2, 3),
        ("hour", at(0), 4, 2, 2),
        ("hour", at(3600), 2, 1, 1),
        ("hour", at(7200), 2, 0, 0),
    ]


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, data_dir):
    rows_by_day = group_rows(
        run_sql(
            data_dir,
            "SELECT event_ts::DATE AS day, * FROM telemetry_silver WHERE day NOTNULL",
        ),
        "day",
    )
    actual = rows(monitoring.approx_reading_quantiles(spark, data_dir))
    assert len(actual) == 12 * len(rows_by_day)
    for row in actual:
        values = [reading[row["measure"]] for reading in rows_by_day[(row["day"],)]]
        assert row["row_count"] == len(values) and row["estimate"] in values
        estimate, percentile = row["estimate"], row["percentile"]
        assert 100 * sum(value < estimate for value in values) <= (
            percentile + 0.5
        ) * len(values)
        assert 100 * sum(value <= estimate for value in values) >= (
            percentile - 0.5
        ) * len(values)


def test_nan_ranks_above_every_speed(spark):
    silver_df = create_dataframe(
        spark, [make_event(speed=speed) for speed in (math.nan, 3.0, 1.0, 2.0)]
    )
    median, p99 = collect_sorted(
        sketches.estimate_daily_quantiles(silver_df, ["speed_mph"], [50, 99]),
        "percentile",
        "estimate",
    )
    assert median == (50, 2.0) and math.isnan(p99[1])


def assert_heavy_hitters(result_df, exact_counts):
    heavy_hitters = {(row["day"], row["vehicle_id"]): row for row in rows(result_df)}
    for (day,), day_counts in group_rows(exact_counts, "day").items():
        total = sum(exact_row["sent"] for exact_row in day_counts)
        for exact_row in day_counts:
            if row := heavy_hitters.pop((day, exact_row["vehicle_id"]), None):
                assert exact_row["sent"] >= 0.015 * total and row["day_rows"] == total
                assert abs(row["estimated_rows"] - exact_row["sent"]) <= 0.005 * total
            else:
                assert exact_row["sent"] < 0.02 * total
    assert not heavy_hitters


def test_detects_heavy_hitter_vehicles(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT ingest_ts::DATE AS day, vehicle_id, count(*) AS sent FROM telemetry_silver
           WHERE day NOTNULL AND vehicle_id NOTNULL GROUP BY ALL""",
    )
    assert_heavy_hitters(
        monitoring.approx_chatty_vehicles(spark, data_dir), exact_counts
    )


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts_by_vehicle = {"loud": 10_000, "just in": 1000, "just out": 749}
    counts_by_vehicle |= {f"quiet-{index}": 1 for index in range(38_251)}
    events = [
        make_event(vehicle=vehicle)
        for vehicle, count in counts_by_vehicle.items()
        for _ in range(count)
    ]
    random.Random(1).shuffle(events)
    exact_counts = [
        {"day": at(0).date(), "vehicle_id": vehicle, "sent": count}
        for vehicle, count in counts_by_vehicle.items()
    ]
    assert_heavy_hitters(
        sketches.find_heavy_hitter_vehicles(create_dataframe(spark, events)),
        exact_counts,
    )
