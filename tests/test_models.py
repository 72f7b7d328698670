"""Test the models against exact fits, expected invariants and unlabelled injected faults."""

import random
import uuid
from collections import Counter
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_event,
    create_dataframe,
    group_rows,
    collect_sorted,
    rows,
    run_sql,
)
from voltlake.functions.times import DAY, HOUR
from voltlake.models import low_battery
from voltlake.models.battery_use import fit_battery_use
from voltlake.models.forecast import forecast_events
from voltlake.models.outage_or_sleep import classify_gaps
from voltlake.models.reading_anomalies import score_readings
from voltlake.models.usage_clusters import FEATURE_COLUMNS, cluster_vehicles
from voltlake.plans import fleet
from voltlake.sources.tables import SILVER


def test_battery_use_matches_least_squares_on_all_steps(spark, data_dir):
    steps = run_sql(
        data_dir,
        """SELECT vehicle_id, battery_drop, seconds_apart / 3600 AS h,
                  (speed_mph + speed_before) / 2 AS v, [h, h * v, h * v ** 3] AS terms
           FROM ${reading_pairs}
           WHERE seconds_apart <= 300 AND least(speed_mph, speed_before) > 0
             AND greatest(speed_mph, speed_before) <= 200""",
    )
    coefficients = np.linalg.lstsq(
        [step["terms"] for step in steps], [step["battery_drop"] for step in steps]
    )[0]
    expected = [
        {
            "vehicle_id": vehicle,
            "step_count": len(vehicle_steps),
            "percent_used": sum(step["battery_drop"] for step in vehicle_steps),
            "percent_expected": float(
                sum(coefficients @ step["terms"] for step in vehicle_steps)
            ),
        }
        for (vehicle,), vehicle_steps in group_rows(steps, "vehicle_id").items()
    ]
    model, result_df = fit_battery_use(SILVER.read(spark, data_dir))
    assert astuple(model) == pytest.approx(coefficients)
    assert_same_rows(result_df, expected)


def test_battery_use_handles_constant_speed(spark):
    _, result_df = fit_battery_use(
        create_dataframe(
            spark,
            [
                make_event(60 * minute, battery=90 - minute, speed=40.0)
                for minute in range(9)
            ],
        )
    )
    assert collect_sorted(result_df, "percent_used", "percent_expected") == [
        (8, pytest.approx(8))
    ]


def test_forecast_error_is_within_tolerance_of_baseline(spark, large_dir):
    event_hours = run_sql(
        large_dir, "SELECT date_trunc('hour', event_ts) AS hour FROM telemetry_silver"
    )
    counts = Counter(row["hour"] for row in event_hours)
    forecast_rows = sorted(
        rows(fleet.fleet_events_forecast(spark, large_dir)),
        key=lambda row: row["hour_ts"],
    )
    for hour, row in zip(range(8, 18), forecast_rows, strict=True):
        assert row["hour_ts"] == at(14 * DAY + hour * HOUR)
        assert row["actual_events"] == counts[row["hour_ts"]]
        assert row["baseline_events"] == pytest.approx(
            np.mean([counts[at(day * DAY + hour * HOUR)] for day in range(14)])
        )
        assert 0 <= row["lower_events"] <= row["forecast_events"] <= row["upper_events"]

    def sum_absolute_errors(column):
        return sum(abs(row[column] - row["actual_events"]) for row in forecast_rows)

    assert sum_absolute_errors("forecast_events") <= 1.5 * sum_absolute_errors(
        "baseline_events"
    )
    assert (
        sum(
            row["lower_events"] <= row["actual_events"] <= row["upper_events"]
            for row in forecast_rows
        )
        >= 6
    )


def test_forecast_ignores_events_outside_training_window(spark):
    history = [
        make_event(hour * HOUR) for hour in range(9 * 24) for _ in range(hour % 7)
    ]
    out_of_window = [make_event(-1), make_event(9 * DAY), make_event(None)] * 50
    forecasts = [
        forecast_events(create_dataframe(spark, events), at(0), at(9 * DAY))
        for events in (history, history + out_of_window)
    ]
    assert_same_rows(*(forecast_df.drop("actual_events") for forecast_df in forecasts))


def test_clusters_converge_and_are_no_worse_than_equal_size_groups(spark, data_dir):
    result_df = fleet.vehicle_usage_clusters(spark, data_dir)
    features_sql = """SELECT vehicle_id, avg((speed_mph > 0)::INT) AS moving_share,
                         avg((speed_mph > 50)::INT) AS fast_share,
                         avg((hour(event_ts) NOT BETWEEN 6 AND 19)::INT) AS night_share
                  FROM ${attributable_rows} GROUP BY ALL"""
    assert_same_rows(result_df.drop("cluster_id"), run_sql(data_dir, features_sql))

    vehicles = sorted(
        rows(result_df), key=lambda row: (row["moving_share"], row["vehicle_id"])
    )
    points = np.array([[row[name] for name in FEATURE_COLUMNS] for row in vehicles])
    labels = np.array([row["cluster_id"] for row in vehicles])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    baseline_inertia = sum(
        len(group) * group.var(axis=0).sum() for group in np.array_split(points, 4)
    )
    assert distances[np.arange(len(points)), labels].sum() <= baseline_inertia + 1e-12


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_assigns_one_cluster_per_distinct_feature_vector(spark, kinds):
    parked_events = [make_event(12 * HOUR, f"parked-{index}") for index in range(20)]
    other_events = [
        make_event(0, "night"),
        make_event(12 * HOUR, "slow", speed=9.0),
        make_event(12 * HOUR, "fast", speed=60.0),
    ]
    actual = collect_sorted(
        cluster_vehicles(
            create_dataframe(spark, parked_events + other_events[: kinds - 1])
        ),
        "cluster_id",
        *FEATURE_COLUMNS,
    )
    assert len(set(actual)) == len({cluster for cluster, *_ in actual}) == kinds


def test_clustering_at_iteration_limit_nearly_converges_or_raises(spark):
    moving_counts = [0] * 21 + [4] * 19
    silver_df = create_dataframe(
        spark,
        [
            make_event(
                12 * HOUR + second, f"v{index:02}", speed=9.0 * (second < moving_count)
            )
            for index, moving_count in enumerate(moving_counts)
            for second in range(4)
        ],
    )
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_vehicles(silver_df, clusters=2, max_iterations=1)
    result_df = cluster_vehicles(
        silver_df, clusters=2, settled_share=1.1, max_iterations=2
    )
    assert collect_sorted(result_df, "cluster_id") == [(0,)] * 21 + [(1,)] * 19


def area_under_curve(scores, labels):
    differences = scores[labels][:, None] - scores[~labels]
    return np.mean((np.sign(differences) + 1) / 2)


def test_risk_labels_use_next_24_hours(spark, data_dir):
    expected_sql = """
        WITH hours AS (
            SELECT vehicle_id, date_trunc('hour', event_ts) AS hour_ts,
                   min(battery_percent) AS min_battery_percent
            FROM ${attributable_rows} GROUP BY ALL
        )
        SELECT *, EXISTS (
            FROM telemetry_silver AS later
            WHERE later.vehicle_id = hours.vehicle_id AND battery_percent < 20
              AND event_ts >= hour_ts + INTERVAL 1 HOUR AND event_ts < hour_ts + INTERVAL 25 HOUR
        ) AS went_low
        FROM hours WHERE min_battery_percent >= 20 AND hour_ts >= '2026-03-11'"""
    assert_same_rows(
        fleet.low_battery_risk(spark, data_dir).drop("risk"),
        run_sql(data_dir, expected_sql),
    )


def test_risk_calibration_and_auc_on_holdout_hours(spark, large_dir):
    predictions = collect_sorted(
        fleet.low_battery_risk(spark, large_dir),
        "risk",
        "went_low",
        "min_battery_percent",
    )
    risk, went_low, battery = map(np.array, zip(*predictions))
    assert 0 <= risk.min() and risk.max() <= 1
    assert abs(risk.mean() - went_low.mean()) <= 0.1
    assert (
        area_under_curve(risk, went_low) >= area_under_curve(-battery, went_low) - 0.05
    )


def test_risk_scores_have_no_future_data_leakage(spark, sample_dir, tmp_path):
    def train_and_score(df):
        examples_df = low_battery.build_hourly_examples(df)
        model_path = str(tmp_path / uuid.uuid4().hex)
        low_battery.train_risk_model(examples_df, at(9 * DAY), model_path)
        scored_df = low_battery.score_risk(examples_df, at(8 * DAY), model_path)
        return rows(scored_df.filter(F.col("hour_ts") < at(9 * DAY)).drop("went_low"))

    silver_df = SILVER.read(spark, sample_dir)
    full_data_scores = train_and_score(silver_df)
    assert full_data_scores
    assert_same_rows(
        train_and_score(silver_df.filter(F.col("event_ts") < at(9 * DAY))),
        full_data_scores,
    )


def simulate_drive(rng, vehicle, mean_mph, percent_per_mile, units_per_mile):
    """Yield two hours of physically consistent readings at ten-second intervals."""
    speed, battery, odometer = mean_mph, 95.0, 5000.0
    for tick in range(720):
        yield make_event(
            10 * tick, vehicle, round(battery), round(speed, 1), round(odometer, 1)
        )
        prev_speed = speed
        speed = max(speed + 0.1 * (mean_mph - speed) + rng.gauss(0, 2), 1)
        miles = (prev_speed + speed) / 2 / 360
        battery = battery - percent_per_mile * miles
        odometer = odometer + units_per_mile * miles


def test_injected_faults_are_detected_and_attributed_to_correct_sensor(spark):
    rng = random.Random(4)
    van = list(simulate_drive(rng, "van", 20, 0.9, 1.0))
    coach = list(simulate_drive(rng, "coach", 75, 0.3, 1.609))
    faults = [
        (van[100], "speed", {"speed_mph": 75.0}),
        (van[200], "battery", {"battery_percent": 0}),
        (van[300], "odometer", {"odometer_miles": -1.0}),
        (coach[100], "speed", {"speed_mph": 655.35}),
        (coach[500], "battery", {"battery_percent": 100}),
        (coach[600], "odometer", {"odometer_miles": coach[600]["odometer_miles"] + 3}),
    ]
    for row, _, faulty_values in faults:
        row.update(faulty_values)
    benign_events = [
        van[5],
        make_event(None),
        make_event(0, None),
        make_event(0, "lone", odometer=None),
    ]
    scored_df = score_readings(create_dataframe(spark, van + coach + benign_events))
    assert scored_df.count() == 2 * 720 + 1
    expected = sorted(
        (row["vehicle_id"], row["event_ts"], sensor) for row, sensor, _ in faults
    )
    assert (
        collect_sorted(
            scored_df.filter("is_anomaly"), "vehicle_id", "event_ts", "suspect"
        )
        == expected
    )


def test_frozen_sensors_are_flagged_with_few_false_positives(spark, large_dir):
    frozen_sql = """
        SELECT vehicle_id, event_ts FROM ${readings} JOIN ${frozen_sensor_runs} USING (vehicle_id)
        WHERE event_ts BETWEEN run_start AND run_end"""
    expected = set(
        collect_sorted(run_sql(large_dir, frozen_sql), "vehicle_id", "event_ts")
    )
    scored_df = fleet.reading_anomaly_scores(spark, large_dir)
    flagged = set(
        collect_sorted(scored_df.filter("suspect = 'frozen'"), "vehicle_id", "event_ts")
    )
    assert len(flagged & expected) >= 0.8 * len(expected)
    assert len(flagged - expected) <= 0.001 * scored_df.count()


def test_injected_outages_are_distinguished_from_sleep_by_vehicle_schedule(spark):
    rng = random.Random(6)
    events = []
    outage_starts = set()
    for index in range(12):
        vehicle = f"shift-{index}"
        first_hour = 2 * index
        odometer = 100.0
        for day in range(14):
            outage_tick = rng.randrange(5, 40) if rng.random() < 0.3 else None
            # Each day has two six-hour shifts, a three-hour break and possibly a 2.5-hour outage.
            for tick in [*range(72), *range(108, 180)]:
                seconds = day * DAY + first_hour * HOUR + 300 * tick
                speed = 30.0 * (day % 2)
                speed *= tick not in (71, 179)
                if outage_tick is None or not outage_tick < tick <= outage_tick + 30:
                    events.append(
                        make_event(seconds, vehicle, speed=speed, odometer=odometer)
                    )
                if tick == outage_tick:
                    outage_starts.add((vehicle, at(seconds)))
                odometer += speed / 12
    gaps = [
        row
        for row in rows(classify_gaps(create_dataframe(spark, events)))
        if not row["proven_outage"]
    ]
    gaps_by_label = group_rows(
        [
            row | {"planted": (row["vehicle_id"], row["gap_start"]) in outage_starts}
            for row in gaps
        ],
        "planted",
    )
    assert len(gaps_by_label[(True,)]) >= 15
    assert (
        np.mean([row["verdict"] == "outage" for row in gaps_by_label[(True,)]]) >= 0.8
    )
    assert (
        np.mean([row["verdict"] == "sleep" for row in gaps_by_label[(False,)]]) >= 0.9
    )


def test_every_gap_has_valid_outage_probability(spark, data_dir):
    actual = rows(fleet.outage_or_sleep_model(spark, data_dir))
    columns = ("vehicle_id", "gap_start", "gap_end", "gap_seconds")
    assert collect_sorted(actual, *columns) == collect_sorted(
        run_sql(data_dir, "FROM ${telemetry_gaps}"), *columns
    )
    assert all(0 <= row["outage_probability"] <= 1 for row in actual)


def test_gaps_adjacent_to_invalid_timestamps_are_classified_as_clock_faults(spark):
    events = [make_event(seconds, speed=30.0) for seconds in (0, 10, 20, 1000, 1010)]
    events += [
        make_event(-20_000 * DAY, speed=30.0, ingest_ts=at(15)),
        make_event(8 * HOUR, speed=30.0, ingest_ts=at(16)),
        make_event(365 * DAY, speed=30.0, ingest_ts=None),
        make_event(366 * DAY, speed=30.0, ingest_ts=None),
    ]
    assert collect_sorted(
        classify_gaps(create_dataframe(spark, events)),
        "gap_end",
        "proven_outage",
        "verdict",
    ) == [
        (at(0), False, "clock_fault"),
        (at(1000), True, "outage"),
        *(
            (at(seconds), False, "clock_fault")
            for seconds in (8 * HOUR, 365 * DAY, 366 * DAY)
        ),
    ]
