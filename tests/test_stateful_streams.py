"""Tests that stateful streams are consistent across micro-batch splits, restarts and replays."""

import random
from functools import partial

import pytest

from tests.awkward import generate_edge_case_silver, build_edge_case_tables
from tests.support import (
    FileStreamHarness,
    assert_same_rows,
    at,
    make_event,
    group_rows,
    collect_sorted,
    rows,
    run_sql,
    write_tables,
)
from voltlake import schemas
from voltlake.functions.times import DAY
from voltlake.plans import live
from voltlake.plans.catalog import load_expected_sql
from voltlake.streaming import aggregates
from voltlake.streaming.battery_alerts import BATTERY_ALERTS_SCHEMA, BatteryAlertStream
from voltlake.streaming.outage_alerts import outage_alert_table, start_outage_alerts
from voltlake.streaming.running import AVAILABLE_NOW
from voltlake.streaming.trips import start_trips, trip_table
from voltlake.streaming.vehicle_windows import VehicleWindowStream


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def bind_sink_paths(feed, start_query):
    return partial(start_query, path=feed.output, checkpoint=feed.checkpoint)


def run_batch(feed, start_query, records):
    feed.add(records)
    start_query(feed.stream(), every=AVAILABLE_NOW).awaitTermination()


def run_with_restarts(feed, start_query, records):
    """Stream the records in three micro-batches, stopping after each and replaying the second."""
    batch_size = len(records) // 3
    run_batch(feed, start_query, records[:batch_size])
    run_batch(feed, start_query, records[batch_size : 2 * batch_size])
    feed.forget_last_commit()
    run_batch(feed, start_query, records[2 * batch_size :])


def in_arrival_order(events):
    return sorted(events, key=lambda row: row["ingest_ts"] or at(-DAY))


def shuffled(events):
    return random.Random(1).sample(events, len(events))


def assert_fleet_windows(actual, data_dir):
    expected = run_sql(data_dir, load_expected_sql("gold_fleet_window"))
    counts = [
        collect_sorted(result, "window_start", "total_vehicles")
        for result in (actual, expected)
    ]
    assert all(
        abs(approx - exact) <= 0.1 * exact for (_, approx), (_, exact) in zip(*counts)
    )
    assert_same_rows(
        *(
            [row | {"total_vehicles": 0} for row in rows(result)]
            for result in (actual, expected)
        )
    )


def test_fleet_windows_match_reference_sql(spark, data_dir):
    assert_fleet_windows(live.stream_gold_fleet_window(spark, data_dir), data_dir)


def test_fleet_windows_recover_from_restarts(spark, feed, awkward_dir):
    run_with_restarts(
        feed,
        bind_sink_paths(feed, aggregates.start_fleet_windows),
        generate_edge_case_silver(),
    )
    assert_fleet_windows(
        aggregates.fleet_window_table(spark, feed.output).read(), awkward_dir
    )


@pytest.mark.parametrize(
    ("name", "start", "table", "arrange"),
    [
        (
            "stream_latest_state",
            aggregates.start_latest_state,
            aggregates.latest_state_table,
            list,
        ),
        ("stream_trips", start_trips, trip_table, list),
        (
            "stream_outage_alerts",
            start_outage_alerts,
            outage_alert_table,
            in_arrival_order,
        ),
        ("stream_outage_alerts", start_outage_alerts, outage_alert_table, shuffled),
    ],
)
def test_sink_tables_recover_from_restarts(
    spark, feed, awkward_dir, name, start, table, arrange
):
    run_with_restarts(
        feed, bind_sink_paths(feed, start), arrange(generate_edge_case_silver())
    )
    assert_same_rows(
        table(spark, feed.output).read(), run_sql(awkward_dir, load_expected_sql(name))
    )


def test_ingest_health_recovers_from_restarts(spark, tmp_path, awkward_dir):
    feed = FileStreamHarness(spark, tmp_path, schemas.TOPIC_SCHEMA)
    run_with_restarts(
        feed,
        bind_sink_paths(feed, aggregates.start_ingest_health),
        build_edge_case_tables()["topic"],
    )
    actual = aggregates.ingest_health_table(spark, feed.output).read()
    assert_same_rows(
        actual, run_sql(awkward_dir, load_expected_sql("stream_ingest_health"))
    )


def test_late_readings_merge_multi_day_trips(spark, feed):
    start_query = bind_sink_paths(feed, start_trips)
    moving_events = [
        make_event(seconds, speed=1.0) for seconds in range(DAY - 600, 4 * DAY, 300)
    ]
    late_events = [moving_events.pop(2), moving_events.pop(400)]
    run_batch(feed, start_query, moving_events)
    assert len(rows(trip_table(spark, feed.output).read())) == 3
    for late_event in late_events:
        run_batch(feed, start_query, [late_event])
    trips = collect_sorted(
        trip_table(spark, feed.output).read(), "trip_start", "trip_end", "event_count"
    )
    assert trips == [(at(DAY - 600), at(4 * DAY - 300), len(moving_events) + 2)]


def test_outage_alert_opens_during_gap_and_closes_when_readings_resume(spark, feed):
    def ingest_and_get_alerts(*events):
        run_batch(feed, bind_sink_paths(feed, start_outage_alerts), list(events))
        alerts = outage_alert_table(spark, feed.output).read()
        return collect_sorted(alerts, *alerts.columns)

    assert ingest_and_get_alerts(make_event(0, "a"), make_event(600, "b")) == []
    assert ingest_and_get_alerts(make_event(601, "b")) == [("a", at(0), at(600), None)]
    assert ingest_and_get_alerts(make_event(700, "a")) == [
        ("a", at(0), at(600), at(700))
    ]
    assert ingest_and_get_alerts(make_event(-900, "a"), make_event(100, "a")) == [
        ("a", at(-900), at(-300), at(0))
    ]


@pytest.mark.parametrize("arrange", [in_arrival_order, shuffled])
def test_vehicle_windows_account_for_every_row_in_any_order(
    spark, feed, awkward_dir, arrange
):
    events = generate_edge_case_silver()
    stream = VehicleWindowStream(spark, feed.output, feed.side, feed.checkpoint)
    run_with_restarts(feed, stream.start, arrange(events))
    stream.close()
    stream.close()
    windows = rows(stream.windows())
    assert_same_rows(
        windows, run_sql(awkward_dir, load_expected_sql("stream_gold_vehicle_window"))
    )
    aggregated_count = sum(window["total_events"] for window in windows)
    assert aggregated_count + stream.late_rows().count() == sum(
        row["event_ts"] is not None for row in events
    )
    with pytest.raises(RuntimeError, match="ended"):
        stream.start(feed.stream(), AVAILABLE_NOW)


def test_windows_emit_on_ingest_watermark_and_lateness_uses_row_ingest_time(
    spark, feed
):
    stream = VehicleWindowStream(
        spark, feed.output, feed.side, feed.checkpoint, lateness_seconds=30
    )
    run_batch(
        feed, stream.start, [make_event(0), make_event(400 * DAY, ingest_ts=at(90))]
    )
    assert rows(stream.windows()) == []
    run_batch(
        feed,
        stream.start,
        [make_event(1, ingest_ts=at(90)), make_event(2, ingest_ts=at(91))],
    )
    assert collect_sorted(stream.windows(), "window_start", "total_events") == [
        (at(0), 2)
    ]
    run_batch(feed, stream.start, [make_event(3), make_event(4, ingest_ts=None)])
    assert collect_sorted(stream.windows(), "window_start", "total_events") == [
        (at(0), 4)
    ]
    assert collect_sorted(stream.late_rows(), "event_ts") == [(at(2),)]


def expected_battery_alerts(data_dir):
    alerts = []
    readings = run_sql(data_dir, "FROM ${readings} ORDER BY event_ts")
    for (vehicle_id,), history in group_rows(readings, "vehicle_id").items():
        alert = None
        for reading in history:
            event_ts = reading["event_ts"]
            battery = reading["battery_percent"]
            if alert is None and battery < 20:
                alert = dict(
                    zip(
                        BATTERY_ALERTS_SCHEMA.names,
                        (vehicle_id, event_ts, battery, None, battery),
                    )
                )
                alerts.append(alert)
            elif alert and battery >= 30:
                alert["closed_ts"], alert = event_ts, None
            elif alert:
                alert["lowest_percent"] = min(alert["lowest_percent"], battery)
    return alerts


def test_battery_alerts_match_reference_implementation(spark, sample_dir):
    assert_same_rows(
        live.stream_low_battery_alerts(spark, sample_dir),
        expected_battery_alerts(sample_dir),
    )


def test_battery_alerts_recover_from_restarts(spark, feed, awkward_dir):
    stream = BatteryAlertStream(spark, feed.output, feed.checkpoint)
    run_with_restarts(feed, stream.start, generate_edge_case_silver())
    assert_same_rows(stream.alerts(), expected_battery_alerts(awkward_dir))


def test_late_readings_split_and_merge_battery_alerts(spark, feed):
    stream = BatteryAlertStream(spark, feed.output, feed.checkpoint)

    def ingest_and_get_alerts(*events):
        run_batch(feed, stream.start, list(events))
        return collect_sorted(
            stream.alerts(), "vehicle_id", "opened_ts", "closed_ts", "lowest_percent"
        )

    history = [
        make_event(0, battery=19),
        make_event(2 * DAY, battery=5),
        make_event(3 * DAY, battery=30),
    ]
    merged_alert = ("a", at(0), at(3 * DAY), 5)
    unrelated_alert = ("b", at(9), None, 1)
    assert ingest_and_get_alerts(*history, make_event(9, "b", battery=1)) == [
        merged_alert,
        unrelated_alert,
    ]
    split_alerts = [("a", at(0), at(DAY), 19), ("a", at(2 * DAY), at(3 * DAY), 5)]
    assert ingest_and_get_alerts(make_event(DAY, battery=80)) == [
        *split_alerts,
        unrelated_alert,
    ]
    assert ingest_and_get_alerts(make_event(DAY, battery=29)) == [
        merged_alert,
        unrelated_alert,
    ]


def test_multi_day_battery_alerts_are_order_independent(spark, feed, tmp_path):
    rng = random.Random(2)
    events = [
        make_event(rng.randrange(12) * DAY + rng.randrange(2), vehicle_id, battery)
        for vehicle_id in "abcdefgh"
        for battery in rng.choices([5, 10, 25, 40, 40], k=14)
    ]
    stream = BatteryAlertStream(spark, feed.output, feed.checkpoint)
    shuffled_events = shuffled(events)
    for batch in (shuffled_events[:90], shuffled_events[90:101], shuffled_events[101:]):
        run_batch(feed, stream.start, batch)
    expected = expected_battery_alerts(write_tables(tmp_path, silver=events))
    assert_same_rows(stream.alerts(), expected)


def test_incremental_battery_batch_skips_old_partitions(spark, feed, files_read):
    stream = BatteryAlertStream(spark, feed.output, feed.checkpoint)
    history = [
        make_event(day * DAY + i, battery=10 + 30 * i)
        for day in range(8)
        for i in (0, 1)
    ]
    run_batch(feed, stream.start, history)
    files_read.clear()
    run_batch(feed, stream.start, [make_event(8 * DAY, battery=3)])
    partition_paths = [path for path in files_read if "event_date=" in path]
    assert partition_paths and all(
        "2026-03-09" in path or "2026-03-10" in path for path in partition_paths
    )
    assert stream.alerts().count() == 9
