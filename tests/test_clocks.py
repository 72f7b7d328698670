"""Tests for measuring and correcting injected clock skew and timestamp glitches."""

from datetime import UTC, datetime

from tests.support import at, make_event, create_dataframe, collect_sorted
from voltlake.functions.times import DAY, HOUR, MINUTE
from voltlake.operators.clocks import compute_clock_offsets, repair_clocks

# Ingest delays, in seconds, for readings taken ten seconds apart with a clock 45 seconds fast.
INGEST_DELAYS = [0, 3, 900, 0, 0]
FAST_CLOCK_EVENTS = [
    make_event(45 + 10 * n, "fast", ingest_ts=at(10 * n + delay))
    for n, delay in enumerate(INGEST_DELAYS)
]
CLOCK_GLITCH_EVENTS = [
    make_event(50, "fast", event_ts=datetime(1970, 1, 1, tzinfo=UTC)),
    make_event(60, "fast", event_ts=at(8 * HOUR)),
    make_event(70, "fast", event_ts=None),
]
OTHER_EVENTS = [
    make_event(0, "late", ingest_ts=at(3 * DAY)),
    *(
        make_event(9 + n, vehicle, ingest_ts=at(n))
        for n in range(3)
        for vehicle in (None, "")
    ),
    make_event(None, "untimed"),
]


def test_clock_offset_excludes_glitches(spark):
    offsets_df = compute_clock_offsets(
        create_dataframe(spark, FAST_CLOCK_EVENTS + CLOCK_GLITCH_EVENTS + OTHER_EVENTS)
    )
    assert collect_sorted(
        offsets_df, "vehicle_id", "ahead_rows", "glitch_rows", "lead_seconds"
    ) == [
        ("", 3, 0, 0),
        ("fast", 4, 2, 45),
        ("late", 0, 0, 0),
        ("untimed", 0, 0, 0),
    ]


def test_repair_restores_true_event_times(spark):
    resynced_events = [make_event(DAY + n, "fast") for n in range(3)]
    repaired_df = repair_clocks(
        create_dataframe(
            spark, FAST_CLOCK_EVENTS + CLOCK_GLITCH_EVENTS + resynced_events
        )
    )
    assert collect_sorted(repaired_df, "event_ts", "repair") == [
        *((at(seconds), "shifted") for seconds in (0, 10, 20, 30, 40)),
        *((at(seconds), "from_arrival") for seconds in (50, 60, 70)),
        *((row["event_ts"], None) for row in resynced_events),
    ]


def test_repair_ignores_late_events_missing_vehicle_ids_and_isolated_outliers(spark):
    events = [
        *OTHER_EVENTS,
        *(make_event(10 * n) for n in range(100)),
        make_event(50 * MINUTE, ingest_ts=at(0)),
    ]
    repaired_df = repair_clocks(create_dataframe(spark, events))
    assert collect_sorted(repaired_df, "vehicle_id", "event_ts") == collect_sorted(
        events, "vehicle_id", "event_ts"
    )
    assert set(collect_sorted(repaired_df, "repair")) == {(None,)}


def test_repair_corrects_large_constant_skew_and_preserves_intervals(spark):
    live_events = [
        make_event(8 * HOUR + 10 * n, "live", ingest_ts=at(10 * n)) for n in range(100)
    ]
    uploaded_events = [
        make_event(8 * HOUR + 10 * n, "uploaded", ingest_ts=at(990)) for n in range(100)
    ]
    repaired_df = repair_clocks(
        create_dataframe(
            spark, [*live_events, make_event(1000, "live"), *uploaded_events]
        )
    )
    assert collect_sorted(repaired_df, "vehicle_id", "event_ts", "repair") == [
        *(("live", at(10 * n), "shifted") for n in range(100)),
        ("live", at(1000), None),
        *(("uploaded", at(50 + 10 * n), "shifted") for n in range(100)),
    ]
