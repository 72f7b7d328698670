"""Small edge-case tables: nulls, duplicates, ties, clock skew and boundary values."""

import random
from datetime import UTC, datetime, timedelta

from tests.support import MONDAY, as_bronze, make_topic_rows, at, make_event
from voltlake.functions.times import DAY, HOUR

VEHICLES = [
    "veh-5bd1e995",
    "veh-fa096346",
    "VEH-FA096346",
    "",
    " ",
    "車両",
    "🚗" * 50,
    "v" * 51,
    None,
]
SOURCES = ["modem", "modem", "poll", "Poll", "", None]
EVENT_GAPS = [
    1e-6,
    10,
    10,
    10,
    10,
    30,
    60,
    60,
    299.999999,
    300,
    300.000001,
    600,
    900,
    960,
    HOUR,
]
INGEST_DELAYS = [0, 0, 0, 1.5, 300, 600, 660, 660.000001, -300, -300.000001, DAY]
SESSION_STARTS = [
    -600,
    3 * DAY + 6 * HOUR,
    7 * DAY - 900,
    8.5 * DAY - 600,
    10 * DAY - 300,
    14.5 * DAY - 900,
]

# Synthetic messages covering every known kind of malformed input on the topic.
MALFORMED_MESSAGES = [
    None,
    b"",
    b"\x9c\xff",
    b'{"source": "\xff"}',
    " ",
    "gateway fault",
    "{}",
    "[]",
    "null",
    "503",
    '"ping"',
    '[{"event_id": "in a list"}]',
    '{"event_id": "cut", "payload": {"battery_percent": 5, "speed_mph": 1',
    '{"event_id": "followed"} by text',
    '{"event_id": 7, "Vehicle_ID": "misspelt", "payload": null}',
    '{"payload": "{\\"battery_percent\\": 5}"}',
    '{"payload": {}}',
    '{"payload": {"battery_percent": 80.0, "speed_mph": 1}}',
    '{"payload": {"battery_percent": "80", "speed_mph": 1}}',
    '{"payload": {"battery_percent": 4294967295, "speed_mph": 1}}',
    '{"payload": {"battery_percent": 8, "speed_mph": false, "tire_psi": [41]}}',
    '{"p\\u0061yload": {"battery_percent": 8, "speed_mph": 1e1, "odometer_miles": "9"}, "": 1}',
]


def _generate_session(rng, vehicle_id, start):
    """Yield driving, charging, idle and frozen-sensor events, with gaps at boundary values."""
    now = start
    battery = 35
    speed = 0.0
    odometer = 1000.0
    mode = "drive"
    for _ in range(30):
        if rng.random() < 0.15:
            mode = rng.choice(["drive", "charge", "idle", "frozen"])
        if mode == "drive":
            speed = rng.choice([0.0, 12.5, 50.0, 71.25, 200.0, 255.0])
            battery = max(battery - rng.randint(0, 6), 0)
            odometer += rng.choice([0.0, 0.25, 1.0, 40.0])
        else:
            speed = 30.0 if mode == "frozen" else 0.0
            battery = min(battery + (rng.randint(0, 5) if mode == "charge" else 0), 100)
        reported_odometer = (
            odometer if rng.random() < 0.9 else rng.choice([None, 0.0, -1.0])
        )
        yield make_event(
            now,
            vehicle_id,
            battery,
            speed,
            reported_odometer,
            event_id=f"evt-{int(now) // 20}",
            source=rng.choice(SOURCES),
            ingest_ts=at(now + rng.choice(INGEST_DELAYS)),
        )
        now += rng.choice(EVENT_GAPS)


def generate_edge_case_silver(seed=7):
    rng = random.Random(seed)
    base_rows = [
        row
        for vehicle_id in VEHICLES
        for start in SESSION_STARTS
        for row in _generate_session(rng, vehicle_id, start)
    ]
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    overrides = [
        {},
        {},
        {"battery_percent": 19},
        {"battery_percent": 100, "speed_mph": 3.0},
        {"odometer_miles": None, "speed_mph": 99.0},
        {"source": None, "vehicle_id": None},
        {"event_id": None},
        {"event_ts": None},
        {"ingest_ts": None},
        {"ingest_ts": at(14.5 * DAY)},
        {"event_ts": epoch},
        {"event_ts": epoch - timedelta(microseconds=1)},
        {"event_ts": MONDAY + timedelta(days=400)},
    ]
    redelivered_rows = [
        rng.choice(base_rows) | rng.choice(overrides) for _ in range(400)
    ]
    return rng.sample(
        base_rows + redelivered_rows, len(base_rows) + len(redelivered_rows)
    )


def _build_bronze_rows(silver):
    overrides = [
        {"payload": None},
        {"payload": {}},
        {"payload": {"battery_percent": -1, "speed_mph": -1.0}},
        {"payload": {"battery_percent": 101}},
        {"payload": {"battery_percent": 0}},
        {"payload": {"battery_percent": 100, "speed_mph": -0.1}},
        {"payload": {"battery_percent": 100, "speed_mph": float("nan")}},
        {"event_time": " 2026-03-08 02:30:00 ", "ingest_time": "2026-03-08"},
        {
            "event_time": "2026-03-08T02:30:00.5-07:00",
            "ingest_time": "2026-02-30T00:00:00Z",
        },
        {"event_time": "1773684926305", "ingest_time": ""},
        dict.fromkeys(as_bronze(make_event())),
    ]
    edge_case_rows = [
        as_bronze(row, **override) for row, override in zip(silver, overrides * 3)
    ]
    return [as_bronze(row) for row in silver[:600]] + edge_case_rows


def _build_saved_charts():
    defaults = {
        "metric_aggregate": "SUM",
        "metric_column": "event_count",
        "time_grain": "PT1M",
    }
    overrides = [
        {"row_limit": 7},
        {"row_limit": 40, "by_vehicle": True, "order_desc": False},
        {"row_limit": 0, "time_grain": "P1D"},
        {"row_limit": -1, "time_grain": None, "by_vehicle": True},
        {"metric_aggregate": "COUNT", "metric_column": None, "time_grain": None},
        {
            "metric_aggregate": "AVG",
            "metric_column": "avg_speed_mph",
            "time_grain": "PT1H",
        },
        {
            "metric_aggregate": "MIN",
            "metric_column": "min_battery_percent",
            "time_to": at(30),
        },
        {
            "metric_aggregate": "MAX",
            "metric_column": "max_speed_mph",
            "vehicle_ids": ["", None, ""],
        },
        {"vehicle_ids": [None], "time_grain": None},
        {"vehicle_ids": [], "time_from": at(DAY), "time_to": at(0)},
        {"time_grain": "P1W"},
        {"metric_aggregate": "sum"},
        {"metric_aggregate": None},
        {"metric_column": None},
        {"metric_column": "vehicle_id"},
    ]
    return [
        defaults | {"chart_id": 2**40 + i} | override
        for i, override in enumerate(overrides)
    ]


def build_edge_case_tables():
    bronze = _build_bronze_rows(generate_edge_case_silver(seed=8))
    topic = [
        *make_topic_rows(bronze[:300], first_offset=2**32 - 100),
        *make_topic_rows(MALFORMED_MESSAGES, first_offset=2**33),
        *make_topic_rows(bronze[300:580], partition=1),
        *make_topic_rows(bronze[600:606], first_offset=281, partition=1),
    ]
    return {
        "silver": generate_edge_case_silver(),
        "bronze": bronze,
        "topic": topic,
        "saved_charts": _build_saved_charts(),
    }
