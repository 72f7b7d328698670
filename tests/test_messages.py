"""Test parsing, dead letters, schema drift and publishing against Python's JSON parser."""

import json
import math
import random
from collections import Counter

import pytest

from tests.awkward import MALFORMED_MESSAGES
from tests.support import (
    as_bronze,
    make_topic_rows,
    assert_same_rows,
    at,
    make_event,
    create_dataframe,
    rows,
)
from voltlake import schemas
from voltlake.jobs.quarantine import write_dead_letters
from voltlake.operators.cleaning import to_silver
from voltlake.operators.topic_audit import find_offset_gaps, detect_schema_drift
from voltlake.plans.layers import dead_letter_redrive, publish_events
from voltlake.sources.tables import SILVER, TOPIC

# Synthetic messages that lenient parsers handle incorrectly.
EDGE_CASE_MESSAGES = [
    "{'event_id': 'single quotes'}",
    '{"payload": {"speed_mph": NaN}}',
    '{"payload": {"battery_percent": 1, "speed_mph": "NaN"}}',
    '{"payload": {"battery_percent": 1,}, "event_id": "trailing comma"}',
    '{"event_id": "a"}, {"event_id": "b"}',
    '{"event_id": "a"}]',
    '{"event_id": "a"}] and more',
    '{"event_id": "a"}}',
    '{"event_id": "a"}],"closed":true}',
    '{"event_id": "a"},"end of text"',
    '{"event_id": "a"},{"_end_mark":1}]}',
    '{"event_id": "a", "_end_mark": "its own"}',
    '40, 42]}, "firmware": "cut at the front"}',
    '{"payload": {":5": 1, "a\\":7": [10, "x", 2.50], "speed_mph": 1.5.5}}',
    '{"payload": {":5": 1, "a\\":7": [10, "x", 2.50], "speed_mph": -12.5e-10}}',
    '{"event_id": "tab\t, "payload": {"battery_percent": 1}}',
    '{"source": "first", "source": "last",'
    ' "payload": {"battery_percent": 1, "battery_percent": "x"}}',
    '{"payload": {"speed_mph": "x", "speed_mph": 2, "battery_percent": -2147483648}}',
    '{"payload": {"battery_percent": 1}, "payload": 5}',
    '{"payload": 5, "payload": {"battery_percent": 1e2, "odometer_miles": 12345678901234567890}}',
    '{"source": "quote \\" and backslash \\\\", "vehicle_id": true, "payload": [{"speed_mph": 1}]}',
    '{"event_id": {"a":[1,"b"]}, "flaw": "x", "payload": {"battery_percent": "", "speed_mph": {}}}',
    json.dumps(
        {
            "note": 'long "text" ' * 9000,
            "payload": {"battery_percent": 2.5, "speed_mph": 3},
        }
    ),
]
UNPARSEABLE = object()


def generate_mutated_messages(count):
    """Yield copies of a valid message with random characters replaced, deleted or inserted."""
    rng = random.Random(3)
    valid_message = json.dumps(
        as_bronze(make_event(speed=2.5), event_time="t", ingest_time="u")
    )
    for _ in range(count):
        text = valid_message
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ .-e0\n'])
            text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
        yield text


@pytest.fixture(scope="module")
def messages():
    return make_topic_rows(
        [*MALFORMED_MESSAGES, *EDGE_CASE_MESSAGES, *generate_mutated_messages(4000)]
    )


def loaded(message):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            (message["msg_value"] or b"").decode(), parse_constant=reject_constant
        )
    except ValueError:
        return UNPARSEABLE


def cast_strict(name, value):
    if name == "battery_percent":
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    return float(value) if type(value) in (int, float) else None


def expected_event(document):
    def to_string(value):
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=",:")

    fields = document if isinstance(document, dict) else {}
    envelope = {
        name: to_string(fields.get(name)) for name in schemas.ENVELOPE_SCHEMA.names
    }
    if not isinstance(payload := fields.get("payload"), dict):
        return envelope | {"payload": None}
    return envelope | {
        "payload": {
            name: cast_strict(name, payload.get(name))
            for name in schemas.PAYLOAD_SCHEMA.names
        }
    }


def expected_reason(message):
    document = loaded(message)
    if not message["msg_value"]:
        return "empty"
    if document is UNPARSEABLE:
        return "malformed"
    if not isinstance(document, dict):
        return "not_object"
    payload = document.get("payload")
    if not isinstance(payload, dict):
        return None if payload is None else "wrong_type"
    non_null_fields = {
        name: payload[name]
        for name in schemas.PAYLOAD_SCHEMA.names
        if payload.get(name) is not None
    }
    return (
        "wrong_type"
        if any(cast_strict(*field) is None for field in non_null_fields.items())
        else None
    )


def test_schema_drift_matches_strict_parser(spark, messages):
    json_types = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    expected = Counter()
    for document in map(loaded, messages):
        if isinstance(document, dict):
            for scope, fields in (
                ("message", document),
                ("payload", document.get("payload")),
            ):
                if isinstance(fields, dict):
                    expected.update(
                        (scope, name, json_types.get(type(value), "number"))
                        for name, value in fields.items()
                    )
    actual = rows(
        detect_schema_drift(create_dataframe(spark, messages, schemas.TOPIC_SCHEMA))
    )
    assert {
        (row["scope"], row["field_name"], row["json_type"]): row["messages"]
        for row in actual
    } == expected


def test_dead_letters_preserve_raw_bytes(spark, tmp_path):
    invalid_messages = [
        message | {"msg_key": b"\x00\xff"}
        for message in make_topic_rows([b"\x9c\xff", b"", None])
    ]
    dead_letters_df = write_dead_letters(
        create_dataframe(spark, invalid_messages, schemas.TOPIC_SCHEMA),
        str(tmp_path / "letters"),
    )
    assert_same_rows(dead_letters_df.drop("reason"), invalid_messages)


def cast_lenient(name, value):
    try:
        number = cast_strict(
            "speed_mph", json.loads(value) if isinstance(value, str) else value
        )
    except ValueError:
        return None
    if number is None or math.isnan(number):
        return None
    return (
        cast_strict(name, math.floor(number + 0.5))
        if name == "battery_percent"
        else number
    )


def passes_silver_validation(bronze_row):
    battery, speed = map(
        (bronze_row["payload"] or {}).get, ("battery_percent", "speed_mph")
    )
    return None not in (battery, speed) and 0 <= battery <= 100 and speed >= 0


def expected_repaired_events(message):
    document = loaded(message)
    if expected_reason(message) is None or passes_silver_validation(
        expected_event(document)
    ):
        return
    for item in document if isinstance(document, list) else [document]:
        payload = item.get("payload") if isinstance(item, dict) else None
        if isinstance(payload, str):
            payload = loaded({"msg_value": payload.encode()})
        if isinstance(payload, dict):
            readings = {
                name: cast_lenient(name, payload.get(name))
                for name in schemas.PAYLOAD_SCHEMA.names
            }
            if passes_silver_validation(
                repaired := expected_event(item) | {"payload": readings}
            ):
                yield repaired


def test_dead_letter_redrive_matches_lenient_parser(spark, data_dir):
    repaired = [
        event
        for message in rows(TOPIC.read(spark, data_dir))
        for event in expected_repaired_events(message)
    ]
    assert repaired
    expected_df = to_silver(create_dataframe(spark, repaired, schemas.BRONZE_SCHEMA))
    assert_same_rows(dead_letter_redrive(spark, data_dir), expected_df)


def test_published_messages_round_trip(spark, data_dir):
    published = rows(publish_events(spark, data_dir))
    documents = [json.loads(row.pop("message")) for row in published]
    assert all(list(document) == schemas.BRONZE_SCHEMA.names for document in documents)
    assert [
        {name: document[name] for name in schemas.ENVELOPE_SCHEMA.names}
        for document in documents
    ] == published

    expected = rows(SILVER.read(spark, data_dir))
    for row in expected:
        if row["event_id"] is None and (event_ts := row["event_ts"]):
            epoch_seconds = int(event_ts.replace(microsecond=0).timestamp())
            row["event_id"] = (
                f"evt-{epoch_seconds * 1000 + event_ts.microsecond // 1000}"
            )
    assert_same_rows(
        to_silver(create_dataframe(spark, documents, schemas.BRONZE_SCHEMA)), expected
    )
