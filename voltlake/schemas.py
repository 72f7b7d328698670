"""Explicit schemas for every layer. The lake never relies on schema inference."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the named, nullable ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


TOPIC_SCHEMA = build_schema(
    msg_offset=LONG,
    msg_partition=LONG,
    topic=STRING,
    msg_ts=TIMESTAMP,
    msg_ts_type=INT,
    msg_key=BINARY,
    msg_value=BINARY,
)

ENVELOPE_SCHEMA = build_schema(
    event_id=STRING,
    vehicle_id=STRING,
    event_time=STRING,
    ingest_time=STRING,
    source=STRING,
)
PAYLOAD_SCHEMA = build_schema(
    battery_percent=INT, speed_mph=DOUBLE, odometer_miles=DOUBLE
)
BRONZE_SCHEMA = build_schema(ENVELOPE_SCHEMA, payload=PAYLOAD_SCHEMA)

_READING_TYPES = (INT, LONG, DOUBLE, ArrayType(INT), ArrayType(LONG), ArrayType(DOUBLE))
_SILVER_TIMESTAMP_COLUMNS = ("event_ts", "ingest_ts")


def extend_message_schema(
    string_fields: Sequence[str] = (), payload_fields: StructType | None = None
) -> StructType:
    """Extend the message schema with string envelope fields and numeric or numeric-array payload fields."""
    envelope_schema = build_schema(
        ENVELOPE_SCHEMA, *(build_schema(**{name: STRING}) for name in string_fields)
    )
    payload_schema = build_schema(PAYLOAD_SCHEMA, payload_fields or build_schema())
    if invalid_fields := [
        field.name for field in payload_schema if field.dataType not in _READING_TYPES
    ]:
        raise ValueError(
            f"readings must be numbers or lists of numbers, unlike {invalid_fields}"
        )
    names = [
        name.lower()
        for name in (
            *envelope_schema.names,
            *payload_schema.names,
            "payload",
            *_SILVER_TIMESTAMP_COLUMNS,
        )
    ]
    if len(set(names)) < len(names):
        raise ValueError(
            "a new field needs a name that neither Bronze nor Silver has yet"
        )
    return build_schema(envelope_schema, payload=payload_schema)


SILVER_SCHEMA = build_schema(
    build_schema(
        event_id=STRING,
        vehicle_id=STRING,
        source=STRING,
        event_ts=TIMESTAMP,
        ingest_ts=TIMESTAMP,
    ),
    PAYLOAD_SCHEMA,
)

VEHICLE_MINUTES_SCHEMA = build_schema(
    vehicle_id=STRING,
    minute_ts=TIMESTAMP,
    avg_speed_mph=DOUBLE,
    max_speed_mph=DOUBLE,
    min_battery_percent=INT,
    event_count=LONG,
)
FLEET_MINUTES_SCHEMA = build_schema(
    minute_ts=TIMESTAMP,
    avg_speed_mph_fleet=DOUBLE,
    min_battery_percent_fleet=INT,
    total_events=LONG,
)

_WINDOW_SCHEMA = build_schema(window_start=TIMESTAMP, window_end=TIMESTAMP)
_WINDOW_MEASURES_SCHEMA = build_schema(
    avg_battery_level=DOUBLE, avg_speed=DOUBLE, total_events=LONG
)
VEHICLE_WINDOWS_SCHEMA = build_schema(
    build_schema(vin=STRING), _WINDOW_SCHEMA, _WINDOW_MEASURES_SCHEMA
)
FLEET_WINDOWS_SCHEMA = build_schema(
    _WINDOW_SCHEMA, build_schema(total_vehicles=LONG), _WINDOW_MEASURES_SCHEMA
)

SAVED_CHARTS_SCHEMA = build_schema(
    chart_id=LONG,
    chart_name=STRING,
    time_grain=STRING,
    metric_aggregate=STRING,
    metric_column=STRING,
    by_vehicle=BOOLEAN,
    vehicle_ids=ArrayType(STRING),
    time_from=TIMESTAMP,
    time_to=TIMESTAMP,
    order_desc=BOOLEAN,
    row_limit=INT,
)
