"""Tests that timestamp parsing, formatting and bucketing ignore the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from tests.support import create_dataframe, rows
from voltlake.functions import times
from voltlake.schemas import TIMESTAMP, STRING, build_schema


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def evaluate(spark, values, data_type, expression):
    input_df = create_dataframe(
        spark, [{"value": value} for value in values], build_schema(value=data_type)
    )
    return [row["result"] for row in rows(input_df.select(expression.alias("result")))]


def test_parses_supported_iso_formats(spark):
    cases = {
        "2026-03-08T02:30:15.123456+00:00": utc(2026, 3, 8, 2, 30, 15, 123456),
        "2026-03-08T02:30:15.1234569Z": utc(2026, 3, 8, 2, 30, 15, 123456),
        " 2026-03-08 02:30:15.5 ": utc(2026, 3, 8, 2, 30, 15, 500000),
        "2026-03-08T02:30:15-07:00": utc(2026, 3, 8, 9, 30, 15),
        "2026-03-08T02:30:15+0130": utc(2026, 3, 8, 1, 0, 15),
        "2026-03-08T02:30+02": utc(2026, 3, 8, 0, 30),
        "2026-03-08T02:30": utc(2026, 3, 8, 2, 30),
        "2026-03-08": utc(2026, 3, 8),
        "\t2026-03-08T02:30:15Z\n": utc(2026, 3, 8, 2, 30, 15),
    }
    assert evaluate(spark, cases, STRING, times.parse_iso_timestamp("value")) == list(
        cases.values()
    )


def test_invalid_timestamps_parse_to_null_without_raising(spark):
    inputs = [
        None,
        "",
        "now",
        "2026",
        "2026-03",
        "10:00:00",
        "1773684926305",
        "03/16/2026 18:28:25",
    ]
    inputs += [
        "2026-02-30T05:14:42Z",
        "2026-03-16T25:61:00+00:00",
        "2026-03-16T10:00:00 Asia/Tokyo",
    ]
    inputs += [
        "+2026-3-16T10:00:00+00:00",
        "2026-03-16T10:00:5+00:00",
        "2026-03-16T10:00:xx+00:00",
    ]
    assert evaluate(spark, inputs, STRING, times.parse_iso_timestamp("value")) == [
        None
    ] * len(inputs)


def test_formats_in_utc_with_microsecond_precision(spark):
    timestamps = [
        utc(2026, 3, 8, 2, 30),
        utc(2026, 11, 1, 4, 0, 0, 120),
        utc(1969, 12, 31, 23, 59, 59, 999999),
    ]
    expected = [ts.isoformat(timespec="microseconds") for ts in timestamps]
    assert evaluate(
        spark, [*timestamps, None], TIMESTAMP, times.format_iso_timestamp("value")
    ) == [
        *expected,
        None,
    ]


def test_bucketing_floors_pre_epoch_timestamps(spark):
    buckets = F.struct(
        times.floor_time("value", times.HOUR).alias("hour"),
        times.next_boundary("value", times.MINUTE).alias("next"),
        times.utc_date("value").alias("day"),
        times.week_start("value").alias("week"),
        times.weekday("value").alias("weekday"),
        times.hour_of_day("value").alias("hour_of_day"),
    )
    (actual,) = evaluate(
        spark, [utc(1970, 1, 1) - timedelta(microseconds=1)], TIMESTAMP, buckets
    )
    assert actual == {
        "hour": utc(1969, 12, 31, 23),
        "next": utc(1970, 1, 1),
        "day": date(1969, 12, 31),
        "week": utc(1969, 12, 29),
        "weekday": 3,
        "hour_of_day": 23,
    }
