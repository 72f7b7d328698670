"""Time arithmetic in UTC.

All calculations use epoch time, so results do not depend on the session time zone.
Durations are given in seconds.
"""

from datetime import UTC, datetime
from string import whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltlake.functions.columns import ColumnOrName, all_of

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Regex fragments for an ISO-8601 timestamp.
_DATE = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"[T ]\d\d:\d\d"
_SECOND = r":\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Gateway timestamps look like 2026-03-02T07:05:09+00:00, with six fractional digits or none.
_GATEWAY_SEPARATORS = {5: b"-", 11: b"T", 17: b":"}
_GATEWAY_LENGTHS = (25, 32)


def time_bucket(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide bucket for ``ts``. Bucket 0 starts at the epoch."""
    return F.floor(F.unix_seconds(ts) / seconds)


def time_bucket_start(bucket: Column, seconds: int) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket`."""
    return F.timestamp_seconds(bucket * seconds)


def floor_time(ts: ColumnOrName, seconds: int) -> Column:
    """Round ``ts`` down to a multiple of ``seconds``."""
    return time_bucket_start(time_bucket(ts, seconds), seconds)


def next_boundary(ts: ColumnOrName, seconds: int) -> Column:
    """Return the first multiple of ``seconds`` strictly after ``ts``."""
    return time_bucket_start(time_bucket(ts, seconds) + 1, seconds)


def time_bucket_bit(ts: ColumnOrName, seconds: int, period: int) -> Column:
    """Return a bitmask marking the ``seconds``-wide bucket of ``ts`` within its ``period``.

    A period can have up to 64 buckets. Aggregating the masks with bitwise OR allows counting a
    period's distinct buckets without shuffling a row per bucket.
    """
    bit_index = F.pmod(time_bucket(ts, seconds), F.lit(period // seconds)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return F.pmod(time_bucket(ts, HOUR), F.lit(24)).cast("int")


def weekday(ts: ColumnOrName) -> Column:
    """Return the UTC weekday of ``ts``, from 1 for Monday to 7 for Sunday."""
    return F.weekday(utc_date(ts)) + 1


def is_weekend(ts: ColumnOrName) -> Column:
    """Return true where ``ts`` falls on a Saturday or Sunday in UTC."""
    return weekday(ts) >= 6


def week_start(ts: ColumnOrName) -> Column:
    """Return midnight UTC of the Monday on or before ``ts``."""
    return time_bucket_start(time_bucket(ts, DAY) - weekday(ts) + 1, DAY)


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, or null for ``None``.

    Timestamps are collected from Spark as integers to avoid time zone conversion.
    """
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def add_seconds(ts: ColumnOrName, seconds: int) -> Column:
    """Add ``seconds`` of elapsed time to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / (HOUR * MICROS_PER_SECOND)


def is_within_seconds(start: ColumnOrName, end: ColumnOrName, seconds: int) -> Column:
    """Return true where ``end`` is at most ``seconds`` after ``start``."""
    return micros_between(start, end) <= seconds * MICROS_PER_SECOND


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. A naive datetime is treated as UTC, never as local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def in_range(ts: Column, start: datetime | None, end: datetime | None) -> Column:
    """Check ``start <= ts < end``. ``None`` is unbounded; a null ``ts`` fails any given bound."""
    after_start = F.lit(True) if start is None else ts >= F.lit(as_utc(start))
    before_end = F.lit(True) if end is None else ts < F.lit(as_utc(end))
    return after_start & before_end


def _is_gateway_timestamp(text: Column) -> Column:
    """Detect the gateway format, which nearly all timestamps use.

    Checking the length and separators is much faster than matching a regex.
    """
    raw_bytes = text.cast("binary")
    separator_checks = (
        F.substring(raw_bytes, pos, 1) == F.lit(sep)
        for pos, sep in _GATEWAY_SEPARATORS.items()
    )
    return (
        text.endswith("+00:00")
        & F.length(raw_bytes).isin(*_GATEWAY_LENGTHS)
        & all_of(separator_checks)
    )


def parse_iso_timestamp(col_name: str) -> Column:
    """Parse a column of ISO-8601 strings, returning null for invalid values.

    The offset defaults to UTC and the time to midnight. Spark's cast also accepts year-only values,
    time-only values and zone names, and applies the session time zone. To avoid this, the format is
    validated and any missing seconds and offset are filled in before casting.
    """
    raw = F.col(col_name)
    trimmed = F.btrim(col_name, F.lit(whitespace))

    def matches_format(*parts: str) -> Column:
        return trimmed.rlike(rf"^{_DATE}{''.join(parts)}\z")

    normalized = (
        F.when(_is_gateway_timestamp(raw), F.replace(raw, F.lit("+00:00"), F.lit("Z")))
        .when(matches_format(_HOUR_MINUTE, _SECOND, _OFFSET), trimmed)
        .when(matches_format(_HOUR_MINUTE, _SECOND), F.concat(trimmed, F.lit("Z")))
        .when(
            matches_format(_HOUR_MINUTE, _OFFSET),
            F.overlay(trimmed, F.lit(":00"), 17, 0),
        )
        .when(matches_format(_HOUR_MINUTE), F.concat(trimmed, F.lit(":00Z")))
        .when(matches_format(), F.concat(trimmed, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp_ltz")


def format_iso_timestamp(ts: ColumnOrName) -> Column:
    """Format ``ts`` as ``2026-03-02T07:05:09.000000+00:00``, always in UTC with microseconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    whole_seconds = F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
    fraction = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND)).cast("string")
    return F.concat(
        F.replace(whole_seconds, F.lit(" "), F.lit("T")),
        F.lit("."),
        F.lpad(fraction, 6, "0"),
        F.lit("+00:00"),
    )
