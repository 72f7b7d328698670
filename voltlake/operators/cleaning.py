"""Bronze-to-Silver cleaning: type conversion, range checks and deduplication."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake import schemas
from voltlake.functions.columns import is_true, all_not_null
from voltlake.functions.times import parse_iso_timestamp

# The timestamp comes first because it sorts much faster than ids that share a long prefix.
EVENT_KEY = ("event_ts", "event_id")
REJECT_REASONS = (
    "no_payload",
    "battery_null",
    "battery_range",
    "speed_null",
    "speed_negative",
)

_TIE_BREAKERS = (
    "vehicle_id",
    "source",
    "battery_percent",
    "speed_mph",
    "odometer_miles",
)


@dataclass(frozen=True)
class RangeChecks:
    """Inclusive bounds that a Bronze row's readings must satisfy to be loaded into Silver."""

    min_battery: int = 0
    max_battery: int = 100
    min_speed: float = 0.0

    def battery_in_range(self) -> Column:
        return F.col("payload.battery_percent").between(
            self.min_battery, self.max_battery
        )

    def speed_in_range(self) -> Column:
        return F.col("payload.speed_mph") >= self.min_speed

    def passed(self) -> Column:
        """Return true for valid rows. A missing reading evaluates to null rather than false."""
        return self.battery_in_range() & self.speed_in_range()

    def reject_reason(self) -> Column:
        """Return the first matching reason in :data:`REJECT_REASONS`, or null for valid rows."""
        failures = (
            F.col("payload").isNull(),
            F.col("payload.battery_percent").isNull(),
            ~self.battery_in_range(),
            F.col("payload.speed_mph").isNull(),
            ~self.speed_in_range(),
        )
        return F.coalesce(*map(F.when, failures, REJECT_REASONS))


DEFAULT_CHECKS = RangeChecks()


def to_silver(
    bronze: DataFrame,
    checks: RangeChecks = DEFAULT_CHECKS,
    *,
    strict: bool = False,
    declared: StructType = schemas.BRONZE_SCHEMA,
) -> DataFrame:
    """Return flattened, typed Bronze rows that pass the range checks, in batch or streaming.

    Unparseable timestamps become null and the row is kept. With ``strict``, rows also need an event
    id, a vehicle id and a valid event time. Columns added by an evolved ``declared`` schema go last.
    """
    payload_cols = [f"payload.{name}" for name in declared["payload"].dataType.names]
    silver = bronze.filter(checks.passed()).select(
        "event_id",
        "vehicle_id",
        "source",
        parse_iso_timestamp("event_time").alias("event_ts"),
        parse_iso_timestamp("ingest_time").alias("ingest_ts"),
        *payload_cols[: len(schemas.PAYLOAD_SCHEMA)],
        *(name for name in declared.names if name not in schemas.BRONZE_SCHEMA.names),
        *payload_cols[len(schemas.PAYLOAD_SCHEMA) :],
    )
    return silver.filter(all_not_null("vehicle_id", *EVENT_KEY)) if strict else silver


def get_rejected_rows(
    bronze: DataFrame, checks: RangeChecks = DEFAULT_CHECKS
) -> DataFrame:
    """Return the Bronze rows that :func:`to_silver` drops, flattened, each with its ``reason``."""
    return bronze.filter(~is_true(checks.passed())).select(
        *schemas.ENVELOPE_SCHEMA.names,
        "payload.*",
        checks.reject_reason().alias("reason"),
    )


def get_null_key_rows(silver: DataFrame) -> DataFrame:
    """Return rows that cannot be deduplicated because their event id or timestamp is null."""
    return silver.filter(~all_not_null(*EVENT_KEY))


def deduplicate_keyed_events(silver: DataFrame, *, latest: bool = False) -> DataFrame:
    """Return the earliest (or ``latest``) ingested row for each event with a non-null key.

    Ties are broken by the remaining columns in ascending order, with nulls always last, so the
    result does not depend on row order. Spark also applies the row number limit before the shuffle,
    so each task emits one row per event regardless of how many duplicates it reads.
    """
    ingest_order = (F.desc_nulls_last if latest else F.asc_nulls_last)("ingest_ts")
    event_window = Window.partitionBy(*EVENT_KEY).orderBy(
        ingest_order, *map(F.asc_nulls_last, _TIE_BREAKERS)
    )
    return (
        silver.filter(all_not_null(*EVENT_KEY))
        .withColumn("delivery", F.row_number().over(event_window))
        .filter(F.col("delivery") == 1)
        .drop("delivery")
    )


def deduplicate(silver: DataFrame) -> DataFrame:
    """Keep the earliest ingested row for each event, plus all rows with a null key."""
    return deduplicate_keyed_events(silver).unionByName(get_null_key_rows(silver))
