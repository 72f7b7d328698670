"""Data quality checks: invalid rows by source, id collisions and sensor faults."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import all_not_null, fraction_where
from voltlake.functions.times import (
    hours_between,
    parse_iso_timestamp,
    seconds_between,
    utc_date,
)
from voltlake.operators.cleaning import DEFAULT_CHECKS, RangeChecks
from voltlake.operators.readings import (
    EVENT_TIME_SEQUENCE,
    MAX_PLAUSIBLE_MPH,
    merge_readings,
)
from voltlake.operators.sequences import Fields, aggregate_runs, with_neighbours
from voltlake.sources.scratch import materialize

# Event ids are timestamp-based, so the vehicle id is also needed to identify an event uniquely.
_EVENT_IDENTITY_COLUMNS = ("event_id", "vehicle_id", "event_ts")


def summarize_quality_by_source(
    bronze: DataFrame, checks: RangeChecks = DEFAULT_CHECKS
) -> DataFrame:
    """Count the Bronze rows failing each check per source, and the fraction that Silver keeps."""
    failure_conditions = {
        "null_event_id": F.isnull("event_id"),
        "null_vehicle_id": F.isnull("vehicle_id"),
        "bad_event_time": F.isnull(parse_iso_timestamp("event_time")),
        "bad_ingest_time": F.isnull(parse_iso_timestamp("ingest_time")),
        "null_battery": F.isnull("payload.battery_percent"),
        "null_speed": F.isnull("payload.speed_mph"),
        "null_odometer": F.isnull("payload.odometer_miles"),
        "battery_out_of_range": ~checks.battery_in_range(),
        "negative_speed": ~checks.speed_in_range(),
    }
    return bronze.groupBy("source").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        fraction_where(checks.passed()).alias("pass_share"),
    )


def find_event_id_collisions(silver: DataFrame) -> DataFrame:
    """Find event ids shared by distinct events, and count the events deduplication would drop.

    An event is a distinct vehicle and timestamp. Deduplication keeps one row per id and timestamp,
    so it retains only one vehicle's event for each. Collisions are rare, so a min/max comparison
    finds the affected ids first, and exact counts are computed only for their rows.
    """
    keyed = silver.filter(all_not_null(*_EVENT_IDENTITY_COLUMNS))
    times_differ, vehicles_differ = (
        F.min(name) != F.max(name) for name in ("event_ts", "vehicle_id")
    )
    shared_ids = (
        keyed.groupBy("event_id")
        .agg((times_differ | vehicles_differ).alias("differs"))
        .filter("differs")
    )
    colliding_rows = keyed.join(
        materialize(shared_ids.select("event_id")), "event_id", "semi"
    )
    events = colliding_rows.groupBy(*_EVENT_IDENTITY_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    return (
        events.groupBy("event_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("events"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.count_distinct("event_ts").alias("instants"),
        )
        .withColumn("lost_by_dedup", F.col("events") - F.col("instants"))
    )


def count_resend_conflicts(silver: DataFrame) -> DataFrame:
    """Count duplicated events per day, and those whose duplicates have conflicting values.

    When duplicates conflict, keeping the first or the last gives different results. The longest
    resend delay shows how long deduplication state must be retained. Nulls never count as conflicts.
    """
    conflict_columns = {
        "resent_events": "ingest_ts",
        "battery_conflicts": "battery_percent",
        "speed_conflicts": "speed_mph",
        "odometer_conflicts": "odometer_miles",
    }
    events = (
        silver.filter(all_not_null(*_EVENT_IDENTITY_COLUMNS))
        .groupBy(*_EVENT_IDENTITY_COLUMNS)
        .agg(
            (F.count("*") - 1).alias("surplus"),
            seconds_between(F.min("ingest_ts"), F.max("ingest_ts")).alias(
                "resend_seconds"
            ),
            *(
                (F.min(name) != F.max(name)).alias(name)
                for name in conflict_columns.values()
            ),
        )
    )
    return events.groupBy(utc_date("event_ts").alias("day")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("surplus") > 0).alias("repeated_events"),
        F.sum("surplus").alias("surplus_rows"),
        *(F.count_if(name).alias(metric) for metric, name in conflict_columns.items()),
        F.coalesce(F.max("resend_seconds"), F.lit(0.0)).alias("longest_resend_seconds"),
    )


def find_vehicle_id_variants(silver: DataFrame) -> DataFrame:
    """Find vehicle ids that differ from a more common id only by case or surrounding spaces.

    Ids are compared exactly everywhere else, so each variant splits a vehicle's history.
    ``usual_id`` is the most frequent variant, with ties broken by ascending id.
    """
    id_counts = silver.filter(all_not_null("vehicle_id")).groupBy("vehicle_id").count()
    # Each window partition has one row per id variant, regardless of the vehicle's event count.
    variant_window = Window.partitionBy(F.lower(F.trim("vehicle_id"))).orderBy(
        F.desc("count"), "vehicle_id"
    )
    return id_counts.select(
        "vehicle_id",
        F.first("vehicle_id").over(variant_window).alias("usual_id"),
        F.col("count").alias("row_count"),
        F.first("count").over(variant_window).alias("usual_rows"),
    ).filter(F.col("vehicle_id") != F.col("usual_id"))


def odometer_faults(
    silver: DataFrame, tolerance_miles: float = 0.25, max_mph: float = MAX_PLAUSIBLE_MPH
) -> DataFrame:
    """Find readings where the odometer decreases ('backwards') or rises implausibly ('jump')."""
    miles = F.col("odometer_miles")
    previous_miles = F.col("previous.odometer_miles")
    max_distance = tolerance_miles + max_mph * hours_between(
        "previous.event_ts", "event_ts"
    )
    fault = F.when(miles < previous_miles, "backwards").when(
        (miles > previous_miles) & (miles - previous_miles > max_distance), "jump"
    )
    readings = merge_readings(
        silver.filter(all_not_null("odometer_miles")), "odometer_miles"
    )
    return with_neighbours(
        readings, EVENT_TIME_SEQUENCE, keep=fault.isNotNull()
    ).select(
        "vehicle_id",
        "event_ts",
        "odometer_miles",
        F.col("previous.event_ts").alias("previous_ts"),
        previous_miles.alias("previous_miles"),
        fault.alias("fault"),
    )


def frozen_sensor_runs(silver: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find runs of consecutive readings with a constant positive speed and an unchanged odometer."""

    def is_unchanged(previous: Fields, current: Fields) -> Column:
        same_speed = previous["speed_mph"] == current["speed_mph"]
        return same_speed & (previous["odometer_miles"] == current["odometer_miles"])

    with_odometer = silver.filter(all_not_null("odometer_miles"))
    readings = merge_readings(with_odometer, "speed_mph", "odometer_miles")
    is_frozen = (F.col("length") >= min_readings) & (F.col("first_speed_mph") > 0)
    return aggregate_runs(
        readings, EVENT_TIME_SEQUENCE, is_unchanged, keep=is_frozen
    ).select(
        "vehicle_id",
        F.col("first_event_ts").alias("run_start"),
        F.col("last_event_ts").alias("run_end"),
        F.col("length").alias("readings"),
        F.col("first_speed_mph").alias("speed_mph"),
        F.col("first_odometer_miles").alias("odometer_miles"),
    )
