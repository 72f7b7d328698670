"""Vehicle usage analytics: trips, daily usage and hourly state snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    time_bucket_bit,
    time_bucket,
    time_bucket_start,
    utc_date,
    is_within_seconds,
)
from voltlake.operators.readings import (
    EVENT_TIME_SEQUENCE,
    MAX_PAUSE_SECONDS,
    filter_attributable_rows,
    get_boundary_readings,
    merge_readings,
)
from voltlake.operators.sequences import (
    first_known,
    highest,
    last_known,
    aggregate_runs,
    total,
)


def sessionize_trips(
    silver_df: DataFrame, max_pause_seconds: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Group each vehicle's moving readings into trips, split at gaps over ``max_pause_seconds``.

    Faulty values are not corrected, so battery use and distance may be negative.
    """
    speed = F.col("speed_mph")
    odometer = F.col("odometer_miles")
    valid_odometer = F.when(odometer > 0, odometer)
    readings_df = merge_readings(
        silver_df, "speed_mph", "battery_percent", "odometer_miles"
    )
    trips_df = aggregate_runs(
        readings_df.filter(speed > 0),
        EVENT_TIME_SEQUENCE,
        lambda previous, current: is_within_seconds(
            previous["event_ts"], current["event_ts"], max_pause_seconds
        ),
        {
            "speed_sum": (total, speed),
            "max_speed_mph": (highest, speed),
            "start_miles": (first_known, valid_odometer),
            "end_miles": (last_known, valid_odometer),
        },
    )
    return trips_df.select(
        "vehicle_id",
        F.col("first_event_ts").alias("trip_start"),
        F.col("last_event_ts").alias("trip_end"),
        F.col("length").alias("readings"),
        (F.col("speed_sum") / F.col("length")).alias("avg_speed_mph"),
        "max_speed_mph",
        (F.col("first_battery_percent") - F.col("last_battery_percent")).alias(
            "battery_used"
        ),
        (F.col("end_miles") - F.col("start_miles")).alias("distance_miles"),
    )


def compute_daily_usage(silver_df: DataFrame) -> DataFrame:
    """Compute daily usage metrics for each vehicle.

    These include active and moving minutes, the closing odometer, and miles since the previous close.
    """
    minute_bit = time_bucket_bit("event_ts", MINUTE, HOUR)
    odometer = F.when(
        F.col("odometer_miles") > 0, F.struct("event_ts", "odometer_miles")
    )
    hourly_df = (
        filter_attributable_rows(silver_df)
        .groupBy("vehicle_id", floor_time("event_ts", HOUR).alias("hour_ts"))
        .agg(
            F.bit_or(minute_bit).alias("active"),
            F.bit_or(F.when(F.col("speed_mph") > 0, minute_bit).otherwise(0)).alias(
                "moving"
            ),
            F.min("battery_percent").alias("battery"),
            F.max(odometer).alias("closing"),
        )
    )
    daily_df = hourly_df.groupBy("vehicle_id", utc_date("hour_ts").alias("day")).agg(
        F.sum(F.bit_count("active")).alias("active_minutes"),
        F.sum(F.bit_count("moving")).alias("moving_minutes"),
        F.min("battery").alias("min_battery_percent"),
        F.max("closing")["odometer_miles"].alias("closing_odometer"),
    )
    # No skew risk: the window holds one row per day, regardless of the vehicle's event volume.
    preceding_days_window = (
        Window.partitionBy("vehicle_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_closing = F.last("closing_odometer", ignorenulls=True).over(
        preceding_days_window
    )
    return daily_df.withColumn("miles", F.col("closing_odometer") - previous_closing)


def build_hourly_snapshots(silver_df: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Return each vehicle's latest reading as of every full hour, if under ``max_age_hours`` old."""
    previous_microsecond = F.timestamp_micros(F.unix_micros("event_ts") - 1)
    first_snapshot = time_bucket(previous_microsecond, HOUR) + 1
    # No skew risk: the window holds one row per hour, regardless of the vehicle's event volume.
    next_slot = F.lead("slot").over(Window.partitionBy("vehicle_id").orderBy("slot"))
    last_snapshot = F.least(next_slot, F.col("slot") + max_age_hours) - 1
    return (
        get_boundary_readings(silver_df, first_snapshot)
        .withColumn("last_snapshot", last_snapshot)
        .withColumn("snapshot", F.explode(F.sequence("slot", "last_snapshot")))
        .select(
            "vehicle_id",
            time_bucket_start(F.col("snapshot"), HOUR).alias("snapshot_ts"),
            F.col("last.event_ts").alias("reading_ts"),
            "last.battery_percent",
            "last.speed_mph",
            "last.odometer_miles",
        )
    )
