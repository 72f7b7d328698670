"""Battery analytics: charging, drain while parked and driving, and time series for charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    hours_between,
    add_seconds,
    time_bucket,
    time_bucket_start,
    is_within_seconds,
)
from voltlake.operators.curves import simplify_curves
from voltlake.operators.ranking import with_rank
from voltlake.operators.readings import (
    EVENT_TIME_SEQUENCE,
    MAX_PAUSE_SECONDS,
    compute_driving_steps,
    find_pauses,
    vehicle_sequence_spec,
    merge_readings,
)
from voltlake.operators.sequences import Fields, aggregate_runs, with_neighbours

# The usual electricity metering interval.
LOAD_PERIOD_SECONDS = 15 * MINUTE
MAX_GAP_MINUTES = 15
CURVE_TOLERANCE = 2.0


def charging_sessions(
    silver: DataFrame, min_gain: int = 5, max_pause_seconds: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Find stationary periods where the battery never drops and gains at least ``min_gain`` percent."""

    def is_same_session(before: Fields, after: Fields) -> Column:
        return (
            (before["speed_mph"] == 0)
            & (after["speed_mph"] == 0)
            & (after["battery_percent"] >= before["battery_percent"])
            & is_within_seconds(
                before["event_ts"], after["event_ts"], max_pause_seconds
            )
        )

    gain = F.col("last_battery_percent") - F.col("first_battery_percent")
    hours = hours_between("first_event_ts", "last_event_ts")
    merged = merge_readings(silver, "speed_mph", "battery_percent")
    sessions = aggregate_runs(
        merged, EVENT_TIME_SEQUENCE, is_same_session, keep=gain >= min_gain
    )
    return sessions.select(
        "vehicle_id",
        F.col("first_event_ts").alias("session_start"),
        F.col("last_event_ts").alias("session_end"),
        F.col("first_battery_percent").alias("start_percent"),
        F.col("last_battery_percent").alias("end_percent"),
        F.col("length").alias("readings"),
        F.try_divide(gain, hours).alias("percent_per_hour"),
    )


def compute_charging_load(
    sessions: DataFrame, period_seconds: int = LOAD_PERIOD_SECONDS
) -> DataFrame:
    """Compute the vehicle count and total battery percent gained for each period with charging.

    Each session from :func:`charging_sessions` is prorated at its mean rate across the periods
    it overlaps. ``mean_charging`` is the time-weighted average number of vehicles charging.
    """
    start = F.col("period_start")
    end = add_seconds("period_start", period_seconds)
    buckets = F.sequence(
        *(
            time_bucket(name, period_seconds)
            for name in ("session_start", "session_end")
        )
    )
    overlap_hours = hours_between(
        F.greatest("session_start", start), F.least("session_end", end)
    )
    return (
        sessions.withColumn("slot", F.explode(buckets))
        .withColumn("period_start", time_bucket_start(F.col("slot"), period_seconds))
        .filter(overlap_hours > 0)
        .groupBy("period_start")
        .agg(
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.count("*").alias("sessions"),
            (F.sum(overlap_hours) * HOUR / period_seconds).alias("mean_charging"),
            F.sum(overlap_hours * F.col("percent_per_hour")).alias("percent_gained"),
        )
    )


def compute_parked_drain(
    silver: DataFrame, min_parked_seconds: int = HOUR
) -> DataFrame:
    """Compute each vehicle's charge loss over long telemetry gaps with no driving or charging."""
    percent_lost = F.col("before.battery_percent") - F.col("after.battery_percent")
    is_parked = F.col("before.odometer_miles") == F.col("after.odometer_miles")
    return (
        find_pauses(silver, min_parked_seconds)
        .filter(is_parked & (percent_lost >= 0))
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("rests"),
            F.sum(hours_between("before.event_ts", "after.event_ts")).alias(
                "rest_hours"
            ),
            F.sum(percent_lost).alias("percent_lost"),
        )
        .withColumn("percent_per_day", 24 * F.col("percent_lost") / F.col("rest_hours"))
    )


def rank_vehicles_by_drain(silver: DataFrame, min_miles: float = 10) -> DataFrame:
    """Rank vehicles by battery consumption per 100 miles driven, highest first."""
    is_moving = (F.col("speed_mph") > 0) | (F.col("previous.speed_mph") > 0)
    rates = (
        compute_driving_steps(silver, is_moving)
        .groupBy("vehicle_id")
        .agg(
            F.sum(F.col("mean_mph") * F.col("hours")).alias("miles"),
            F.sum("percent_used").alias("percent_used"),
        )
        .filter(F.col("miles") >= min_miles)
        .withColumn(
            "percent_per_100_miles", 100 * F.col("percent_used") / F.col("miles")
        )
    )
    ranked = with_rank(rates, "percent_per_100_miles", "vehicle_id", "drain_rank")
    return ranked.withColumn("drain_rank", F.col("drain_rank").cast("int"))


def _select_battery_series(vehicle_gold: DataFrame) -> DataFrame:
    return vehicle_gold.select(
        "vehicle_id", "minute_ts", "min_battery_percent"
    ).dropna()


def interpolate_missing_minutes(
    vehicle_gold: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Linearly interpolate short gaps in per-minute battery levels, flagging new rows as ``filled``."""
    minute = time_bucket("minute_ts", MINUTE)
    level = F.col("min_battery_percent")
    gap_minutes = minute - time_bucket("previous.minute_ts", MINUTE)
    steps = F.when(gap_minutes <= max_gap_minutes, gap_minutes).otherwise(1)
    minutes_back = F.col("minutes_back")
    interpolated = (
        level + (F.col("previous.min_battery_percent") - level) * minutes_back / steps
    )
    return (
        with_neighbours(
            _select_battery_series(vehicle_gold),
            vehicle_sequence_spec("minute_ts", DAY),
        )
        .withColumn("minutes_back", F.explode(F.sequence(F.lit(0), steps - 1)))
        .select(
            "vehicle_id",
            time_bucket_start(minute - minutes_back, MINUTE).alias("minute_ts"),
            F.when(minutes_back > 0, interpolated)
            .otherwise(level)
            .alias("battery_level"),
            (minutes_back > 0).alias("filled"),
        )
    )


def simplify_battery_curves(
    vehicle_gold: DataFrame, tolerance: float = CURVE_TOLERANCE
) -> DataFrame:
    """Downsample each vehicle's battery curve, staying within ``tolerance`` percentage points."""
    points = _select_battery_series(vehicle_gold).select(
        F.col("vehicle_id").alias("curve"),
        time_bucket("minute_ts", MINUTE).alias("x"),
        F.col("min_battery_percent").alias("y"),
    )
    return simplify_curves(points, tolerance).select(
        F.col("curve").alias("vehicle_id"),
        time_bucket_start(F.col("x"), MINUTE).alias("minute_ts"),
        F.col("y").cast("int").alias("min_battery_percent"),
    )
