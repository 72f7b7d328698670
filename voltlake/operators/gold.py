"""Silver-to-Gold aggregations: per-vehicle and fleet metrics by minute, and their roll-ups.

Duplicate rows are counted, and a null vehicle or timestamp forms its own group. Averages are always
over events: when Gold rows are combined, their averages are weighted by event count.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake import schemas
from voltlake.functions.columns import (
    ColumnOrName,
    case_when,
    all_not_null,
    null_safe_join_condition,
    weighted_mean,
)
from voltlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    in_range,
    add_seconds,
    time_bucket_bit,
    time_bucket,
    time_bucket_start,
)
from voltlake.operators.joins import join_lookup
from voltlake.sources.scratch import materialize

VEHICLE_KEY = ("vehicle_id", "minute_ts")

# Length of each time grain in seconds, keyed by ISO-8601 duration.
GRAINS = {"PT1M": MINUTE, "PT1H": HOUR, "P1D": DAY}

# Maps measure columns in the vehicle table to their names in the fleet table.
FLEET_COLUMN_RENAMES = {
    "avg_speed_mph": "avg_speed_mph_fleet",
    "min_battery_percent": "min_battery_percent_fleet",
    "event_count": "total_events",
}


def aggregate_minute_metrics(silver: DataFrame, *keys: str) -> DataFrame:
    """Compute average and max speed, min battery and event count per ``keys`` and UTC minute."""
    return silver.groupBy(*keys, floor_time("event_ts", MINUTE).alias("minute_ts")).agg(
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.max("speed_mph").alias("max_speed_mph"),
        F.min("battery_percent").alias("min_battery_percent"),
        F.count("*").alias("event_count"),
    )


def filter_minute_range(
    silver: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter Silver to the rows whose Gold minute is in ``[start, end)``.

    The predicate is applied directly to ``event_ts`` so it can be pushed down for file skipping.
    """

    def ceil_to_minute(timestamp: datetime | None) -> datetime | None:
        if timestamp is None:
            return None
        return (timestamp + timedelta(minutes=1, microseconds=-1)).replace(
            second=0, microsecond=0
        )

    return silver.filter(
        in_range(F.col("event_ts"), ceil_to_minute(start), ceil_to_minute(end))
    )


def filter_latest_minutes(silver: DataFrame, num_minutes: int) -> DataFrame:
    """Filter Silver to the latest ``num_minutes`` Gold minutes; keep all rows if there are fewer.

    A timestamp-only pass finds the cutoff, so the scan of the other columns can skip files.
    """
    minutes = (
        silver.select(time_bucket("event_ts", MINUTE).alias("minute"))
        .dropna()
        .distinct()
    )
    latest_minutes = minutes.orderBy(F.desc("minute")).limit(num_minutes)
    num_found, cutoff_minute = latest_minutes.agg(F.count("*"), F.min("minute")).first()
    if num_found < num_minutes:
        return silver
    return silver.filter(
        F.col("event_ts")
        >= time_bucket_start(F.lit(cutoff_minute).cast("long"), MINUTE)
    )


def filter_latest_minute_per_vehicle(silver: DataFrame) -> DataFrame:
    """Filter Silver to the rows in each vehicle's latest Gold minute.

    A pass over two columns finds those minutes, which avoids computing the rest of Gold.
    """
    timestamped = silver.filter(all_not_null("vehicle_id", "event_ts"))
    minute = floor_time("event_ts", MINUTE)
    latest_minutes = timestamped.groupBy("vehicle_id").agg(
        F.max(minute).alias("last"), F.count("*").alias("n")
    )
    joined = join_lookup(
        timestamped, materialize(latest_minutes), ["vehicle_id"], weight="n"
    )
    return joined.filter(F.col("event_ts") >= F.col("last")).drop("last")


def combine_metrics(
    df: DataFrame, keys: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Re-aggregate vehicle Gold rows by ``keys``, weighting averages by event count."""
    return df.groupBy(*keys).agg(
        weighted_mean("avg_speed_mph", "event_count").alias("avg_speed_mph"),
        F.max("max_speed_mph").alias("max_speed_mph"),
        F.min("min_battery_percent").alias("min_battery_percent"),
        F.sum("event_count").alias("event_count"),
        *extra_aggs,
    )


def combine_fleet_metrics(df: DataFrame) -> DataFrame:
    """Re-aggregate fleet Gold rows by minute, weighting averages by event count."""
    return df.groupBy("minute_ts").agg(
        weighted_mean("avg_speed_mph_fleet", "total_events").alias(
            "avg_speed_mph_fleet"
        ),
        F.min("min_battery_percent_fleet").alias("min_battery_percent_fleet"),
        F.sum("total_events").alias("total_events"),
    )


def _to_fleet_schema(metrics: DataFrame) -> DataFrame:
    return metrics.withColumnsRenamed(FLEET_COLUMN_RENAMES).select(
        *schemas.FLEET_MINUTES_SCHEMA.names
    )


def aggregate_vehicle_minutes(silver: DataFrame) -> DataFrame:
    """Build the per-vehicle Gold table."""
    return aggregate_minute_metrics(silver, "vehicle_id")


def aggregate_fleet_minutes(silver: DataFrame) -> DataFrame:
    """Build the fleet Gold table."""
    return _to_fleet_schema(aggregate_minute_metrics(silver))


def roll_up_to_fleet(vehicle_gold: DataFrame) -> DataFrame:
    """Build the fleet Gold table from per-vehicle Gold, avoiding a second scan of Silver."""
    return _to_fleet_schema(combine_metrics(vehicle_gold, ["minute_ts"]))


def window_measures() -> list[Column]:
    """Return the aggregate expressions for a one-minute window of Silver rows."""
    return [
        F.avg("battery_percent").alias("avg_battery_level"),
        F.avg("speed_mph").alias("avg_speed"),
        F.count("*").alias("total_events"),
    ]


def window_start() -> Column:
    """Return the start of the one-minute window containing a Silver row."""
    return floor_time("event_ts", MINUTE).alias("window_start")


def with_window_end(windows: DataFrame) -> DataFrame:
    return windows.withColumn("window_end", add_seconds("window_start", MINUTE))


def aggregate_vehicle_windows(silver: DataFrame) -> DataFrame:
    """Build per-vehicle Gold in the declared SQL table's schema, skipping null event times."""
    windows = (
        silver.filter(all_not_null("event_ts"))
        .groupBy(F.col("vehicle_id").alias("vin"), window_start())
        .agg(*window_measures())
    )
    return with_window_end(windows).select(*schemas.VEHICLE_WINDOWS_SCHEMA.names)


def combine_windows(
    windows: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Re-aggregate rows by ``keys`` and window, weighting averages by event count."""
    return windows.groupBy(*keys, "window_start", "window_end").agg(
        *extra_aggs,
        weighted_mean("avg_battery_level", "total_events").alias("avg_battery_level"),
        weighted_mean("avg_speed", "total_events").alias("avg_speed"),
        F.sum("total_events").alias("total_events"),
    )


def aggregate_fleet_windows(vehicle_windows: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_vehicle_windows` output to the fleet, with exact vehicle counts."""
    return combine_windows(vehicle_windows, [], F.count("vin").alias("total_vehicles"))


def to_single_event_metrics(silver: DataFrame) -> DataFrame:
    """Project each Silver row to minute metrics so roll-ups can skip the per-minute aggregation."""
    return silver.select(
        "vehicle_id",
        floor_time("event_ts", MINUTE).alias("minute_ts"),
        F.col("speed_mph").alias("avg_speed_mph"),
        F.col("speed_mph").alias("max_speed_mph"),
        F.col("battery_percent").alias("min_battery_percent"),
        F.lit(1).alias("event_count"),
    )


def roll_up(vehicle_metrics: DataFrame) -> DataFrame:
    """Roll up minute metrics to hourly and daily grains, at both vehicle and fleet ``level``.

    The input may have several rows per vehicle and minute. Rows are aggregated to hours before the
    shuffle, and all coarser results, including ``active_minutes``, are derived from those.
    """
    minute_bitmask = F.bit_or("minutes").alias("minutes")
    timestamped = vehicle_metrics.filter(all_not_null("minute_ts")).withColumns(
        {
            "hour_ts": floor_time("minute_ts", HOUR),
            "minutes": time_bucket_bit("minute_ts", MINUTE, HOUR),
        }
    )
    by_level = (
        combine_metrics(timestamped, ["vehicle_id", "hour_ts"], minute_bitmask)
        .withColumn("level", F.explode(F.lit(["vehicle", "fleet"])))
        .withColumn(
            "vehicle_id", F.when(F.col("level") == "vehicle", F.col("vehicle_id"))
        )
    )
    buckets = {grain: floor_time("hour_ts", GRAINS[grain]) for grain in ("PT1H", "P1D")}
    by_grain = (
        combine_metrics(by_level, ["level", "vehicle_id", "hour_ts"], minute_bitmask)
        .withColumn("grain", F.explode(F.lit(list(buckets))))
        .withColumn("bucket_ts", case_when("grain", buckets))
    )
    active_minutes = F.sum(F.bit_count("minutes")).alias("active_minutes")
    keys = ["grain", "level", "vehicle_id", "bucket_ts"]
    return combine_metrics(by_grain, keys, active_minutes)


def union_levels(vehicle_gold: DataFrame, fleet_gold: DataFrame) -> DataFrame:
    """Union vehicle and fleet rows using the vehicle table's column names, tagged by ``level``."""
    fleet_gold = fleet_gold.withColumnsRenamed(
        {fleet: vehicle for vehicle, fleet in FLEET_COLUMN_RENAMES.items()}
    )
    return vehicle_gold.select(F.lit("vehicle").alias("level"), "*").unionByName(
        fleet_gold.select(F.lit("fleet").alias("level"), "*"), allowMissingColumns=True
    )


def detect_serving_drift(lake: DataFrame, serving: DataFrame) -> DataFrame:
    """Find keys that are 'missing', 'extra' or 'stale' in the serving copy of vehicle Gold.

    Average speed is not compared, because its floating-point rounding depends on summation order.
    """
    lake, serving = (df.withColumn("held", F.lit(True)) for df in (lake, serving))
    metrics_match = null_safe_join_condition(
        "lake", "serving", ["event_count", "max_speed_mph", "min_battery_percent"]
    )
    status = (
        F.when(F.col("serving.held").isNull(), "missing")
        .when(F.col("lake.held").isNull(), "extra")
        .when(~metrics_match, "stale")
    )
    return (
        lake.alias("lake")
        .join(
            serving.alias("serving"),
            null_safe_join_condition("lake", "serving", VEHICLE_KEY),
            "full",
        )
        .select(
            *(
                F.coalesce(f"lake.{key}", f"serving.{key}").alias(key)
                for key in VEHICLE_KEY
            ),
            status.alias("status"),
            F.col("lake.event_count").alias("lake_events"),
            F.col("serving.event_count").alias("serving_events"),
            F.col("lake.min_battery_percent").alias("lake_min_battery"),
            F.col("serving.min_battery_percent").alias("serving_min_battery"),
        )
        .filter(all_not_null("status"))
    )
