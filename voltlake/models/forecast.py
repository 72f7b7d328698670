"""Forecast the fleet's hourly event count with a prediction interval."""

from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.times import (
    HOUR,
    as_utc,
    hour_of_day,
    is_weekend,
    time_bucket,
    time_bucket_start,
)
from voltlake.sources.scratch import materialize


def _count_hourly_events(
    silver: DataFrame, first_hour: int, end_hour: int
) -> DataFrame:
    """Count ``events`` per ``hour`` in the range, filling hours without events with zero."""
    start, end = (
        time_bucket_start(F.lit(hour).cast("long"), HOUR)
        for hour in (first_hour, end_hour)
    )
    events = silver.filter(
        (F.col("event_ts") >= start) & (F.col("event_ts") < end)
    ).select(time_bucket("event_ts", HOUR).alias("hour"), F.lit(1).alias("events"))
    hour_spine = silver.sparkSession.range(
        first_hour, end_hour, numPartitions=1
    ).select("id", F.lit(0))
    return events.union(hour_spine).groupBy("hour").agg(F.sum("events").alias("events"))


def _leave_one_out_mean(*partition_cols: Column) -> Column:
    """Return the mean over the training hours in each partition, excluding the current row."""
    window = Window.partitionBy(*partition_cols)
    observed = F.col("known")
    total = F.sum(observed).over(window) - F.coalesce(observed, F.lit(0))
    return F.try_divide(
        total, F.count(observed).over(window) - observed.isNotNull().cast("int")
    )


def forecast_events(
    silver: DataFrame,
    train_from: datetime,
    cutoff: datetime,
    horizon_hours: int = 10,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast hourly events from ``cutoff``, training on the complete hours since ``train_from``.

    The baseline is the mean by hour of day. The forecast averages it with the mean by hour of day
    and day type (weekday or weekend), which is too noisy on its own with only a few weeks of
    history. The prediction interval comes from the leave-one-out residuals on the training hours.
    ``actual_events`` is included for comparison only.
    """
    cutoff_hours = as_utc(cutoff).timestamp() / HOUR
    train_start_hour = ceil(as_utc(train_from).timestamp() / HOUR)
    forecast_start_hour = ceil(cutoff_hours)
    if train_start_hour >= forecast_start_hour:
        raise ValueError("training must start before the cutoff")
    counts = materialize(
        _count_hourly_events(
            silver, train_start_hour, forecast_start_hour + horizon_hours
        )
    )

    hour = F.col("hour")
    forecast = F.col("forecast_events")
    baseline = F.coalesce(_leave_one_out_mean(hour_of_day("hour_ts")), F.lit(0.0))
    day_type_mean = F.coalesce(
        _leave_one_out_mean(hour_of_day("hour_ts"), is_weekend("hour_ts")), baseline
    )
    predictions = counts.withColumns(
        {
            "hour_ts": time_bucket_start(hour, HOUR),
            "known": F.when(hour + 1 <= cutoff_hours, F.col("events")),
        }
    ).withColumns(
        {"baseline_events": baseline, "forecast_events": (baseline + day_type_mean) / 2}
    )

    # Normalize the residuals, since error grows roughly with the square root of the event count.
    scale = F.sqrt(forecast + 1)
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    residual_quantiles = F.percentile_approx(
        (F.col("known") - forecast) / scale, quantile_levels
    )
    lower_residual, upper_residual = predictions.agg(residual_quantiles).first()[0] or (
        0.0,
        0.0,
    )
    return predictions.filter(hour >= forecast_start_hour).select(
        "hour_ts",
        F.col("events").alias("actual_events"),
        "baseline_events",
        "forecast_events",
        F.greatest(forecast + min(lower_residual, 0.0) * scale, F.lit(0.0)).alias(
            "lower_events"
        ),
        (forecast + max(upper_residual, 0.0) * scale).alias("upper_events"),
    )
