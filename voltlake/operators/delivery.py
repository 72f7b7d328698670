"""Event delivery metrics: ingest lag, out-of-order events and Gold restatements from late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import ColumnOrName, all_not_null
from voltlake.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    next_boundary,
    seconds_between,
    utc_date,
)
from voltlake.operators.histograms import clip_outliers, compute_exact_percentiles
from voltlake.operators.readings import group_by_instant
from voltlake.operators.sequences import SequenceSpec, with_preceding_max

REFRESH_SECONDS = 10 * MINUTE


def _compute_ingest_lags(silver: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return each row's ingest lag in microseconds as ``value``. Clock skew is not corrected."""
    timestamped = silver.filter(all_not_null("event_ts", "ingest_ts"))
    return timestamped.select(
        *keys, micros_between("event_ts", "ingest_ts").alias("value")
    )


def _micros_to_seconds(micros_column: str, prefix: str) -> Column:
    return (F.col(micros_column) / MICROS_PER_SECOND).alias(f"{prefix}_seconds")


def compute_lag_percentiles(
    silver: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact ingest lag percentiles per source and ingest date."""
    lags = _compute_ingest_lags(silver, "source", utc_date("ingest_ts").alias("day"))
    return compute_exact_percentiles(lags, ["source", "day"], percentiles).select(
        "source",
        "day",
        "row_count",
        "negative_rows",
        *(
            _micros_to_seconds(f"p{percentile}", f"p{percentile}")
            for percentile in percentiles
        ),
        _micros_to_seconds("highest", "max"),
    )


def compute_lag_baseline(
    silver: DataFrame, deviations: float = 3, max_passes: int = 20
) -> DataFrame:
    """Compute each source's baseline ingest lag, removing outliers by iterative sigma clipping."""
    return clip_outliers(
        _compute_ingest_lags(silver, "source"), ["source"], deviations, max_passes
    ).select(
        "source",
        "row_count",
        "kept_rows",
        F.col("passes").alias("rounds"),
        _micros_to_seconds("mean", "mean"),
        _micros_to_seconds("stddev", "stddev"),
    )


def count_gold_restatements(
    silver: DataFrame, refresh_seconds: int = REFRESH_SECONDS
) -> DataFrame:
    """Count the Gold rows that each scheduled refresh inserts and the published rows it restates."""
    contributions = (
        silver.filter(all_not_null("event_ts", "ingest_ts"))
        .groupBy(
            "vehicle_id",
            floor_time("event_ts", MINUTE).alias("minute_ts"),
            next_boundary("ingest_ts", refresh_seconds).alias("run_ts"),
        )
        .agg(F.count("*").alias("row_count"))
    )
    # Each window partition has one row per refresh of the Gold row, regardless of its event count.
    first_run = F.min("run_ts").over(Window.partitionBy("vehicle_id", "minute_ts"))
    is_restatement = F.col("restates")
    return (
        contributions.withColumn("restates", F.col("run_ts") > first_run)
        .groupBy("run_ts")
        .agg(
            F.sum("row_count").alias("arrived_rows"),
            F.count_if(~is_restatement).alias("new_groups"),
            F.count_if(is_restatement).alias("restated_groups"),
            F.sum(F.when(is_restatement, F.col("row_count")).otherwise(0)).alias(
                "restating_rows"
            ),
            F.min(F.when(is_restatement, F.col("minute_ts"))).alias(
                "oldest_restated_minute"
            ),
        )
    )


def summarize_out_of_order_events(
    silver: DataFrame, very_late_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Count out-of-order rows per vehicle and report their maximum lateness.

    Lateness is measured against the latest event time previously received for the vehicle.
    """
    timestamped = silver.filter(all_not_null("vehicle_id", "event_ts", "ingest_ts"))
    deliveries = group_by_instant(
        timestamped.withColumn("copies", F.lit(1)),
        "ingest_ts",
        "event_ts",
        merges={"copies": F.sum},
    ).withColumn("arrival", F.unix_micros("ingest_ts"))
    arrival_sequence = SequenceSpec(["vehicle_id"], "arrival")
    with_high_watermark = with_preceding_max(
        deliveries, arrival_sequence, "event_ts", "mark"
    )
    lateness = seconds_between("event_ts", "mark")
    copies = F.col("copies")
    return with_high_watermark.groupBy("vehicle_id").agg(
        F.sum(copies).alias("row_count"),
        F.sum(F.when(lateness > 0, copies).otherwise(0)).alias("behind_rows"),
        F.sum(F.when(lateness > very_late_seconds, copies).otherwise(0)).alias(
            "far_behind_rows"
        ),
        F.greatest(F.max(lateness), F.lit(0.0)).alias("max_behind_seconds"),
    )
