"""Approximate aggregations using sketches whose size does not grow with the data."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import case_when, all_not_null
from voltlake.functions.times import DAY, HOUR, floor_time, utc_date, week_start
from voltlake.schemas import BINARY, TIMESTAMP, LONG, build_schema

# 2^14 registers give a standard error of 0.8 % in at most 16 kB.
HLL_PRECISION = 14
# Gives a rank error of 0.05 %.
QUANTILE_ACCURACY = 2000

HOURLY_SUMMARIES_SCHEMA = build_schema(
    hour_ts=TIMESTAMP, row_count=LONG, vehicle_sketch=BINARY, event_id_sketch=BINARY
)


def distinct_sketch(column_name: str, precision: int = HLL_PRECISION) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch.

    Values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(all_not_null(column_name), F.xxhash64(column_name)), precision
    )


def build_hourly_summaries(silver_df: DataFrame) -> DataFrame:
    """Compute hourly row counts and HyperLogLog sketches of vehicle ids and event ids."""
    return (
        silver_df.filter(all_not_null("event_ts"))
        .groupBy(floor_time("event_ts", HOUR).alias("hour_ts"))
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch("vehicle_id").alias("vehicle_sketch"),
            distinct_sketch("event_id").alias("event_id_sketch"),
        )
    )


def estimate_distinct_by_period(summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and event ids per hour, day, week and overall from hourly sketches.

    An hour may have several summaries, so late-arriving rows can be summarised and appended.
    """
    period_starts = {
        "hour": F.col("hour_ts"),
        "day": floor_time("hour_ts", DAY),
        "week": week_start("hour_ts"),
        "all": F.lit(None).cast("timestamp"),
    }
    return (
        summaries_df.withColumn("grain", F.explode(F.lit(list(period_starts))))
        .withColumn("period_start", case_when("grain", period_starts))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("vehicle_sketch")).alias("vehicles"),
            F.hll_sketch_estimate(F.hll_union_agg("event_id_sketch")).alias(
                "event_ids"
            ),
        )
    )


def estimate_daily_quantiles(
    silver_df: DataFrame,
    measures: Sequence[str] = ("speed_mph", "battery_percent"),
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate daily percentiles per measure; each is a value observed that day."""
    quantiles = [percentile / 100 for percentile in percentiles]
    infinity = F.lit(float("inf"))

    def estimate_quantiles(measure: str) -> Column:
        """Estimate quantiles. The sketch cannot sort NaN, so map it to infinity, then to the max."""
        value = F.col(measure).cast("double")
        estimates = F.percentile_approx(
            F.nanvl(value, infinity), quantiles, QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            estimates.alias("estimates"),
            F.max(value).alias("highest"),
        )

    estimate = F.col("estimate")
    return (
        silver_df.filter(all_not_null("event_ts"))
        .groupBy(utc_date("event_ts").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.array(*map(estimate_quantiles, measures)).alias("measures"),
        )
        .select("day", "row_count", F.inline("measures"))
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .select(
            "day",
            "measure",
            F.lit(list(percentiles))[F.col("position")].alias("percentile"),
            "row_count",
            F.when(estimate == infinity, F.col("highest"))
            .otherwise(estimate)
            .alias("estimate"),
        )
    )


def find_heavy_hitter_vehicles(
    silver_df: DataFrame, min_share: float = 0.02, max_error: float = 0.005
) -> DataFrame:
    """Find vehicles that sent at least ``min_share`` of a day's rows, using a frequent-items sketch.

    The count error is less than half of ``max_error`` times the daily row count. There are
    therefore no false negatives, and false positives are within ``max_error`` of ``min_share``.
    """
    threshold = min_share - max_error / 2
    most_frequent = F.call_function(
        "approx_top_k",
        F.col("vehicle_id"),
        F.lit(ceil(1 / (min_share - max_error))),
        F.lit(ceil(10 / max_error)),
    )
    return (
        silver_df.filter(all_not_null("vehicle_id", "ingest_ts"))
        .groupBy(utc_date("ingest_ts").alias("day"))
        .agg(F.count("*").alias("day_rows"), most_frequent.alias("most_frequent"))
        .select(
            "day",
            "day_rows",
            F.inline("most_frequent").alias("vehicle_id", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("day_rows"))
        .select("day", "vehicle_id", "day_rows", "estimated_rows")
    )
