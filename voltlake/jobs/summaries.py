"""Store hourly sketches to estimate distinct counts over any period without scanning Silver."""

from pyspark.sql import DataFrame, SparkSession

from voltlake.operators.sketches import (
    HOURLY_SUMMARIES_SCHEMA,
    estimate_distinct_by_period,
    build_hourly_summaries,
)
from voltlake.sources.files import read_files


def write_summaries(silver: DataFrame, path: str, load_id: int = 0) -> None:
    """Write hourly summaries for a Silver load, including late rows. A retry overwrites its load."""
    build_hourly_summaries(silver).write.mode("overwrite").parquet(
        f"{path}/load={load_id}"
    )


def read_activity_counts(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct vehicles and event IDs per hour, day, week and overall, across all loads."""
    return estimate_distinct_by_period(read_files(spark, path, HOURLY_SUMMARIES_SCHEMA))
