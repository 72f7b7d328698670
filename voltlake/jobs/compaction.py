"""Compact the small files written by the Silver stream into a table partitioned by day."""

import logging
from collections.abc import Mapping
from datetime import date
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake import schemas
from voltlake.functions.times import utc_date
from voltlake.session import get_shuffle_partitions
from voltlake.sources.files import read_files
from voltlake.sources.releases import BlueGreenReleases, exclusive_run
from voltlake.sources.storage import Location

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted rows do not exactly match the source rows."""


class Fingerprint(NamedTuple):
    """A row count and an order-independent checksum of the rows."""

    rows: int
    checksum: int


def compute_daily_fingerprints(silver: DataFrame) -> dict[date | None, Fingerprint]:
    """Compute one fingerprint per day, matching the partitions of the compacted table."""
    # xxhash64 skips nulls, so include null flags to detect a value moving between columns.
    row_hash = F.xxhash64(*silver.columns, *map(F.isnull, silver.columns)).cast(
        "decimal(20,0)"
    )
    daily_df = silver.groupBy(utc_date("event_ts")).agg(F.count("*"), F.sum(row_hash))
    return {
        day: Fingerprint(row_count, int(checksum))
        for day, row_count, checksum in daily_df.collect()
    }


def _repartition_for_compaction(
    silver: DataFrame, days: Mapping[date | None, Fingerprint], num_files: int
) -> DataFrame:
    """Range-partition rows by day, keeping small days whole and splitting large ones by time."""
    rows_per_file = sum(fingerprint.rows for fingerprint in days.values()) / num_files
    large_days = [
        day for day, fingerprint in days.items() if fingerprint.rows > rows_per_file
    ]
    day = F.col("event_date")
    is_large_day = F.when(day.isNull(), None in large_days).otherwise(
        day.isin(large_days)
    )
    # A row ID breaks ties so that even a skewed timestamp, such as null, can span many files.
    indexed_df = silver.withColumns(
        {"event_date": utc_date("event_ts"), "place": F.monotonically_increasing_id()}
    )
    num_partitions = max(
        num_files, min(len(days), get_shuffle_partitions(silver.sparkSession))
    )
    intraday_keys = (
        F.when(is_large_day, F.col(col_name)) for col_name in ("event_ts", "place")
    )
    partitioned_df = indexed_df.repartitionByRange(
        num_partitions, day, *intraday_keys
    ).drop("place")
    return partitioned_df.sortWithinPartitions(day, "event_ts")


def compact_silver(
    spark: SparkSession,
    source_path: str,
    target_root: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> str:
    """Compact Silver under ``target_root``, validate and publish the release, and return its path.

    Large days are split into files of roughly the target size, each covering a narrow event-time
    range to enable data skipping. The source is not modified.
    """
    source = Location(spark, BlueGreenReleases(spark, source_path).resolve())
    if source.overlaps(Location(spark, target_root)):
        raise ValueError("the compacted table needs a location apart from its source")
    silver = read_files(spark, source.uri, schemas.SILVER_SCHEMA)
    num_files = max(1, ceil(source.total_bytes() / target_file_bytes))
    with exclusive_run(spark, target_root), BlueGreenReleases(
        spark, target_root
    ).next() as release_path:
        expected = compute_daily_fingerprints(silver)
        writer = _repartition_for_compaction(
            silver, expected, num_files
        ).write.partitionBy("event_date")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            release_path
        )
        actual = compute_daily_fingerprints(
            read_files(spark, release_path, schemas.SILVER_SCHEMA)
        )
        if mismatched_days := {
            str(day) for day, _ in actual.items() ^ expected.items()
        }:
            raise CompactionMismatchError(
                f"{release_path} differs from its source on {sorted(mismatched_days)}"
            )
    log.info("compacted %d days into %s", len(actual), release_path)
    return release_path


def describe_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics and the file count for each day of a compacted table."""
    compacted_df = spark.read.schema(
        f"{schemas.SILVER_SCHEMA.toDDL()}, event_date date"
    ).parquet(folder)
    per_file_and_vehicle = compacted_df.groupBy(
        "event_date", "_metadata.file_name", "vehicle_id"
    ).agg(
        F.count("*").alias("row_count"),
        F.sum("battery_percent").alias("battery_sum"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return per_file_and_vehicle.groupBy("event_date").agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.sum("battery_sum").alias("battery_sum"),
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
        F.count_distinct("file_name").alias("file_count"),
    )
