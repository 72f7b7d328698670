"""Named queries that monitor the feed's completeness, quality and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from voltlake.jobs.summaries import write_summaries, read_activity_counts
from voltlake.operators import (
    clocks,
    coverage,
    delivery,
    quality,
    sketches,
    topic_audit,
)
from voltlake.operators.readings import MAX_PAUSE_SECONDS
from voltlake.sources.scratch import create_scratch_dir
from voltlake.sources.tables import BRONZE, SILVER, TOPIC


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile message counts across layers by topic partition and hour."""
    return topic_audit.reconcile_layers(TOPIC.read(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets that are missing from the topic."""
    return topic_audit.find_offset_gaps(TOPIC.read(spark, data_dir))


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's partition skew per hour."""
    return topic_audit.compute_partition_skew(TOPIC.read(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the fields and types that producers actually send."""
    return topic_audit.detect_schema_drift(TOPIC.read(spark, data_dir))


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the failures of each data quality check by source."""
    return quality.summarize_quality_by_source(BRONZE.read(spark, data_dir))


def event_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids shared by distinct events."""
    return quality.find_event_id_collisions(SILVER.read(spark, data_dir))


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered events per day, and those redelivered with conflicting values."""
    return quality.count_resend_conflicts(SILVER.read(spark, data_dir))


def vehicle_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled vehicle ids to their canonical spelling."""
    return quality.find_vehicle_id_variants(SILVER.read(spark, data_dir))


def vehicle_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's clock offset and glitch frequency."""
    return clocks.compute_clock_offsets(SILVER.read(spark, data_dir))


def odometer_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect odometer readings that decrease or jump implausibly."""
    return quality.odometer_faults(SILVER.read(spark, data_dir))


def frozen_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of constant speed and odometer readings while a vehicle reports that it is moving."""
    return quality.frozen_sensor_runs(SILVER.read(spark, data_dir))


def telemetry_gaps(
    spark: SparkSession, data_dir: str, *, max_pause_seconds: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Find gaps between a vehicle's readings that exceed ``max_pause_seconds``."""
    return coverage.find_telemetry_gaps(SILVER.read(spark, data_dir), max_pause_seconds)


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vehicle's completeness against the ten-second reporting interval while active."""
    return coverage.compute_reporting_completeness(SILVER.read(spark, data_dir))


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a source delivers at most 10% of its baseline volume."""
    return coverage.detect_source_outages(SILVER.read(spark, data_dir))


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which ingest volume spikes or drops relative to the preceding hour."""
    return coverage.detect_volume_anomalies(SILVER.read(spark, data_dir))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ingest lag percentiles per source and day."""
    return delivery.compute_lag_percentiles(SILVER.read(spark, data_dir))


def ingest_lag_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's baseline ingest lag, excluding outliers."""
    return delivery.compute_lag_baseline(SILVER.read(spark, data_dir))


def late_gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restatements of previously published Gold rows in each ten-minute refresh."""
    return delivery.count_gold_restatements(SILVER.read(spark, data_dir))


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and lateness of out-of-order events per vehicle."""
    return delivery.summarize_out_of_order_events(SILVER.read(spark, data_dir))


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle and event id counts per period from persisted hourly summaries."""
    path = create_scratch_dir(spark, "summaries")
    write_summaries(SILVER.read(spark, data_dir), path)
    return read_activity_counts(spark, path)


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of speed and battery level."""
    return sketches.estimate_daily_quantiles(SILVER.read(spark, data_dir))


def approx_chatty_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter vehicles, with approximate event counts."""
    return sketches.find_heavy_hitter_vehicles(SILVER.read(spark, data_dir))
