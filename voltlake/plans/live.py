"""Named queries that run a streaming query over a stored table to completion and return its output.

All data available when a stream starts is processed in its first micro-batch. Results do not
depend on this: any batch order or size produces the same rows.
"""

from pyspark.sql import DataFrame, SparkSession

from voltlake import schemas
from voltlake.jobs.gold import GoldTables
from voltlake.sources.files import read_files
from voltlake.sources.scratch import create_scratch_dir
from voltlake.sources.tables import BRONZE, SILVER, TOPIC
from voltlake.streaming import aggregates
from voltlake.streaming.battery_alerts import BatteryAlertStream
from voltlake.streaming.layers import start_deduplicating, start_gold_upserts
from voltlake.streaming.outage_alerts import outage_alert_table, start_outage_alerts
from voltlake.streaming.running import AVAILABLE_NOW
from voltlake.streaming.trips import start_trips, trip_table
from voltlake.streaming.vehicle_windows import VehicleWindowStream


def _create_output_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = create_scratch_dir(spark, "stream")
    return f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into Silver, deduplicating to one row per event."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    bronze_df = BRONZE.stream(spark, data_dir)
    missing_key_path = create_scratch_dir(spark, "keyless")
    start_deduplicating(
        bronze_df, output, missing_key_path, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    return read_files(spark, output, schemas.SILVER_SCHEMA)


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into Gold directly from the Bronze stream and return the per-vehicle rows."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    tables = GoldTables.under(spark, output)
    start_gold_upserts(
        BRONZE.stream(spark, data_dir), tables, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    return tables.vehicle_rows()


def stream_gold_vehicle_window(
    spark: SparkSession,
    data_dir: str,
    *,
    lateness_seconds: int = VehicleWindowStream.lateness_seconds,
) -> DataFrame:
    """Append each per-vehicle one-minute window once, excluding rows beyond the allowed lateness."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    late_data_path = create_scratch_dir(spark, "late")
    stream = VehicleWindowStream(
        spark, output, late_data_path, checkpoint, lateness_seconds
    )
    stream.start(SILVER.stream(spark, data_dir), AVAILABLE_NOW).awaitTermination()
    stream.close()
    return stream.windows()


def stream_gold_fleet_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet metrics in one-minute windows, with an approximate distinct vehicle count."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    silver_df = SILVER.stream(spark, data_dir)
    aggregates.start_fleet_windows(
        silver_df, output, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    return aggregates.fleet_window_table(spark, output).read()


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest plausible reading for each vehicle."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    silver_df = SILVER.stream(spark, data_dir)
    aggregates.start_latest_state(
        silver_df, output, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    return aggregates.latest_state_table(spark, output).read()


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's message volume and acceptance rate in ten-minute sliding windows."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    messages_df = TOPIC.stream(spark, data_dir)
    aggregates.start_ingest_health(
        messages_df, output, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    return aggregates.ingest_health_table(spark, output).read()


def stream_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each reporting gap longer than ten minutes, closed on recovery."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    silver_df = SILVER.stream(spark, data_dir)
    start_outage_alerts(silver_df, output, checkpoint, AVAILABLE_NOW).awaitTermination()
    return outage_alert_table(spark, output).read()


def stream_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trips from the Silver stream."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    start_trips(
        SILVER.stream(spark, data_dir), output, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    return trip_table(spark, output).read()


def stream_low_battery_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    low_percent: int = BatteryAlertStream.low_percent,
    recovered_percent: int = BatteryAlertStream.recovered_percent,
) -> DataFrame:
    """Return an alert for each low-battery period, closed on recovery."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    stream = BatteryAlertStream(
        spark, output, checkpoint, low_percent, recovered_percent
    )
    stream.start(SILVER.stream(spark, data_dir), AVAILABLE_NOW).awaitTermination()
    return stream.alerts()
