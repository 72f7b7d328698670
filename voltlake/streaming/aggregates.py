"""Continuously updated tables of streaming aggregates.

These streams use no watermark, so rows are never dropped as late, even with clock skew. State
still stays small: one entry per minute or per vehicle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.functions.columns import all_not_null
from voltlake.functions.times import MINUTE, floor_time, is_within_seconds
from voltlake.operators.cleaning import DEFAULT_CHECKS
from voltlake.operators.gold import window_measures, window_start, with_window_end
from voltlake.operators.messages import parse_messages
from voltlake.operators.readings import filter_attributable_rows
from voltlake.operators.sketches import distinct_sketch
from voltlake.schemas import (
    DOUBLE,
    FLEET_WINDOWS_SCHEMA,
    TIMESTAMP,
    LONG,
    PAYLOAD_SCHEMA,
    STRING,
    build_schema,
)
from voltlake.sources.partitioned import (
    PartitionedTable,
    partition_by_day,
    partition_by_hash,
)
from voltlake.sources.scratch import materialized
from voltlake.streaming.running import (
    UPSERT_TRIGGER_SECONDS,
    TriggerInterval,
    format_change_id,
    start_foreach_batch_stream,
    start_upsert_stream,
)

LATEST_STATE_SCHEMA = build_schema(
    build_schema(vehicle_id=STRING, event_ts=TIMESTAMP),
    PAYLOAD_SCHEMA,
    events_seen=LONG,
)
INGEST_HEALTH_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    messages=LONG,
    value_bytes=LONG,
    accepted=LONG,
    accepted_share=DOUBLE,
)

# 2^12 HyperLogLog registers give a 1.6% standard error with at most 4 kB of state per minute.
_VEHICLE_COUNT_PRECISION = 12
_STATE_BUCKETS = 16


def fleet_window_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, FLEET_WINDOWS_SCHEMA, partition_by_day("window_start")
    )


def start_fleet_windows(
    silver: DataFrame,
    path: str,
    checkpoint: str,
    every: TriggerInterval = UPSERT_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Start a stream that upserts one-minute fleet windows with approximate vehicle counts."""
    vehicle_count = F.hll_sketch_estimate(
        distinct_sketch("vehicle_id", _VEHICLE_COUNT_PRECISION)
    )
    windows = (
        silver.filter(all_not_null("event_ts"))
        .groupBy(window_start())
        .agg(vehicle_count.alias("total_vehicles"), *window_measures())
    )
    table = fleet_window_table(silver.sparkSession, path)
    return start_upsert_stream(
        with_window_end(windows), table, ["window_start"], checkpoint, every
    )


def latest_state_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        path,
        LATEST_STATE_SCHEMA,
        partition_by_hash("vehicle_id", _STATE_BUCKETS),
    )


def start_latest_state(
    silver: DataFrame,
    path: str,
    checkpoint: str,
    every: TriggerInterval = UPSERT_TRIGGER_SECONDS,
    *,
    max_lead_seconds: int = 5 * MINUTE,
) -> StreamingQuery:
    """Start a stream that upserts the latest reading for each vehicle.

    Readings timestamped more than ``max_lead_seconds`` after ingestion are ignored, as they would
    mask later updates. Ties are broken by lowest battery, highest speed, then highest odometer.
    """
    has_valid_ts = F.col("ingest_ts").isNull() | is_within_seconds(
        "ingest_ts", "event_ts", max_lead_seconds
    )
    sort_key = F.struct(
        "event_ts",
        -F.col("battery_percent"),
        "speed_mph",
        "odometer_miles",
        "battery_percent",
    )
    latest_states = (
        filter_attributable_rows(silver)
        .filter(has_valid_ts)
        .groupBy("vehicle_id")
        .agg(F.max(sort_key).alias("newest"), F.count("*").alias("events_seen"))
        .select("vehicle_id", "newest.*", "events_seen")
        .select(*LATEST_STATE_SCHEMA.names)
    )
    table = latest_state_table(silver.sparkSession, path)
    return start_upsert_stream(latest_states, table, ["vehicle_id"], checkpoint, every)


def ingest_health_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, INGEST_HEALTH_SCHEMA, partition_by_day("window_start")
    )


def _aggregate_health_totals(partial_totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("messages", "value_bytes", "accepted"))
    totals = partial_totals.groupBy("window_start", "window_end").agg(*sums)
    return totals.withColumn("accepted_share", F.col("accepted") / F.col("messages"))


def _aggregate_health_windows(messages: DataFrame, window_minutes: int) -> DataFrame:
    """Pre-aggregate messages by minute, then roll the totals up into sliding windows."""
    size = F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("size")
    per_minute = (
        parse_messages(messages, floor_time("msg_ts", MINUTE).alias("minute_ts"), size)
        .groupBy("minute_ts")
        .agg(
            F.count("*").alias("messages"),
            F.sum("size").alias("value_bytes"),
            F.count_if(DEFAULT_CHECKS.passed()).alias("accepted"),
        )
    )
    windowed = per_minute.select(
        "*", F.window("minute_ts", f"{window_minutes} minutes", "1 minute")
    )
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return _aggregate_health_totals(windowed.withColumns(bounds))


def start_ingest_health(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    every: TriggerInterval = UPSERT_TRIGGER_SECONDS,
    *,
    window_minutes: int = 10,
) -> StreamingQuery:
    """Start a stream that tracks topic volume and the Silver acceptance rate in sliding windows."""
    table = ingest_health_table(messages.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            _aggregate_health_windows(batch_df, window_minutes)
        ) as batch_totals:
            table.rewrite(
                table.partitions_of(batch_totals),
                lambda existing: _aggregate_health_totals(
                    existing.unionByName(batch_totals)
                ),
                format_change_id(batch_id),
            )

    return start_foreach_batch_stream(
        messages, process_batch, [path], checkpoint, every
    )
