"""Outage alerts for vehicles that have stopped reporting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.functions.columns import all_not_null
from voltlake.functions.times import (
    MINUTE,
    timestamp_literal,
    add_seconds,
    utc_date,
    is_within_seconds,
)
from voltlake.operators.coverage import compute_activity_spans
from voltlake.schemas import TIMESTAMP, STRING, build_schema
from voltlake.sources.partitioned import PartitionedTable, partition_by_day
from voltlake.sources.scratch import materialized
from voltlake.streaming.running import (
    UPSERT_TRIGGER_SECONDS,
    BatchStateStore,
    TriggerInterval,
    format_change_id,
    start_foreach_batch_stream,
)

OUTAGE_ALERTS_SCHEMA = build_schema(
    vehicle_id=STRING, last_heard=TIMESTAMP, alert_ts=TIMESTAMP, recovered_ts=TIMESTAMP
)

_CONTACTS_SCHEMA = build_schema(
    vehicle_id=STRING, first_heard=TIMESTAMP, last_heard=TIMESTAMP
)


def outage_alert_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the alert table, partitioned by recovery day. Open alerts use the null partition."""
    return PartitionedTable(
        spark, path, OUTAGE_ALERTS_SCHEMA, partition_by_day("recovered_ts")
    )


def _to_boundary_events(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    boundaries = F.stack(F.lit(2), start_col, F.lit(1), end_col, F.lit(-1)).alias(
        "moment", "step"
    )
    return df.select("vehicle_id", boundaries)


def _alerts(
    spans: DataFrame,
    existing_alerts: DataFrame,
    now_micros: int | None,
    silence_seconds: int,
) -> DataFrame:
    """Find gaps in activity longer than ``silence_seconds`` using a sweep line.

    Each existing alert is treated as a gap in its vehicle's previously recorded span.
    """
    boundaries = _to_boundary_events(spans, "first_heard", "last_heard").union(
        _to_boundary_events(
            existing_alerts.filter(all_not_null("recovered_ts")),
            "recovered_ts",
            "last_heard",
        )
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("moment")
    intervals = boundaries.select(
        "vehicle_id",
        F.col("moment").alias("last_heard"),
        add_seconds("moment", silence_seconds).alias("alert_ts"),
        F.lead("moment").over(vehicle_window).alias("recovered_ts"),
        F.sum("step").over(vehicle_window).alias("cover"),
    )
    exceeds_threshold = ~is_within_seconds(
        "last_heard",
        F.coalesce("recovered_ts", timestamp_literal(now_micros)),
        silence_seconds,
    )
    return intervals.filter((F.col("cover") == 0) & exceeds_threshold)


def start_outage_alerts(
    silver: DataFrame,
    path: str,
    checkpoint: str,
    every: TriggerInterval = UPSERT_TRIGGER_SECONDS,
    *,
    silence_seconds: int = 10 * MINUTE,
) -> StreamingQuery:
    """Open an alert when a vehicle's inactivity exceeds ``silence_seconds``; close it on recovery.

    The current time is the latest ``ingest_ts`` seen, never the wall clock. An out-of-order row
    shortens, splits or retracts the alert it falls in, so results do not depend on input order or
    batch boundaries. State is one row per vehicle. Each batch is reduced to two timestamps per
    vehicle and time bucket before sorting, and reads only alerts that are open or end after its
    earliest timestamp.
    """
    table = outage_alert_table(silver.sparkSession, path)
    state_store = BatchStateStore(
        silver.sparkSession, f"{checkpoint}/contacts", _CONTACTS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_spans = compute_activity_spans(
            batch_df, "ingest_ts", silence_seconds
        ).withColumn("is_new", F.lit(True))
        old_spans = state_store.handed_to(batch_id)
        table.recover()
        with materialized(
            new_spans.unionByName(old_spans, allowMissingColumns=True)
        ) as spans:
            batch_start = F.min(F.when(F.col("is_new"), F.col("first_heard")))
            start_micros, first_day, now_micros = spans.agg(
                F.unix_micros(batch_start),
                utc_date(batch_start),
                F.unix_micros(F.max("last_heard")),
            ).first()
            days = [
                day for day in table.partitions() if first_day and day >= str(first_day)
            ]
            needs_recompute = F.isnull("recovered_ts") | (
                F.col("recovered_ts") > timestamp_literal(start_micros)
            )
            existing_alerts = table.read([None, *days]).filter(needs_recompute)
            table.restate(
                existing_alerts,
                _alerts(spans, existing_alerts, now_micros, silence_seconds),
                format_change_id(batch_id),
            )
            merged_spans = spans.groupBy("vehicle_id").agg(
                F.min("first_heard").alias("first_heard"),
                F.max("last_heard").alias("last_heard"),
            )
            state_store.hand_on(batch_id, merged_spans)

    return start_foreach_batch_stream(
        silver.select("vehicle_id", "ingest_ts"),
        process_batch,
        [path],
        checkpoint,
        every,
    )
