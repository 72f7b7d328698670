"""Incremental trip sessionization. Late readings can extend or merge existing trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    time_bucket,
    time_bucket_start,
    is_within_seconds,
)
from voltlake.operators.readings import MAX_PAUSE_SECONDS, filter_attributable_rows
from voltlake.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, build_schema
from voltlake.sources.partitioned import PartitionedTable, Partitions, partition_by_hour
from voltlake.sources.scratch import materialized
from voltlake.streaming.running import (
    UPSERT_TRIGGER_SECONDS,
    TriggerInterval,
    format_change_id,
    start_foreach_batch_stream,
)

TRIPS_SCHEMA = build_schema(
    vehicle_id=STRING,
    trip_start=TIMESTAMP,
    trip_end=TIMESTAMP,
    event_count=LONG,
    max_speed_mph=DOUBLE,
    min_battery_percent=INT,
)

LONG_TRIP_SECONDS = 6 * HOUR


def trip_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the trip table, partitioned by end hour, with rare long trips in the null partition.

    Finding a reading's trip then only scans a few hourly partitions and the null partition,
    regardless of trip duration.
    """
    is_short = is_within_seconds("trip_start", "trip_end", LONG_TRIP_SECONDS)
    return PartitionedTable(
        spark,
        path,
        TRIPS_SCHEMA,
        partition_by_hour(F.when(is_short, F.col("trip_end"))),
    )


def _build_trip_fragments(silver: DataFrame, max_pause_seconds: int) -> DataFrame:
    """Aggregate readings with positive speed into one trip fragment per vehicle and time bucket.

    Each bucket is too short to contain a pause that would end a trip.
    """
    return (
        filter_attributable_rows(silver)
        .filter(F.col("speed_mph") > 0)
        .groupBy("vehicle_id", time_bucket("event_ts", max_pause_seconds))
        .agg(
            F.min("event_ts").alias("trip_start"),
            F.max("event_ts").alias("trip_end"),
            F.count("*").alias("event_count"),
            F.max("speed_mph").alias("max_speed_mph"),
            F.min("battery_percent").alias("min_battery_percent"),
        )
        .select(*TRIPS_SCHEMA.names)
    )


def _merge_adjacent_trips(trips: DataFrame, max_pause_seconds: int) -> DataFrame:
    """Use session windows to merge trips that overlap or are at most ``max_pause_seconds`` apart.

    Each vehicle contributes at most one fragment and one existing trip per time bucket,
    regardless of its event volume.
    """
    duration_seconds = (
        micros_between("trip_start", "trip_end").cast("decimal(18,0)")
        / MICROS_PER_SECOND
    )
    gap_duration = F.make_interval(
        secs=(duration_seconds + max_pause_seconds).cast("decimal(18,6)")
    )
    return (
        trips.withColumn("opens", F.col("trip_start"))
        .groupBy("vehicle_id", F.session_window("opens", gap_duration))
        .agg(
            F.min("trip_start").alias("trip_start"),
            F.max("trip_end").alias("trip_end"),
            F.sum("event_count").alias("event_count"),
            F.max("max_speed_mph").alias("max_speed_mph"),
            F.min("min_battery_percent").alias("min_battery_percent"),
        )
    )


def _get_candidate_partitions(
    table: PartitionedTable, fragments: DataFrame, max_pause_seconds: int
) -> Partitions:
    """Return the partitions that may contain trips the fragments could extend."""
    first_hour = time_bucket(add_seconds("trip_start", -max_pause_seconds), HOUR)
    last_hour = time_bucket(
        add_seconds("trip_end", max_pause_seconds + LONG_TRIP_SECONDS), HOUR
    )
    hours = fragments.select(F.explode(F.sequence(first_hour, last_hour)).alias("hour"))
    trip_bounds = dict.fromkeys(
        ["trip_start", "trip_end"], time_bucket_start(F.col("hour"), HOUR)
    )
    return [None, *table.partitions_of(hours.withColumns(trip_bounds))]


def start_trips(
    silver: DataFrame,
    path: str,
    checkpoint: str,
    every: TriggerInterval = UPSERT_TRIGGER_SECONDS,
    *,
    max_pause_seconds: int = MAX_PAUSE_SECONDS,
) -> StreamingQuery:
    """Start a stream that maintains a table of all trips, including those in progress.

    The table itself is the stream's state, so late rows are never dropped.
    """
    table = trip_table(silver.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        with materialized(
            _build_trip_fragments(batch_df, max_pause_seconds)
        ) as fragments:
            candidates = table.read(
                _get_candidate_partitions(table, fragments, max_pause_seconds)
            )
            existing = candidates.join(fragments, "vehicle_id", "semi")
            merged = _merge_adjacent_trips(
                existing.unionByName(fragments), max_pause_seconds
            )
            table.restate(existing, merged, format_change_id(batch_id))

    return start_foreach_batch_stream(silver, process_batch, [path], checkpoint, every)
