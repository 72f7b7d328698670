"""Append each vehicle's one-minute windows to Gold once they are finalized."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.functions.columns import is_true, all_not_null
from voltlake.functions.times import (
    MINUTE,
    timestamp_literal,
    next_boundary,
    is_within_seconds,
)
from voltlake.operators.gold import combine_windows, window_start, with_window_end
from voltlake.schemas import SILVER_SCHEMA, VEHICLE_WINDOWS_SCHEMA
from voltlake.sources.files import read_files
from voltlake.sources.partitioned import PartitionedTable, partition_by_hour
from voltlake.sources.scratch import materialized
from voltlake.sources.storage import Location
from voltlake.streaming.running import (
    UPSERT_TRIGGER_SECONDS,
    BatchStateStore,
    TriggerInterval,
    append_batch,
    format_change_id,
    start_foreach_batch_stream,
)

log = logging.getLogger(__name__)


def _to_single_event_windows(silver: DataFrame) -> DataFrame:
    """Convert timestamped rows to one-event windows, to merge with open windows in one shuffle."""
    single_events = silver.filter(all_not_null("event_ts")).select(
        F.col("vehicle_id").alias("vin"),
        window_start(),
        F.col("battery_percent").cast("double").alias("avg_battery_level"),
        F.col("speed_mph").alias("avg_speed"),
        F.lit(1).alias("total_events"),
    )
    return with_window_end(single_events)


@dataclass(frozen=True)
class VehicleWindowStream:
    """Aggregates event-time windows and finalizes them based on ingestion time.

    The high-water mark is the latest ``ingest_ts`` seen, so vehicle clock skew cannot affect it. A
    window stays in state until the mark is more than ``lateness_seconds`` past its end, and is then
    finalized. Rows whose own ``ingest_ts`` is past that cutoff are written to ``late_path``. All
    other rows are counted regardless of input order or batch boundaries: if a row's window has
    already been appended, the stored window is updated.
    """

    spark: SparkSession
    gold_path: str
    late_path: str
    checkpoint: str
    lateness_seconds: int = 10 * MINUTE

    def start(
        self, silver: DataFrame, every: TriggerInterval = UPSERT_TRIGGER_SECONDS
    ) -> StreamingQuery:
        if self._closed_marker().exists():
            raise RuntimeError(f"the input of {self.gold_path} was declared ended")
        output_paths = [self.gold_path, self.late_path]
        return start_foreach_batch_stream(
            silver, self._advance, output_paths, self.checkpoint, every
        )

    def close(self) -> None:
        """Mark the fully processed input as ended and flush the remaining open windows."""
        self._closed_marker().touch()
        state_store = self._open_windows()
        final_batch_id = state_store.next_batch()
        self._table().append(
            state_store.handed_to(final_batch_id), format_change_id(final_batch_id)
        )

    def windows(self) -> DataFrame:
        return self._table().read()

    def late_rows(self) -> DataFrame:
        return read_files(self.spark, self.late_path, SILVER_SCHEMA)

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = self._is_past(next_boundary("event_ts", MINUTE), F.col("ingest_ts"))
        append_batch(batch_df.filter(is_late), self.late_path, batch_id)

        prev_max_ingest_ts = timestamp_literal(self._clock(batch_id).read_json())
        max_ingest_micros = batch_df.agg(
            F.unix_micros(F.greatest(F.max("ingest_ts"), prev_max_ingest_ts))
        ).first()[0]
        was_finalized = self._is_past(F.col("window_end"), prev_max_ingest_ts)
        is_finalized = self._is_past(
            F.col("window_end"), timestamp_literal(max_ingest_micros)
        )
        state_store = self._open_windows()
        partial_windows = state_store.handed_to(batch_id).unionByName(
            _to_single_event_windows(batch_df.filter(~is_late))
        )
        with materialized(combine_windows(partial_windows, ["vin"])) as windows:
            self._amend(windows.filter(was_finalized), batch_id)
            self._table().append(
                windows.filter(is_finalized & ~was_finalized),
                format_change_id(batch_id),
            )
            state_store.hand_on(batch_id, windows.filter(~is_finalized))
        self._clock(batch_id + 1).write_json(max_ingest_micros)

    def _amend(self, updates: DataFrame, batch_id: int) -> None:
        """Merge updates into finalized windows. Only needed for input out of ingestion order."""
        table = self._table()
        if hours := table.partitions_of(updates):
            log.warning(
                "batch %d is out of arrival order; amending %d hours",
                batch_id,
                len(hours),
            )
            table.rewrite(
                hours,
                lambda existing: combine_windows(
                    existing.unionByName(updates), ["vin"]
                ),
                f"{format_change_id(batch_id)}-amended",
                updates.select("vin", "window_start"),
            )

    def _table(self) -> PartitionedTable:
        partitioning = partition_by_hour("window_start")
        return PartitionedTable(
            self.spark, self.gold_path, VEHICLE_WINDOWS_SCHEMA, partitioning
        )

    def _is_past(self, window_end: Column, timestamp: Column) -> Column:
        return is_true(~is_within_seconds(window_end, timestamp, self.lateness_seconds))

    def _open_windows(self) -> BatchStateStore:
        return BatchStateStore(
            self.spark, f"{self.checkpoint}/open_windows", VEHICLE_WINDOWS_SCHEMA
        )

    def _clock(self, batch_id: int) -> Location:
        """Return the file storing the high-water mark before a batch, in epoch microseconds."""
        return Location(self.spark, f"{self.checkpoint}/clock-{batch_id % 2}.json")

    def _closed_marker(self) -> Location:
        return Location(self.spark, f"{self.checkpoint}/closed")
