"""Helpers for starting streams, with idempotent sinks and state that make batch replays safe.

Every ``start_*`` function in this package takes ``every``: the trigger interval in seconds, or
:data:`AVAILABLE_NOW` to process all available input and then stop.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from voltlake.sources.files import read_files
from voltlake.sources.partitioned import PartitionedTable
from voltlake.sources.scratch import materialized
from voltlake.sources.storage import Location

TriggerInterval = int | None
AVAILABLE_NOW: TriggerInterval = None

APPEND_TRIGGER_SECONDS = 5
# Rewriting partitions adds per-batch overhead, so these streams use fewer, larger batches.
UPSERT_TRIGGER_SECONDS = 60


class CheckpointMismatchError(RuntimeError):
    """Raised when a checkpoint is inconsistent with an output directory."""


def _validate_checkpoint_matches_outputs(
    spark: SparkSession, checkpoint: str, output_paths: Sequence[str]
) -> None:
    """Reject a new checkpoint with non-empty output, or a used checkpoint with missing output.

    Sinks skip batch IDs they have committed, and sources skip input they have already delivered,
    so either combination would cause silent data loss.
    """
    has_offsets = (Location(spark, checkpoint) / "offsets").has_files()
    for output in (Location(spark, path) for path in output_paths):
        if has_offsets and not output.exists():
            raise CheckpointMismatchError(
                f"{checkpoint} has been used, but {output.uri} is missing"
            )
        if not has_offsets and output.has_files():
            raise CheckpointMismatchError(
                f"{output.uri} holds files that {checkpoint} knows nothing of"
            )
        output.make_folder()


def _writer(
    df: DataFrame, checkpoint: str, output_paths: Sequence[str], every: TriggerInterval
) -> DataStreamWriter:
    _validate_checkpoint_matches_outputs(df.sparkSession, checkpoint, output_paths)
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if every is AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{every} seconds")


def start_append_stream(
    df: DataFrame, path: str, checkpoint: str, every: TriggerInterval
) -> StreamingQuery:
    """Append a stream to a Parquet directory. Readers only see files from committed batches."""
    return _writer(df, checkpoint, [path], every).start(path, format="parquet")


def start_foreach_batch_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_paths: Sequence[str],
    checkpoint: str,
    every: TriggerInterval,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its ID. A restart may replay the last batch."""
    writer = _writer(df, checkpoint, output_paths, every)
    return writer.outputMode("update").foreachBatch(process_batch).start()


def start_upsert_stream(
    df: DataFrame,
    table: PartitionedTable,
    keys: Sequence[str],
    checkpoint: str,
    every: TriggerInterval,
) -> StreamingQuery:
    """Sync ``table`` with a streaming aggregate by upserting each batch's changed groups."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as updates:
            table.upsert(updates, keys, format_change_id(batch_id))

    return start_foreach_batch_stream(df, upsert_batch, [table.path], checkpoint, every)


def format_change_id(batch_id: int) -> str:
    """Return the change ID that a table uses to record a batch as applied."""
    return f"batch-{batch_id}"


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to its own subdirectory, which is overwritten if the batch is replayed."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


@dataclass(frozen=True)
class BatchStateStore:
    """State carried between micro-batches, stored in two alternating directories.

    A batch never overwrites the directory it reads, so it is safe to replay. This is for streams
    driven by ingestion time, which Spark's event-time state cannot track without running Python
    on all of a vehicle's rows in a single task.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def handed_to(self, batch_id: int) -> DataFrame:
        state_dir = Location(self.spark, f"{self.folder}/turn-{batch_id % 2}")
        if batch_id == 0:
            state_dir.make_folder()
        return read_files(self.spark, state_dir.uri, self.schema)

    def hand_on(self, batch_id: int, df: DataFrame) -> None:
        next_state_dir = f"{self.folder}/turn-{(batch_id + 1) % 2}"
        df.select(*self.schema.names).write.mode("overwrite").parquet(next_state_dir)
        self._progress().write_json({"next_batch": batch_id + 1})

    def next_batch(self) -> int:
        """Return the ID of the batch that will read the most recently saved state."""
        return (self._progress().read_json() or {}).get("next_batch", 0)

    def _progress(self) -> Location:
        return Location(self.spark, f"{self.folder}/progress.json")
