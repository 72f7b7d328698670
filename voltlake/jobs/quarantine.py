"""Store rejected rows and dead letters that the pipeline would otherwise drop silently."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voltlake import schemas
from voltlake.operators.cleaning import (
    DEFAULT_CHECKS,
    REJECT_REASONS,
    RangeChecks,
    get_rejected_rows,
    to_silver,
)
from voltlake.operators.messages import dead_letters, encode_bronze, mend_dead_letters
from voltlake.sources.files import read_files
from voltlake.sources.storage import Location
from voltlake.sources.topic import Topic

log = logging.getLogger(__name__)

REJECTS_SCHEMA = schemas.build_schema(
    schemas.ENVELOPE_SCHEMA, schemas.PAYLOAD_SCHEMA, reason=schemas.STRING
)
DEAD_LETTERS_SCHEMA = schemas.build_schema(schemas.TOPIC_SCHEMA, reason=schemas.STRING)


@dataclass(frozen=True)
class CleaningCounts:
    """Counts of Bronze rows read, accepted and rejected (by reason)."""

    read: int
    accepted: int
    rejected: dict[str, int]


def clean_with_quarantine(
    bronze: DataFrame,
    silver_path: str,
    quarantine_path: str,
    checks: RangeChecks = DEFAULT_CHECKS,
) -> CleaningCounts:
    """Route each Bronze row to Silver or quarantine and return counts. Both paths must be new."""
    spark = bronze.sparkSession
    to_silver(bronze, checks).write.parquet(silver_path)
    get_rejected_rows(bronze, checks).write.parquet(quarantine_path)
    quarantine_df = read_files(spark, quarantine_path, REJECTS_SCHEMA)
    counts_by_reason = dict(quarantine_df.groupBy("reason").count().collect())
    counts = CleaningCounts(
        read=bronze.count(),
        accepted=read_files(spark, silver_path, schemas.SILVER_SCHEMA).count(),
        rejected={reason: counts_by_reason.get(reason, 0) for reason in REJECT_REASONS},
    )
    log.info("cleaned Bronze: %s", counts)
    return counts


def write_dead_letters(messages: DataFrame, path: str) -> DataFrame:
    """Write malformed messages, bytes unchanged, to a new directory and return the stored rows."""
    dead_letters(messages).write.parquet(path)
    return read_files(messages.sparkSession, path, DEAD_LETTERS_SCHEMA)


def redrive_dead_letters(spark: SparkSession, path: str, topic: Topic) -> bool:
    """Repair the recoverable events in a dead-letter directory and republish them as valid messages.

    Writes a marker file afterwards. Returns False without publishing if the marker already exists.
    """
    marker = Location(spark, path) / "_redriven"
    if marker.exists():
        return False
    topic.publish(
        encode_bronze(mend_dead_letters(read_files(spark, path, DEAD_LETTERS_SCHEMA)))
    )
    marker.touch()
    return True
