"""Named queries that move data through the Bronze, Silver and Gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake import schemas
from voltlake.jobs.gold import GoldTables, ServedGold, rebuild_gold
from voltlake.jobs.quarantine import (
    REJECTS_SCHEMA,
    clean_with_quarantine,
    redrive_dead_letters,
    write_dead_letters,
)
from voltlake.operators import cleaning, clocks, dashboard, gold, messages
from voltlake.sources.database import open_database
from voltlake.sources.files import read_files
from voltlake.sources.scratch import materialize, create_scratch_dir
from voltlake.sources.tables import BRONZE, SILVER, TOPIC
from voltlake.sources.topic import FolderTopic
from voltlake.streaming.chain import Lake
from voltlake.streaming.layers import start_cleaning, start_landing
from voltlake.streaming.running import AVAILABLE_NOW


def topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire topic into Bronze and return it with the payload flattened."""
    scratch_dir = create_scratch_dir(spark, "landing")
    topic = FolderTopic(TOPIC.path(data_dir))
    start_landing(
        spark,
        topic,
        f"{scratch_dir}/bronze",
        f"{scratch_dir}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    return messages.flatten_payload(
        read_files(spark, f"{scratch_dir}/bronze", schemas.BRONZE_SCHEMA)
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of Bronze into Silver and return the Silver table."""
    scratch_dir = create_scratch_dir(spark, "cleaning")
    start_cleaning(
        spark,
        BRONZE.path(data_dir),
        f"{scratch_dir}/silver",
        f"{scratch_dir}/checkpoint",
        AVAILABLE_NOW,
        max_files=None,
    ).awaitTermination()
    return read_files(spark, f"{scratch_dir}/silver", schemas.SILVER_SCHEMA)


def silver_to_gold(
    spark: SparkSession, data_dir: str, *, jdbc_url: str = ""
) -> DataFrame:
    """Rebuild Gold in the lake and the serving database, and return the union of both Gold tables."""
    tables = GoldTables.under(spark, create_scratch_dir(spark, "gold"), hourly=False)
    with open_database(spark, jdbc_url) as database:
        rebuild_gold(SILVER.read(spark, data_dir), tables, database)
    return gold.union_levels(tables.vehicle_rows(), tables.fleet_rows())


def topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic through persisted Bronze and Silver tables and return per-vehicle Gold."""
    lake = Lake(spark, create_scratch_dir(spark, "lake"))
    lake.run(FolderTopic(TOPIC.path(data_dir)))
    return lake.gold().vehicle_rows()


def topic_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    max_topic_files: int = 0,
    max_bronze_files: int = 1,
    jdbc_url: str = "",
) -> DataFrame:
    """Process a topic backlog into the serving database and query the main dashboard panels from it.

    ``max_topic_files`` and ``max_bronze_files`` cap each stream's files per micro-batch; 0 means no limit.
    """
    lake = Lake(spark, create_scratch_dir(spark, "lake"), max_bronze_files)
    with open_database(spark, jdbc_url) as database:
        lake.run(FolderTopic(TOPIC.path(data_dir), max_files=max_topic_files), database)
        served_gold = ServedGold(database)
        return materialize(
            dashboard.main_panels(served_gold.vehicle_rows(), served_gold.fleet_rows())
        )


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver events to a topic and read them back."""
    topic = FolderTopic(create_scratch_dir(spark, "topic"))
    topic.publish(messages.encode_events(SILVER.read(spark, data_dir)))
    return messages.envelopes(topic.read(spark))


def silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver with non-null checks on both ids and the event time, in addition to range checks."""
    return cleaning.to_silver(BRONZE.read(spark, data_dir), strict=True)


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Silver, keeping the first delivery of each event."""
    return cleaning.deduplicate(SILVER.read(spark, data_dir))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows quarantined by the range checks, with their rejection reasons."""
    scratch_dir = create_scratch_dir(spark, "quarantine")
    clean_with_quarantine(
        BRONZE.read(spark, data_dir), f"{scratch_dir}/silver", f"{scratch_dir}/rejects"
    )
    return read_files(spark, f"{scratch_dir}/rejects", REJECTS_SCHEMA)


def bronze_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write topic messages that do not parse cleanly as dead letters and return their metadata."""
    path = f"{create_scratch_dir(spark, 'quarantine')}/letters"
    dead_letters_df = write_dead_letters(TOPIC.read(spark, data_dir), path)
    value_bytes = F.octet_length("msg_value").alias("value_bytes")
    return dead_letters_df.select(
        "msg_partition", "msg_offset", "msg_ts", "reason", value_bytes
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and redrive the dead letters, and return the recovered Silver rows."""
    scratch_dir = create_scratch_dir(spark, "redrive")
    dead_letter_path = f"{scratch_dir}/letters"
    topic = FolderTopic(f"{scratch_dir}/topic")
    write_dead_letters(TOPIC.read(spark, data_dir), dead_letter_path)
    redrive_dead_letters(spark, dead_letter_path, topic)
    return cleaning.to_silver(messages.parse_messages(topic.read(spark)))


def silver_clock_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct Silver timestamps affected by fast clocks, clock glitches or unparseable values."""
    return clocks.repair_clocks(SILVER.read(spark, data_dir))


def gold_vehicle_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-vehicle minute metrics without persisting them."""
    return gold.aggregate_vehicle_minutes(SILVER.read(spark, data_dir))


def gold_fleet_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet minute metrics without persisting them."""
    return gold.aggregate_fleet_minutes(SILVER.read(spark, data_dir))


def gold_vehicle_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average battery level and speed per vehicle in one-minute windows."""
    return gold.aggregate_vehicle_windows(SILVER.read(spark, data_dir))


def gold_fleet_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet metrics in one-minute windows, with an exact distinct vehicle count."""
    return gold.aggregate_fleet_windows(gold_vehicle_window(spark, data_dir))
