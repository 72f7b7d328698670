"""Merge Bronze backlogs into a deduplicated Silver table with one row per event."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake import schemas
from voltlake.functions.columns import all_not_null
from voltlake.operators.cleaning import (
    EVENT_KEY,
    get_null_key_rows,
    deduplicate_keyed_events,
    to_silver,
)
from voltlake.sources.partitioned import PartitionedTable, partition_by_hour
from voltlake.sources.scratch import materialized

# Each row records the last merge that wrote it, and whether that merge inserted or updated it.
_STORED_EVENTS_SCHEMA = schemas.build_schema(
    schemas.SILVER_SCHEMA, merge_name=schemas.STRING, action=schemas.STRING
)
# Null-key rows are partitioned by merge name. This name is reserved for the initial load.
_INITIAL = "initial"


@dataclass(frozen=True)
class EventTable:
    """The latest record per event, partitioned by hour. Null-key rows go to ``keyless_path``."""

    spark: SparkSession
    path: str
    keyless_path: str

    def create(self, silver: DataFrame) -> None:
        """Create the table from an initial load of Silver rows."""
        null_merge_cols = dict.fromkeys(
            ["merge_name", "action"], F.lit(None).cast("string")
        )
        self._table().create(
            deduplicate_keyed_events(silver, latest=True).withColumns(null_merge_cols)
        )
        self._set_aside(silver, _INITIAL)

    def merge(self, bronze: DataFrame, name: str) -> None:
        """Clean a Bronze backlog and upsert its events, replacing matched rows in full.

        Bronze is read and cleaned once. Only the affected hourly partitions are read and rewritten.
        """
        if name == _INITIAL or not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"name the backlog by one word other than {_INITIAL!r}, not {name!r}"
            )
        table = self._table()
        has_key = all_not_null(*EVENT_KEY)
        # Cluster null-key rows within each file so that scanning for them skips most other data.
        flagged_df = (
            to_silver(bronze).sortWithinPartitions(has_key).withColumn("keyed", has_key)
        )
        with materialized(flagged_df) as cleaned_df:
            keyed_df, null_key_df = (
                cleaned_df.filter(predicate).drop("keyed")
                for predicate in ("keyed", "NOT keyed")
            )
            self._set_aside(null_key_df, name)
            partitions = table.partitions_of(keyed_df)
            backlog_df = deduplicate_keyed_events(keyed_df, latest=True)
            # Filtering to the affected rows takes extra scans, which only pay off if the shuffle
            # they avoid is larger than the backlog itself.
            is_small_backlog = _get_table_size_bytes(cleaned_df) < table.total_bytes(
                partitions
            )
            keys_df = (
                keyed_df.select(*EVENT_KEY).distinct() if is_small_backlog else None
            )
            table.rewrite(
                partitions,
                lambda existing_df: _upsert_events(existing_df, backlog_df, name),
                only=keys_df,
            )

    def with_actions(self, name: str) -> DataFrame:
        """Return all events, marked 'inserted', 'updated' or 'kept' by the latest merge, ``name``."""
        action = F.when(F.col("merge_name") == name, F.col("action")).otherwise("kept")
        return (
            self._table()
            .read()
            .select(*schemas.SILVER_SCHEMA.names, action.alias("action"))
        )

    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path, _STORED_EVENTS_SCHEMA, partition_by_hour("event_ts")
        )

    def _set_aside(self, silver: DataFrame, name: str) -> None:
        get_null_key_rows(silver).write.mode("overwrite").parquet(
            f"{self.keyless_path}/origin={name}"
        )


def _get_table_size_bytes(df: DataFrame) -> int:
    """Return a file-backed table's size from the plan statistics, without scanning it."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _upsert_events(
    existing_df: DataFrame, backlog_df: DataFrame, name: str
) -> DataFrame:
    """Upsert the backlog with a full outer join. Both sides have unique keys, so it cannot skew."""
    old_df = existing_df.select(
        *EVENT_KEY, F.struct(*existing_df.drop(*EVENT_KEY).columns).alias("old")
    )
    new_df = backlog_df.select(
        *EVENT_KEY, F.struct(*backlog_df.drop(*EVENT_KEY).columns).alias("new")
    )
    action = F.when(F.col("old").isNull(), "inserted").otherwise("updated")
    replacement = (
        F.col("new").withField("merge_name", F.lit(name)).withField("action", action)
    )
    joined_df = old_df.join(new_df, list(EVENT_KEY), "full")
    return joined_df.withColumn("winner", F.coalesce(replacement, "old")).select(
        *EVENT_KEY, "winner.*"
    )
