"""Erase vehicle data from every stored layer, e.g. for right-to-be-forgotten requests."""

import string
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake import schemas
from voltlake.functions.columns import is_true, all_not_null
from voltlake.functions.times import parse_iso_timestamp
from voltlake.jobs.gold import GoldTables, rebuild_gold
from voltlake.operators.gold import roll_up_to_fleet
from voltlake.sources.partitioned import (
    PartitionedTable,
    Partitions,
    partition_by_day,
    get_top_level_partitions,
)
from voltlake.sources.scratch import materialize


def _matches_vehicle_ids(vehicle_ids: Collection[str]) -> Column:
    """Match vehicle IDs, ignoring ASCII case and surrounding spaces since both vary by producer."""

    def normalize(vehicle_id: Column) -> Column:
        return F.translate(
            F.trim(vehicle_id), string.ascii_uppercase, string.ascii_lowercase
        )

    return is_true(
        normalize(F.col("vehicle_id")).isin(
            [normalize(F.lit(raw_id)) for raw_id in vehicle_ids]
        )
    )


@dataclass(frozen=True)
class Archive:
    """Bronze, Silver and Gold tables, partitioned by day to support row deletion."""

    bronze: PartitionedTable
    silver: PartitionedTable
    gold: GoldTables

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Archive":
        event_ts = parse_iso_timestamp("event_time")
        return cls(
            PartitionedTable(
                spark,
                f"{root}/bronze",
                schemas.BRONZE_SCHEMA,
                partition_by_day(event_ts),
            ),
            PartitionedTable(
                spark,
                f"{root}/silver",
                schemas.SILVER_SCHEMA,
                partition_by_day("event_ts"),
            ),
            GoldTables.under(spark, f"{root}/gold", hourly=False),
        )

    def create(self, bronze: DataFrame, silver: DataFrame) -> None:
        """Create the archive's Bronze and Silver tables, then build Gold from Silver."""
        self.bronze.create(bronze)
        self.silver.create(silver)
        rebuild_gold(self.silver.read(), self.gold)

    def erase(self, vehicle_ids: Collection[str]) -> DataFrame:
        """Delete the vehicles' rows and return before and after statistics per layer and day.

        Only the daily partitions containing those rows are rewritten, and none of their old files
        remain. An interrupted run is safe to retry: the vehicles' Gold rows are deleted last because
        they identify the fleet partitions to recompute.
        """
        should_erase = _matches_vehicle_ids(vehicle_ids)
        for table in self._layers().values():
            table.recover()
        before_df = materialize(self._census(should_erase).drop("events", "battery"))
        affected_partitions = defaultdict(list)
        for row in before_df.filter(all_not_null("found_in")).collect():
            affected_partitions[row.layer].append(row.found_in)
        self._restate_fleet(
            should_erase, get_top_level_partitions(affected_partitions["gold_vehicle"])
        )
        for layer in ("bronze", "silver", "gold_vehicle"):
            self._layers()[layer].purge(should_erase, affected_partitions[layer])
        combined_df = before_df.withColumnRenamed(
            "row_count", "rows_before"
        ).unionByName(self._census(), allowMissingColumns=True)
        return combined_df.groupBy("layer", "event_date").agg(
            F.sum("rows_before").alias("rows_before"),
            F.zeroifnull(F.sum("row_count")).alias("rows_after"),
            F.zeroifnull(F.sum("events")).alias("events_after"),
            F.min("battery").alias("min_battery_after"),
        )

    def _restate_fleet(self, should_erase: Column, partitions: Partitions) -> None:
        vehicle = self.gold.vehicle
        fleet = self.gold.fleet
        fleet.rewrite(
            partitions,
            lambda _: roll_up_to_fleet(vehicle.read(partitions).filter(~should_erase)),
        )
        # A minute with only one vehicle exposes that vehicle's values, so clear the spare copies too.
        fleet.blank_spares(partitions)

    def _layers(self) -> dict[str, PartitionedTable]:
        return {
            "bronze": self.bronze,
            "silver": self.silver,
            "gold_vehicle": self.gold.vehicle,
            "gold_fleet": self.gold.fleet,
        }

    def _census(self, predicate: Column | None = None) -> DataFrame:
        """Compute row counts and statistics per layer and day.

        Rows matching ``predicate`` are grouped separately, with their partition in ``found_in``.
        """
        metrics_by_layer = {
            "bronze": (F.lit(1), "payload.battery_percent"),
            "silver": (F.lit(1), "battery_percent"),
            "gold_vehicle": ("event_count", "min_battery_percent"),
            "gold_fleet": ("total_events", "min_battery_percent_fleet"),
        }

        def compute_daily_stats(layer: str, table: PartitionedTable) -> DataFrame:
            events_col, battery_col = metrics_by_layer[layer]
            day = table.partitioning["event_date"].alias("event_date")
            use_predicate = predicate is not None and table is not self.gold.fleet
            matched_partition = (
                F.when(predicate, table.label())
                if use_predicate
                else F.lit(None).cast("string")
            )
            grouped = table.read().groupBy(
                F.lit(layer).alias("layer"), day, matched_partition.alias("found_in")
            )
            return grouped.agg(
                F.count("*").alias("row_count"),
                F.sum(events_col).alias("events"),
                F.min(battery_col).alias("battery"),
            )

        return reduce(
            DataFrame.union,
            (compute_daily_stats(*layer) for layer in self._layers().items()),
        )
