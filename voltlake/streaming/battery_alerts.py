"""Low-battery alerts with hysteresis: an alert does not fire again until the battery recovers."""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, StructType

from voltlake.functions.times import HOUR, floor_time, utc_date
from voltlake.operators.joins import join_lookup
from voltlake.operators.readings import (
    EVENT_TIME_SEQUENCE,
    filter_attributable_rows,
    vehicle_sequence_spec,
    merge_readings,
)
from voltlake.operators.sequences import Fields, lowest, aggregate_runs
from voltlake.schemas import TIMESTAMP, INT, STRING, build_schema
from voltlake.sources.partitioned import (
    PartitionedTable,
    Partitioning,
    partition_by_day,
    partition_by_hash,
    partition_by_hour,
)
from voltlake.sources.scratch import materialized
from voltlake.streaming.running import (
    UPSERT_TRIGGER_SECONDS,
    TriggerInterval,
    format_change_id,
    start_foreach_batch_stream,
)

BATTERY_ALERTS_SCHEMA = build_schema(
    vehicle_id=STRING,
    opened_ts=TIMESTAMP,
    opening_percent=INT,
    closed_ts=TIMESTAMP,
    lowest_percent=INT,
)

_READINGS_SCHEMA = build_schema(
    vehicle_id=STRING, event_ts=TIMESTAMP, battery_percent=INT
)
_BATTERY_RUNS_SCHEMA = build_schema(_READINGS_SCHEMA, lowest_percent=INT)
_CALENDARS_SCHEMA = build_schema(
    vehicle_id=STRING,
    heard_days=ArrayType(DateType()),
    recovered_days=ArrayType(DateType()),
)
_CALENDAR_BUCKETS = 16
_VEHICLE_HOUR_KEYS = ["vehicle_id", "hour"]
_VEHICLE_DAY_KEYS = ["vehicle_id", "day"]


def _add_hour_and_day(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"hour": floor_time("event_ts", HOUR), "day": utc_date("event_ts")}
    )


def _deduplicate_levels(readings: DataFrame) -> DataFrame:
    min_battery = F.min("battery_percent").alias("battery_percent")
    return readings.groupBy("vehicle_id", "event_ts").agg(min_battery)


def _get_affected_calendars(
    calendar_table: PartitionedTable, affected_hours: DataFrame
) -> DataFrame:
    """Return each affected vehicle's ``new_days``, ``heard_days`` and unaffected recovered days."""
    new_days = affected_hours.groupBy("vehicle_id").agg(
        F.collect_set(utc_date("hour")).alias("new_days")
    )
    existing = calendar_table.read(calendar_table.partitions_of(affected_hours))
    return new_days.join(existing, "vehicle_id", "left").select(
        "vehicle_id",
        "new_days",
        F.array_union(F.coalesce("heard_days", F.array()), "new_days").alias(
            "heard_days"
        ),
        F.array_except(F.coalesce("recovered_days", F.array()), "new_days").alias(
            "fences"
        ),
    )


def _get_days_to_recompute(calendars: DataFrame) -> DataFrame:
    """Return each affected day and the days with readings up to the nearest boundary on each side.

    Boundaries (``fences``) are unaffected days with a recovered reading, so no alert crosses one.
    """
    affected_day = F.col("touched")
    day_ranges = calendars.withColumn("touched", F.explode("new_days")).select(
        "vehicle_id",
        F.array_max(F.filter("fences", lambda day: day < affected_day)).alias("first"),
        F.array_min(F.filter("fences", lambda day: day > affected_day)).alias("last"),
        "heard_days",
    )
    is_in_range = F.col("day").between(
        F.coalesce("first", "day"), F.coalesce("last", "day")
    )
    days = day_ranges.withColumn("day", F.explode("heard_days")).filter(is_in_range)
    return days.select(*_VEHICLE_DAY_KEYS).distinct()


@dataclass(frozen=True)
class BatteryAlertStream:
    """Opens an alert below ``low_percent`` and closes it at or above ``recovered_percent``.

    A late reading can open, shift, split or merge alerts at any point in the past, so three state
    tables are stored under the checkpoint. ``readings`` holds deduplicated readings, partitioned
    by hour. ``spells`` holds runs of consecutive low or recovered readings per vehicle and hour.
    ``calendars`` lists each vehicle's days with readings and days with a recovered reading.

    Each batch rereads only the affected hours. It derives alerts from both the old and the updated
    runs between the nearest recovered days, and writes the difference.
    """

    spark: SparkSession
    path: str
    checkpoint: str
    low_percent: int = 20
    recovered_percent: int = 30

    def __post_init__(self) -> None:
        if self.recovered_percent < self.low_percent:
            raise ValueError(
                "a battery cannot count as recovered while it is still low"
            )

    def start(
        self, silver: DataFrame, every: TriggerInterval = UPSERT_TRIGGER_SECONDS
    ) -> StreamingQuery:
        readings = filter_attributable_rows(silver).select(*_READINGS_SCHEMA.names)
        return start_foreach_batch_stream(
            readings, self._absorb, [self.path], self.checkpoint, every
        )

    def alerts(self) -> DataFrame:
        return self._alert_table().read()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        change_id = format_change_id(batch_id)
        reading_table = self._state_table(
            "readings", _READINGS_SCHEMA, partition_by_hour("event_ts")
        )
        run_table = self._state_table(
            "spells", _BATTERY_RUNS_SCHEMA, partition_by_day("event_ts")
        )
        by_vehicle = partition_by_hash("vehicle_id", _CALENDAR_BUCKETS)
        calendar_table = self._state_table("calendars", _CALENDARS_SCHEMA, by_vehicle)
        with ExitStack() as stack:

            def materialize(df: DataFrame) -> DataFrame:
                return stack.enter_context(materialized(df))

            affected_hours = materialize(
                _add_hour_and_day(batch_df).groupBy(*_VEHICLE_HOUR_KEYS).count()
            )
            hours = reading_table.partitions_of(
                affected_hours.withColumnRenamed("hour", "event_ts")
            )
            reading_table.rewrite(
                hours,
                lambda existing: _deduplicate_levels(existing.union(batch_df)),
                change_id,
            )
            readings = join_lookup(
                _add_hour_and_day(reading_table.read(hours)),
                affected_hours,
                _VEHICLE_HOUR_KEYS,
                "count",
            )

            calendars = materialize(
                _get_affected_calendars(calendar_table, affected_hours)
            )
            days_to_recompute = materialize(_get_days_to_recompute(calendars))
            days = [
                str(day)
                for (day,) in days_to_recompute.select("day").distinct().collect()
            ]
            old_runs = _add_hour_and_day(run_table.read(days)).join(
                days_to_recompute, _VEHICLE_DAY_KEYS, "semi"
            )
            unchanged_runs = old_runs.join(affected_hours, _VEHICLE_HOUR_KEYS, "anti")
            new_runs = materialize(
                unchanged_runs.unionByName(_add_hour_and_day(self._spells(readings)))
            )

            # Update alerts first: only they depend on the runs as they were before this batch.
            self._alert_table().restate(
                self._alerts(old_runs), self._alerts(new_runs), change_id
            )
            run_table.restate(old_runs, new_runs, change_id)
            calendar_table.upsert(
                materialize(self._renewed(calendars, new_runs)),
                ["vehicle_id"],
                change_id,
            )

    def _renewed(self, calendars: DataFrame, runs: DataFrame) -> DataFrame:
        recovered_by_vehicle = runs.filter(~self._is_low(runs)).groupBy("vehicle_id")
        recoveries = recovered_by_vehicle.agg(F.collect_set("day").alias("found"))
        recovered_days = F.array_union("fences", F.coalesce("found", F.array())).alias(
            "recovered_days"
        )
        return calendars.join(recoveries, "vehicle_id", "left").select(
            "vehicle_id", "heard_days", recovered_days
        )

    def _spells(self, readings: DataFrame) -> DataFrame:
        """Return each run's first reading and minimum level, ignoring levels between thresholds."""

        def is_same_run(prev: Fields, curr: Fields) -> Column:
            same_hour = floor_time(prev["event_ts"], HOUR) == floor_time(
                curr["event_ts"], HOUR
            )
            return same_hour & (self._is_low(prev) == self._is_low(curr))

        battery = F.col("battery_percent")
        is_in_deadband = (battery >= self.low_percent) & (
            battery < self.recovered_percent
        )
        merged = merge_readings(readings, "battery_percent")
        low_or_recovered = merged.filter(~is_in_deadband)
        runs = aggregate_runs(
            low_or_recovered,
            EVENT_TIME_SEQUENCE,
            is_same_run,
            {"lowest_percent": (lowest, battery)},
        )
        return runs.select(
            "vehicle_id",
            F.col("first_event_ts").alias("event_ts"),
            F.col("first_battery_percent").alias("battery_percent"),
            "lowest_percent",
        )

    def _alerts(self, runs: DataFrame) -> DataFrame:
        """Merge consecutive low runs and the recovered run that follows them into one alert."""
        episodes = aggregate_runs(
            runs.select(*_BATTERY_RUNS_SCHEMA.names),
            vehicle_sequence_spec(),
            lambda prev, curr: self._is_low(prev),
            {"lowest_percent": (lowest, F.col("lowest_percent"))},
            keep=F.col("first_battery_percent") < self.low_percent,
        )
        has_recovered = F.col("last_battery_percent") >= self.recovered_percent
        return episodes.select(
            "vehicle_id",
            F.col("first_event_ts").alias("opened_ts"),
            F.col("first_battery_percent").alias("opening_percent"),
            F.when(has_recovered, F.col("last_event_ts")).alias("closed_ts"),
            "lowest_percent",
        )

    def _is_low(self, reading: Fields) -> Column:
        return reading["battery_percent"] < self.low_percent

    def _alert_table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path, BATTERY_ALERTS_SCHEMA, partition_by_day("opened_ts")
        )

    def _state_table(
        self, name: str, schema: StructType, partitioning: Partitioning
    ) -> PartitionedTable:
        table = PartitionedTable(
            self.spark, f"{self.checkpoint}/{name}", schema, partitioning
        )
        table.recover()
        return table
