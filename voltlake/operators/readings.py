"""Time-ordered vehicle readings, the input to most per-vehicle analyses.

A *reading* is a vehicle's measurements at one timestamp. Silver may contain duplicates, and resent
values may conflict, so rows are deduplicated by vehicle and timestamp using max speed, min battery
and max odometer. Rows with a null vehicle id or timestamp are excluded.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import all_not_null
from voltlake.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    hours_between,
    seconds_between,
    time_bucket,
    is_within_seconds,
)
from voltlake.operators.sequences import (
    BLOCK_COLUMN,
    SequenceSpec,
    exceeds_task_capacity,
    with_neighbours,
)
from voltlake.session import get_shuffle_partitions

POLL_SECONDS = 10
MAX_PAUSE_SECONDS = 5 * MINUTE
MAX_PLAUSIBLE_MPH = 200

# Each vehicle's rows are sorted in time blocks. Skewed blocks are split into shorter ones.
BLOCK_SECONDS = 15 * MINUTE
SHORT_BLOCK_SECONDS = 3
SKEWED_BLOCK_ROWS = 10_000

EVENT_TIME_SEQUENCE = SequenceSpec(["vehicle_id"], "event_ts")

_MERGE_AGGS = {"speed_mph": F.max, "battery_percent": F.min, "odometer_miles": F.max}


def filter_attributable_rows(silver_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null vehicle id and event timestamp."""
    return silver_df.filter(all_not_null("vehicle_id", "event_ts"))


def vehicle_sequence_spec(
    order: str = "event_ts", block_seconds: int = BLOCK_SECONDS
) -> SequenceSpec:
    """Return a spec that orders each vehicle's rows by the timestamp column ``order``."""
    return SequenceSpec(["vehicle_id"], order, floor_time(order, block_seconds))


def _measure_block_skew(df: DataFrame, block_hash: Column) -> tuple[int, list[int]]:
    """Return the total row count and the ``block_hash`` values of the skewed blocks.

    Only the largest blocks are returned, at most one per shuffle partition. If more blocks than
    that exceed task capacity, all of those are returned; they are still fewer than the sort tasks.
    """
    is_total = F.isnull("place")
    max_blocks = get_shuffle_partitions(df.sparkSession)
    counts_df = df.select(block_hash.alias("place")).rollup("place").count()
    skew_stats_df = counts_df.filter(is_total | (F.col("count") > SKEWED_BLOCK_ROWS))
    block_counts = dict(skew_stats_df.orderBy(F.desc("count")).take(1 + max_blocks))
    if len(block_counts) > max_blocks and exceeds_task_capacity(
        min(block_counts.values())
    ):
        block_counts = dict(
            skew_stats_df.filter(exceeds_task_capacity(F.col("count"))).collect()
        )
    row_count = block_counts.pop(None, 0)
    return row_count, list(block_counts)


def group_by_instant(
    df: DataFrame,
    time_column: str,
    *keys: str,
    merges: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate to one row per vehicle, timestamp and ``keys``, and assign each row a sort block.

    ``merges`` maps each value column to its aggregate function, which must also be valid when
    reapplied to its own partial results.

    A single shuffle by block serves both the aggregation and the sort. An initial pass counts the
    rows, so that task count rather than task size grows with the input, and detects skewed blocks.
    Those are split into short blocks, which hold at most three million distinct timestamps, and
    their duplicates are pre-aggregated. The other blocks have no large groups of duplicates.
    """
    default_spec = vehicle_sequence_spec(time_column)
    block_hash = F.xxhash64("vehicle_id", default_spec.block)
    group_keys = ["vehicle_id", BLOCK_COLUMN, time_column, *keys]
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in merges.items()]
    row_count, skewed_hashes = _measure_block_skew(df, block_hash)
    blocks_df = default_spec.with_block(df).select(*group_keys, *merges)
    if skewed_hashes:
        is_skewed = block_hash.isin(skewed_hashes)
        short_block = floor_time(time_column, SHORT_BLOCK_SECONDS)
        preaggregated_df = (
            blocks_df.filter(is_skewed)
            .withColumn(BLOCK_COLUMN, short_block)
            .groupBy(*group_keys)
            .agg(*agg_exprs)
        )
        blocks_df = blocks_df.filter(~is_skewed).unionByName(preaggregated_df)
    return (
        EVENT_TIME_SEQUENCE.deal(blocks_df, row_count)
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )


def merge_readings(silver_df: DataFrame, *value_columns: str) -> DataFrame:
    """Merge ``value_columns`` per vehicle and timestamp, for use with EVENT_TIME_SEQUENCE."""
    merges = {name: _MERGE_AGGS[name] for name in value_columns}
    return group_by_instant(
        filter_attributable_rows(silver_df), "event_ts", merges=merges
    )


def get_boundary_readings(silver_df: DataFrame, slot: Column) -> DataFrame:
    """Return the ``first`` and ``last`` reading, as structs, per vehicle and time ``slot``.

    This is a single aggregation over the raw rows, so it shuffles only two readings per slot.
    """

    def build_boundary_reading(sort_key: Column, event_ts: Column) -> Column:
        def max_at_boundary(value: Column) -> Column:
            return F.max(F.struct(sort_key, value.alias("value")))["value"]

        return F.struct(
            event_ts.alias("event_ts"),
            (-max_at_boundary(-F.col("battery_percent"))).alias("battery_percent"),
            max_at_boundary(F.col("speed_mph")).alias("speed_mph"),
            max_at_boundary(F.col("odometer_miles")).alias("odometer_miles"),
        )

    event_micros = F.unix_micros("event_ts")
    return (
        filter_attributable_rows(silver_df)
        .groupBy("vehicle_id", slot.alias("slot"))
        .agg(
            build_boundary_reading(-event_micros, F.min("event_ts")).alias("first"),
            build_boundary_reading(event_micros, F.max("event_ts")).alias("last"),
        )
    )


def find_pauses(silver_df: DataFrame, min_seconds: int) -> DataFrame:
    """Find consecutive readings, ``before`` and ``after``, at least ``min_seconds`` apart.

    Such a gap cannot fit inside a slot of that length, so only slot boundaries need sorting.
    """
    boundaries_df = get_boundary_readings(
        silver_df, time_bucket("event_ts", min_seconds)
    )
    slot_spec = SequenceSpec(["vehicle_id"], "slot", time_bucket("first.event_ts", DAY))
    is_pause = (
        seconds_between("previous.last.event_ts", "first.event_ts") >= min_seconds
    )
    return with_neighbours(boundaries_df, slot_spec, keep=is_pause).select(
        "vehicle_id",
        F.col("previous.last").alias("before"),
        F.col("first").alias("after"),
    )


def compute_driving_steps(silver_df: DataFrame, is_driving: Column) -> DataFrame:
    """Return one step per pair of consecutive readings that matches ``is_driving`` with no pause.

    The predicate can reference ``speed_mph`` and ``previous.speed_mph``. Each step has a duration
    in ``hours``, the ``mean_mph`` of both speeds, and battery ``percent_used``, possibly negative.
    """
    is_step = (
        is_within_seconds("previous.event_ts", "event_ts", MAX_PAUSE_SECONDS)
        & is_driving
    )
    readings_df = merge_readings(silver_df, "speed_mph", "battery_percent")
    return with_neighbours(readings_df, EVENT_TIME_SEQUENCE, keep=is_step).select(
        "vehicle_id",
        hours_between("previous.event_ts", "event_ts").alias("hours"),
        ((F.col("previous.speed_mph") + F.col("speed_mph")) / 2).alias("mean_mph"),
        (F.col("previous.battery_percent") - F.col("battery_percent")).alias(
            "percent_used"
        ),
    )
