"""Tests that sorts scale by task count rather than task size, without changing query results."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_event,
    get_physical_plan,
    rows,
    run_sql,
    write_tables,
)
from voltlake.operators import sequences
from voltlake.operators.quality import frozen_sensor_runs
from voltlake.operators.readings import (
    SKEWED_BLOCK_ROWS,
    EVENT_TIME_SEQUENCE,
    merge_readings,
)
from voltlake.plans.catalog import load_expected_sql, get_named_queries
from voltlake.session import get_shuffle_partitions

VEHICLE_COUNT = 40
READINGS_PER_VEHICLE = 90


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    """Write 30 minutes each of charging, frozen-odometer driving and normal driving per vehicle."""
    silver = [
        make_event(
            60 * minute + vehicle_index,
            f"van-{vehicle_index}",
            battery=80 - abs(minute - 30),
            speed=0.0 if minute < 30 else 30.0,
            odometer=100 + max(minute - 60, 0) / 2,
        )
        for vehicle_index in range(VEHICLE_COUNT)
        for minute in range(READINGS_PER_VEHICLE)
    ]
    return write_tables(tmp_path_factory.mktemp("fleet"), silver=silver)


@pytest.fixture(scope="module")
def quiet_fleet_dir(tmp_path_factory):
    """Write the same fleet at five-minute intervals, so most readings are at a block boundary."""
    silver = [
        make_event(
            300 * reading_index + vehicle_index,
            f"van-{vehicle_index}",
            battery=80 - abs(reading_index - 30),
            speed=0.0 if reading_index < 30 else 30.0,
            odometer=100.0 + max(reading_index - 60, 0) % 20,
        )
        for vehicle_index in range(VEHICLE_COUNT)
        for reading_index in range(READINGS_PER_VEHICLE)
    ]
    return write_tables(tmp_path_factory.mktemp("quiet_fleet"), silver=silver)


@pytest.fixture
def no_idle_cores(spark):
    """Make AQE coalesce small partitions as it would when all cores are busy."""
    conf_key = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def in_small_tasks(spark, fleet_dir, monkeypatch):
    """Provide a query runner that sizes each task to one vehicle's row count.

    The runner returns the result rows and the number of completed tasks per stage.
    """

    def run_query(name):
        monkeypatch.setattr(sequences, "ROWS_PER_TASK", READINGS_PER_VEHICLE)
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result_rows = rows(get_named_queries()[name](spark, fleet_dir))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = map(
            tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
        )
        return result_rows, [stage.numCompletedTasks for stage in stages if stage]

    return run_query


@pytest.mark.parametrize("copies", [0, 2 * SKEWED_BLOCK_ROWS])
def test_sort_partition_size_is_bounded_for_large_input(spark, no_idle_cores, copies):
    reading_index = F.greatest("id", F.lit(0))
    silver = spark.range(-copies, 1_000_000).select(
        (reading_index % 10).cast("string").alias("vehicle_id"),
        F.timestamp_seconds(reading_index).alias("event_ts"),
        F.lit(0.0).alias("speed_mph"),
    )
    blocks = EVENT_TIME_SEQUENCE.in_blocks(merge_readings(silver, "speed_mph"))
    partition_sizes = [
        size for _, size in blocks.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 300_000


def test_all_skewed_blocks_exceeding_task_size_are_split(spark, monkeypatch):
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", SKEWED_BLOCK_ROWS)
    hot_key_count = get_shuffle_partitions(spark) + 3
    rows_per_key = SKEWED_BLOCK_ROWS + 2000
    silver = spark.range(hot_key_count * rows_per_key).select(
        (F.col("id") % hot_key_count).cast("string").alias("vehicle_id"),
        F.timestamp_millis(50 * F.floor(F.col("id") / hot_key_count)).alias("event_ts"),
        F.lit(30.0).alias("speed_mph"),
        F.lit(100.0).alias("odometer_miles"),
    )
    block_sizes = (
        merge_readings(silver, "speed_mph")
        .groupBy("vehicle_id", sequences.BLOCK_COLUMN)
        .count()
    )
    (max_block_size,) = block_sizes.agg(F.max("count")).first()
    assert max_block_size < rows_per_key / 10
    assert [run["readings"] for run in rows(frozen_sensor_runs(silver))] == [
        rows_per_key
    ] * hot_key_count


@pytest.mark.parametrize(
    "name",
    [
        "vehicle_trips",
        "out_of_order_events",
        "charging_sessions",
        "charging_load_profile",
        "frozen_sensor_runs",
    ],
)
def test_task_count_scales_with_row_count(fleet_dir, in_small_tasks, name):
    actual, task_counts = in_small_tasks(name)
    assert actual
    assert_same_rows(actual, run_sql(fleet_dir, load_expected_sql(name)))
    assert VEHICLE_COUNT in task_counts


def test_both_anomaly_scoring_sorts_scale_with_row_count(
    spark, fleet_dir, in_small_tasks
):
    single_task_rows = rows(
        get_named_queries()["reading_anomaly_scores"](spark, fleet_dir)
    )
    actual, task_counts = in_small_tasks("reading_anomaly_scores")
    assert len(actual) == VEHICLE_COUNT * READINGS_PER_VEHICLE
    assert_same_rows(actual, single_task_rows)
    assert task_counts.count(VEHICLE_COUNT) >= 2


@pytest.mark.parametrize(
    "name",
    [
        "vehicle_trips",
        "odometer_faults",
        "out_of_order_events",
        "charging_sessions",
        "charging_load_profile",
        "frozen_sensor_runs",
    ],
)
def test_block_split_and_boundary_merge_use_same_partition_count(
    spark, quiet_fleet_dir, monkeypatch, name
):
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", READINGS_PER_VEHICLE)
    result = get_named_queries()[name](spark, quiet_fleet_dir)
    shuffle_pattern = (
        r"hashpartitioning\(vehicle_id#\d+, _(?:block|lane)#\d+, (\d+)\), (\w+)"
    )
    shuffles = re.findall(shuffle_pattern, get_physical_plan(result))
    assert len(shuffles) >= 2
    assert set(shuffles) == {(str(VEHICLE_COUNT), "REPARTITION_BY_NUM")}
    actual = rows(result)
    assert actual
    assert_same_rows(actual, run_sql(quiet_fleet_dir, load_expected_sql(name)))
