"""Tests for partitioned tables, releases, leases, scratch storage and session configuration."""

import time

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    list_parquet_files,
    make_event,
    create_dataframe,
    collect_sorted,
    rows,
)
from voltlake import schemas
from voltlake.functions.times import DAY
from voltlake.session import get_object_store_settings
from voltlake.sources import scratch
from voltlake.sources.partitioned import (
    PartitionedTable,
    partition_by_day,
    partition_by_hour,
)
from voltlake.sources.releases import BlueGreenReleases, RunInProgress, exclusive_run
from voltlake.sources.storage import Location

STORED_EVENTS = [make_event(0), make_event(1), make_event(DAY), make_event(None)]


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(
        spark,
        str(tmp_path / "table"),
        schemas.SILVER_SCHEMA,
        partition_by_day("event_ts"),
    )
    table.overwrite(create_dataframe(spark, STORED_EVENTS))
    return table


def drain_battery(stored):
    return stored.withColumn("battery_percent", F.col("battery_percent") - 1)


def read_battery_levels(table):
    return [
        battery
        for _, battery in collect_sorted(table.read(), "event_ts", "battery_percent")
    ]


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, table):
    unaffected_files = {
        path for path in list_parquet_files(table.path) if "2026-03-03" in path
    }
    updates = [
        make_event(0, battery=1),
        make_event(2, battery=2),
        make_event(None, battery=3),
    ]
    table.upsert(create_dataframe(spark, updates), ["event_ts"])
    assert read_battery_levels(table) == [1, 50, 2, 50, 3]
    assert unaffected_files and unaffected_files < list_parquet_files(table.path)
    assert spark.read.parquet(table.path).count() == 5


def test_rewrite_is_idempotent_per_change_id(table):
    assert table.rewrite(["2026-03-02"], drain_battery, "first")
    assert not table.rewrite(["2026-03-02"], drain_battery, "first")
    assert read_battery_levels(table) == [49, 49, 50, 50]


def test_rewrite_can_empty_partitions(table):
    table.rewrite(["2026-03-02", None, "2030-01-01"], lambda stored: stored.limit(0))
    assert_same_rows(table.read(), [make_event(DAY)])


def test_failed_rewrite_leaves_table_unchanged(table):
    files_before = list_parquet_files(table.path)
    with pytest.raises(Exception, match="boom"):
        table.rewrite(
            [None],
            lambda stored: stored.filter(F.raise_error("boom").isNull()),
            "first",
        )
    with pytest.raises(SparkRuntimeException, match="other partitions"):
        table.rewrite(
            [None],
            lambda stored: stored.withColumn("event_ts", F.lit(at(DAY))),
            "first",
        )
    assert list_parquet_files(table.path) == files_before and not table.has_applied(
        "first"
    )


@pytest.mark.parametrize("moves_done", range(6))
def test_rewrite_recovers_from_interrupted_partition_swap(
    table, monkeypatch, moves_done
):
    original_move_to = Location.move_to
    remaining_moves = [True] * moves_done
    days = ["2026-03-02", None]

    def move_or_interrupt(source, target):
        if not remaining_moves:
            raise KeyboardInterrupt
        remaining_moves.pop()
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", move_or_interrupt)
        table.rewrite(days, drain_battery, "first")
    assert not table.rewrite(days, drain_battery, "first")
    assert read_battery_levels(table) == [49, 49, 50, 49]


def test_upsert_recovers_from_interrupted_move_of_new_partition(
    spark, table, monkeypatch
):
    def interrupt_mid_move(self, target):
        target.make_folder()
        raise KeyboardInterrupt

    updates = [make_event(0, battery=1), make_event(5 * DAY, battery=2)]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", interrupt_mid_move)
        table.upsert(create_dataframe(spark, updates), ["event_ts"], "first")
    assert not table.upsert(create_dataframe(spark, updates), ["event_ts"], "first")
    assert read_battery_levels(table) == [1, 50, 50, 2, 50]


def test_upsert_writes_once_and_only_to_affected_hour_partition(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(
        spark, str(tmp_path), schemas.SILVER_SCHEMA, partition_by_hour("event_ts")
    )
    table.append(create_dataframe(spark, [*STORED_EVENTS, make_event(3600)]), "first")
    table.append(create_dataframe(spark, STORED_EVENTS), "first")
    files_before = set(table.read().inputFiles())
    writes = []
    original_save = DataFrameWriter.save
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda *args, **kwargs: writes.append(original_save(*args, **kwargs)),
    )
    for battery in (1, 2, 3):
        table.upsert(
            create_dataframe(spark, [make_event(1, battery=battery)]), ["event_ts"]
        )
    files_after = set(table.read().inputFiles())
    assert len(writes) == 3 and len(files_after) == len(files_before) + 1
    assert all(
        "event_date=2026-03-02/event_hour=0/" in path
        for path in files_before ^ files_after
    )
    assert read_battery_levels(table) == [50, 3, 50, 50, 50]
    table.rewrite(
        ["2026-03-02"], lambda stored: stored.filter(F.col("event_ts") > at(9))
    )
    assert_same_rows(table.read(), [make_event(3600), *STORED_EVENTS[2:]])


def test_read_lists_only_requested_partitions(table):
    pruned_df = table.read(["2026-03-03", None, "2030-01-01"])
    assert_same_rows(pruned_df, STORED_EVENTS[2:])
    assert len(pruned_df.inputFiles()) == 2
    assert rows(table.read([])) == []


def test_readers_switch_only_to_completed_release(spark, tmp_path):
    releases = BlueGreenReleases(spark, str(tmp_path))
    assert releases.resolve() == str(tmp_path)
    with releases.next() as first_path:
        pass
    with pytest.raises(ZeroDivisionError), releases.next() as failed_path:
        raise ZeroDivisionError
    assert releases.resolve() == first_path != failed_path
    with releases.next() as second_path:
        assert releases.resolve() == first_path
    assert releases.resolve() == second_path == failed_path


def test_active_run_renews_lease_and_blocks_concurrent_runs(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path), lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(RunInProgress), exclusive_run(
            spark, str(tmp_path), lease_seconds=2
        ):
            pass
    with exclusive_run(spark, str(tmp_path)):
        pass


def test_lease_of_killed_run_expires(spark, tmp_path):
    (Location(spark, str(tmp_path)) / "_leases/run-killed").touch()
    with pytest.raises(RunInProgress), exclusive_run(spark, str(tmp_path)):
        pass
    time.sleep(1.1)
    with exclusive_run(spark, str(tmp_path), lease_seconds=1):
        pass


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch.materialized(create_dataframe(spark, STORED_EVENTS)) as stored:
        assert_same_rows(stored, STORED_EVENTS)
        data_file = Location(spark, stored.inputFiles()[0])
        assert data_file.exists() and data_file.overlaps(
            Location(spark, checkpoint_dir)
        )
    assert not data_file.exists()


def test_object_store_settings_are_read_from_environment():
    # Dummy credentials for testing only.
    environment = {
        "AWS_ENDPOINT_URL": "http://store.invalid:9000",
        "AWS_ACCESS_KEY_ID": "made-up-id",
        "AWS_SECRET_ACCESS_KEY": "made-up-secret",
        "VOLTLAKE_STORE_CONNECT_SECONDS": "0.5",
        "VOLTLAKE_STORE_ANSWER_SECONDS": "60",
    }
    assert get_object_store_settings({}) == {
        "spark.hadoop.fs.s3a.connection.establish.timeout": "5000",
        "spark.hadoop.fs.s3a.connection.timeout": "10000",
    }
    assert get_object_store_settings(environment) == {
        "spark.hadoop.fs.s3a.connection.establish.timeout": "500",
        "spark.hadoop.fs.s3a.connection.timeout": "60000",
        "spark.hadoop.fs.s3a.endpoint": "http://store.invalid:9000",
        "spark.hadoop.fs.s3a.access.key": "made-up-id",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }
