"""Tests for erasing vehicle data from all storage layers."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_bronze,
    assert_same_rows,
    at,
    list_parquet_files,
    make_event,
    create_dataframe,
    collect_sorted,
)
from voltlake import schemas
from voltlake.functions.times import DAY, HOUR
from voltlake.jobs.erasure import Archive
from voltlake.operators.gold import aggregate_fleet_minutes, aggregate_vehicle_minutes
from voltlake.sources.partitioned import PartitionedTable

ERASED_EVENTS = [
    make_event(0, " Gone ", 1),
    make_event(60, "GONE", 1),
    make_event(None, "gone", 1),
]
RETAINED_EVENTS = [
    make_event(1),
    make_event(1),
    make_event(2, None),
    make_event(3, "gone\t"),
    make_event(DAY, "gone2"),
]


@pytest.fixture
def archive(spark, tmp_path):
    layers = Archive.under(spark, str(tmp_path))
    events = ERASED_EVENTS + RETAINED_EVENTS
    layers.create(
        create_dataframe(spark, [*map(as_bronze, events)], schemas.BRONZE_SCHEMA),
        create_dataframe(spark, events),
    )
    return layers


def assert_erased(spark, archive, root):
    assert_same_rows(archive.silver.read(), RETAINED_EVENTS)
    assert_same_rows(
        archive.gold.vehicle_rows(),
        aggregate_vehicle_minutes(create_dataframe(spark, RETAINED_EVENTS)),
    )
    assert_same_rows(
        archive.gold.fleet_rows(),
        aggregate_fleet_minutes(create_dataframe(spark, RETAINED_EVENTS)),
    )
    assert archive.bronze.read().count() == len(RETAINED_EVENTS)
    for path in list_parquet_files(root):
        for row in pq.ParquetFile(Path(root, path)).read().to_pylist():
            assert row.get("vehicle_id") not in {
                event["vehicle_id"] for event in ERASED_EVENTS
            }
            assert row.get("min_battery_percent_fleet") != 1


def test_erases_rows_from_all_files_and_skips_unaffected_partitions(
    spark, archive, tmp_path
):
    unaffected_files = {
        path for path in list_parquet_files(tmp_path) if "2026-03-03" in path
    }
    report_df = archive.erase(["gone"]).filter("layer = 'gold_fleet'").drop("layer")
    assert collect_sorted(report_df, *report_df.columns) == [
        (at(0).date(), 2, 1, 4, 50),
        (at(DAY).date(), 1, 1, 1, 50),
        (None, 1, 0, 0, None),
    ]
    assert_erased(spark, archive, tmp_path)
    files_before_rerun = list_parquet_files(tmp_path)
    archive.erase(["gone"])
    assert len(
        unaffected_files
    ) == 4 and unaffected_files < files_before_rerun == list_parquet_files(tmp_path)


def test_retry_completes_interrupted_erasure(spark, archive, tmp_path):
    original_rewrite = PartitionedTable.rewrite

    def fail_after_silver_rewrite(table, *args):
        original_rewrite(table, *args)
        if table is archive.silver:
            raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "rewrite", fail_after_silver_rewrite)
        archive.erase(["gone"])
    archive.erase(["gone"])
    assert_erased(spark, archive, tmp_path)


def test_scans_layers_only_to_count_rewrite_and_recount(spark, archive, scans):
    archive.erase(["gone"]).collect()
    layers = (archive.bronze, archive.silver, archive.gold.vehicle, archive.gold.fleet)
    # Fleet partitions are rebuilt from the vehicle table, so their rewrite scans that table instead.
    assert [sum(table.path in paths for paths in scans) for table in layers] == [
        3,
        3,
        4,
        2,
    ]


def test_erases_rows_present_only_in_inactive_partition_copies(
    spark, archive, tmp_path
):
    partitions = archive.silver.partitions()
    archive.silver.rewrite(partitions, lambda df: df.filter("battery_percent != 1"))
    active_files = set(archive.silver.read().inputFiles())
    archive.erase(["gone"])
    assert_erased(spark, archive, tmp_path)
    assert set(archive.silver.read().inputFiles()) == active_files


def test_later_writes_never_publish_cleared_inactive_copies(spark, archive):
    archive.erase(["gone"])
    archive.silver.purge(F.col("vehicle_id").isNull())
    archive.silver.rewrite(archive.silver.partitions(), lambda df: df)
    assert_same_rows(
        archive.silver.read(), [row for row in RETAINED_EVENTS if row["vehicle_id"]]
    )
