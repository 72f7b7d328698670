"""Test the batch table maintenance jobs, including retries and failure handling."""

import time
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.awkward import generate_edge_case_silver
from tests.support import (
    as_bronze,
    assert_same_rows,
    at,
    list_parquet_files,
    append_parquet_file,
    make_event,
    create_dataframe,
    collect_sorted,
    rows,
)
from voltlake import schemas
from voltlake.functions.times import DAY, HOUR
from voltlake.jobs import compaction
from voltlake.jobs.backlog import EventTable
from voltlake.jobs.quarantine import clean_with_quarantine
from voltlake.operators.cleaning import RangeChecks
from voltlake.operators.gold import aggregate_fleet_minutes, aggregate_vehicle_minutes
from voltlake.sources.files import read_files, stream_files
from voltlake.sources.releases import BlueGreenReleases

EVENTS = [
    make_event(0, speed=10.0),
    make_event(0, speed=10.0),
    make_event(1, speed=40.0),
    make_event(2, None, speed=250.0),
    make_event(DAY, battery=7),
    make_event(DAY, battery=7),
    make_event(None, None),
]


class FlakyDatabase:
    """Fake database that raises ConnectionError for the first `failures` calls."""

    def __init__(self, failures):
        self.failures, self.calls = failures, 0

    def replace_tables(self, tables):
        self.calls += 1
        if self.calls <= self.failures:
            raise ConnectionError("the database is down")


def test_quarantine_counts_reconcile_with_input(spark, tmp_path):
    events = [
        make_event(battery=10),
        make_event(battery=90),
        make_event(battery=9),
        make_event(battery=91, speed=None),
        make_event(speed=-1.0),
    ]
    bronze_df = create_dataframe(
        spark, [*map(as_bronze, events), {}], schemas.BRONZE_SCHEMA
    )
    silver_path = str(tmp_path / "silver")
    rejects_path = str(tmp_path / "rejects")
    counts = clean_with_quarantine(
        bronze_df,
        silver_path,
        rejects_path,
        RangeChecks(min_battery=10, max_battery=90),
    )
    assert (counts.read, counts.accepted) == (6, 2)
    assert counts.rejected == {
        "no_payload": 1,
        "battery_null": 0,
        "battery_range": 2,
        "speed_null": 0,
        "speed_negative": 1,
    }
    assert_same_rows(spark.read.parquet(silver_path), events[:2])


def test_backlog_merge_upserts_whole_rows_and_can_be_rerun(spark, tmp_path):
    table = EventTable(spark, str(tmp_path / "events"), str(tmp_path / "keyless"))
    table.create(
        create_dataframe(
            spark,
            [
                make_event(0),
                make_event(1, ingest_ts=at(99)),
                make_event(DAY),
                make_event(None),
            ],
        )
    )
    redelivered = make_event(1, odometer=None, source=None)
    new_event = make_event(2)
    backlog_df = create_dataframe(
        spark,
        [*map(as_bronze, [redelivered, new_event, make_event(3, event_id=None)])],
        schemas.BRONZE_SCHEMA,
    )

    for name, new_event_action in (("first", "inserted"), ("again", "updated")):
        table.merge(backlog_df, name)
        actions = ["kept", "updated", new_event_action, "kept"]
        expected = [
            row | {"action": action}
            for row, action in zip(
                [make_event(0), redelivered, new_event, make_event(DAY)], actions
            )
        ]
        assert_same_rows(table.with_actions(name), expected)
    assert collect_sorted(spark.read.parquet(table.keyless_path), "origin") == [
        ("again",),
        ("first",),
        ("initial",),
    ]


def test_large_merge_scans_backlog_and_affected_hours_once(spark, tmp_path, scans):
    table = EventTable(spark, str(tmp_path / "events"), str(tmp_path / "keyless"))
    table.create(create_dataframe(spark, [make_event(0)]))
    backlog = [as_bronze(make_event(second)) for second in range(1000)]
    bronze_path = append_parquet_file(
        tmp_path / "bronze", backlog, schemas.BRONZE_SCHEMA
    )
    table.merge(spark.read.parquet(bronze_path), "large")
    assert [
        sum(path in paths for paths in scans) for path in (bronze_path, table.path)
    ] == [1, 1]
    # The cleaned backlog is scanned three times: for null keys, affected hours and the merge.
    assert len(scans) == 5


@pytest.mark.parametrize(("bystanders", "stored_scans"), [(0, 1), (3000, 2)])
def test_merge_handles_duplicates_and_null_keys_in_large_and_small_backlogs(
    spark, tmp_path, scans, bystanders, stored_scans
):
    table = EventTable(spark, str(tmp_path / "events"), str(tmp_path / "keyless"))
    unchanged = [
        make_event(0, "b"),
        *(make_event(second, "c") for second in range(bystanders)),
    ]
    table.create(create_dataframe(spark, [make_event(0), *unchanged]))
    latest = make_event(0, battery=7, ingest_ts=at(9))
    new_events = [make_event(second) for second in range(1, 50)]
    keyless = [make_event(None), make_event(None), make_event(DAY, event_id=None)]
    backlog = [
        make_event(0),
        latest,
        latest,
        make_event(0, ingest_ts=None),
        *new_events,
        *new_events,
        *keyless,
    ]
    table.merge(
        create_dataframe(spark, [*map(as_bronze, backlog), {}], schemas.BRONZE_SCHEMA),
        "odd",
    )

    # Only a relatively small backlog scans unchanged rows separately, to avoid shuffling them.
    assert sum(table.path in paths for paths in scans) == stored_scans
    events_by_action = {"kept": unchanged, "updated": [latest], "inserted": new_events}
    expected = [
        row | {"action": action}
        for action, events in events_by_action.items()
        for row in events
    ]
    assert_same_rows(table.with_actions("odd"), expected)
    assert_same_rows(spark.read.parquet(f"{table.keyless_path}/origin=odd"), keyless)


def test_jobs_do_not_overwrite_existing_directories(spark, tmp_path):
    existing_path = append_parquet_file(tmp_path / "taken", EVENTS)
    side_output_path = str(tmp_path / "side")
    with pytest.raises(AnalysisException, match="already exists"):
        clean_with_quarantine(
            create_dataframe(spark, [], schemas.BRONZE_SCHEMA),
            existing_path,
            side_output_path,
        )
    with pytest.raises(AnalysisException, match="already exists"):
        EventTable(spark, existing_path, side_output_path).create(
            create_dataframe(spark, [])
        )
    with pytest.raises(ValueError, match="one word"):
        EventTable(spark, existing_path, side_output_path).merge(
            create_dataframe(spark, [], schemas.BRONZE_SCHEMA), "x/../../taken"
        )
    assert_same_rows(spark.read.parquet(existing_path), EVENTS)


@pytest.fixture
def small_files(tmp_path):
    events = generate_edge_case_silver()
    for start in range(0, len(events), 100):
        append_parquet_file(tmp_path / "silver", events[start : start + 100])
    return str(tmp_path / "silver")


def test_compaction_preserves_rows_and_respects_target_file_size(
    spark, tmp_path, small_files
):
    root = str(tmp_path / "compacted")
    source_files = list_parquet_files(small_files)
    default_target_path = compaction.compact_silver(spark, small_files, root)
    assert set(
        collect_sorted(
            compaction.describe_days(spark, default_target_path), "file_count"
        )
    ) == {(1,)}
    small_target_path = compaction.compact_silver(
        spark, small_files, root, target_file_bytes=5000
    )
    assert len(list_parquet_files(small_target_path)) > len(
        list_parquet_files(default_target_path)
    )
    assert sum(
        count
        for (count,) in collect_sorted(
            compaction.describe_days(spark, small_target_path), "file_count"
        )
    ) == len(list_parquet_files(small_target_path))
    assert (
        BlueGreenReleases(spark, root).resolve() == small_target_path
        and list_parquet_files(small_files) == source_files
    )
    assert_same_rows(
        read_files(spark, small_target_path, schemas.SILVER_SCHEMA),
        generate_edge_case_silver(),
    )


def test_compaction_is_not_published_on_data_mismatch(
    spark, tmp_path, small_files, monkeypatch
):
    def read_with_corruption(spark, path, schema):
        df = read_files(spark, path, schema)
        return df if path == small_files else df.fillna("", ["source"])

    monkeypatch.setattr(compaction, "read_files", read_with_corruption)
    root = str(tmp_path / "compacted")
    with pytest.raises(compaction.CompactionMismatchError):
        compaction.compact_silver(spark, small_files, root)
    assert BlueGreenReleases(spark, root).resolve() == root


def test_compacted_table_can_be_recompacted_but_not_streamed(spark, tmp_path):
    first_root = str(tmp_path / "first")
    second_root = str(tmp_path / "second")
    compaction.compact_silver(
        spark, append_parquet_file(tmp_path / "silver", EVENTS), first_root
    )
    recompacted_path = compaction.compact_silver(spark, first_root, second_root)
    assert_same_rows(read_files(spark, recompacted_path, schemas.SILVER_SCHEMA), EVENTS)
    with pytest.raises(ValueError, match="repeat its rows"):
        stream_files(spark, first_root, schemas.SILVER_SCHEMA)


def test_compaction_rejects_output_path_overlapping_source(
    spark, tmp_path, small_files
):
    with pytest.raises(ValueError, match="apart from its source"):
        compaction.compact_silver(spark, small_files, str(tmp_path))
