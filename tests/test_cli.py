"""End-to-end tests that run each command through the CLI entry point."""

import shlex

import pytest

from tests.support import (
    as_bronze,
    assert_same_rows,
    append_parquet_file,
    make_event,
    collect_sorted,
    rows,
    run_sql,
    write_tables,
)
from voltlake import cli, schemas
from voltlake.plans.catalog import load_expected_sql
from voltlake.sources.releases import exclusive_run

EVENTS = [
    make_event(0, speed=10.0),
    make_event(0, speed=10.0),
    make_event(700, battery=5, speed=20.0),
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Seed Silver and Bronze and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    append_parquet_file(tmp_path / "silver", EVENTS)
    append_parquet_file(
        tmp_path / "bronze",
        [*map(as_bronze, [*EVENTS, make_event(battery=101)])],
        schemas.BRONZE_SCHEMA,
    )
    return lambda line: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(line)]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_chain_reports_row_counts_and_fails_on_empty_layer(run, tmp_path, capsys):
    append_parquet_file(tmp_path / "topic", [], schemas.TOPIC_SCHEMA)
    assert run("status --root @lake") == 1
    assert run("chain --topic-folder @topic --root @lake") == 1
    run("publish --silver @silver --topic-folder @topic")
    run("reset --root @lake bronze")
    assert run("chain --topic-folder @topic --root @lake") == 0
    assert "bronze=3, silver=3, gold_vehicle=2, gold_fleet=2" in capsys.readouterr().out
    assert run("status --root @lake") == 0
    assert "silver/generation-2/data" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", ["refresh-gold", "rebuild-gold", "merge-load --load 1"]
)
def test_exits_with_temporary_failure_when_gold_is_locked(
    spark, run, tmp_path, command
):
    with exclusive_run(spark, str(tmp_path / "gold")):
        assert (
            run(f"{command} --silver @silver --gold @gold")
            == cli.EXIT_TEMPORARY_FAILURE
        )


def test_dashboard_from_gold_matches_reference_sql_on_silver(run, stored, awkward_dir):
    run(f"refresh-gold --silver {awkward_dir}/telemetry_silver.parquet --gold @gold")
    run("dashboard --gold @gold --output @panels")
    for panel, query in {
        "battery_over_time": "chart_battery_over_time",
        "events_per_minute": "chart_events_per_minute",
        "speed_trend": "chart_speed_trend",
        "rolling_trend": "fleet_rolling_trend",
        "time_grains": "chart_time_grains",
        "recent_vehicle_rows": "table_vehicle_recent",
        "recent_fleet_rows": "table_fleet_recent",
        "latest_per_vehicle": "latest_per_vehicle",
        "headline_metrics": "gold_headline_metrics",
        "filter_values": "filter_values",
    }.items():
        assert_same_rows(
            stored(f"panels/blue/{panel}"),
            run_sql(awkward_dir, load_expected_sql(query)),
        )


@pytest.mark.parametrize(
    "line", ["dashboard --output @panels", "edit-gold --where true --delete"]
)
def test_fails_on_missing_gold_directory(run, tmp_path, line):
    with pytest.raises(SystemExit, match="no Gold tables"):
        run(f"{line} --gold @mistyped")
    assert not (tmp_path / "panels").exists()


def test_summaries_accumulate_across_loads_and_retries_are_idempotent(
    run, stored, tmp_path
):
    append_parquet_file(tmp_path / "late", [make_event(5, "b"), make_event(6)])
    for folder, load_id in (("silver", 0), ("late", 1), ("late", 1)):
        run(f"summarize --silver @{folder} --summaries @summaries --load {load_id}")
    run("activity --summaries @summaries --output @active")
    assert (
        collect_sorted(stored("active"), "row_count", "vehicles", "event_ids")
        == [(5, 2, 4)] * 4
    )


def test_named_query_accepts_only_known_parameters(run, stored, tmp_path):
    command = (
        f"query chart_time_range --data-dir {write_tables(tmp_path, silver=EVENTS)}"
    )
    run(f"{command} --set time_from= time_to=2026-03-02T00:05 --output @zoomed")
    assert collect_sorted(stored("zoomed"), "total_events") == [(2,)]
    with pytest.raises(SystemExit, match="time_from"):
        run(f"{command} --set since=2026-03-02")


def test_erase_removes_vehicle_from_archive(run, stored):
    run("archive --bronze @bronze --silver @silver --archive @layers")
    run("erase --archive @layers A --output @report")
    assert collect_sorted(stored("report"), "rows_before", "rows_after") == [
        (2, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    with pytest.raises(SystemExit, match="no archive"):
        run("erase --archive @mistyped A")


def test_bronze_is_quarantined_and_merged(run, stored):
    run("quarantine --bronze @bronze --silver @accepted --rejects @rejects")
    run("store-events --silver @accepted --events @events --keyless @keyless")
    run(
        "merge-backlog --bronze @bronze --events @events --keyless @keyless --name again"
    )
    assert collect_sorted(stored("rejects"), "reason") == [("battery_range",)]
    assert collect_sorted(stored("events"), "action") == [("updated",)] * 2


@pytest.mark.parametrize(
    ("line", "table", "count"),
    [
        ("deduplicate --bronze @bronze --silver @out --keyless @side", "out", 2),
        (
            "vehicle-windows --silver @silver --output @out --late @side --close",
            "out",
            2,
        ),
        ("fleet-windows --silver @silver --output @out", "out", 2),
        ("latest-state --silver @silver --output @out", "out", 1),
        ("trips --silver @silver --output @out", "out", 2),
        ("outage-alerts --silver @silver --output @out", "out", 1),
        ("battery-alerts --silver @silver --output @out --low 10", "out", 1),
    ],
)
def test_streaming_commands_drain_input_to_output_tables(
    run, stored, line, table, count
):
    assert run(f"{line} --checkpoint @checkpoint --drain") == 0
    assert stored(table).count() == count


def test_saved_model_scores_match_named_query(run, stored, sample_dir):
    silver_path = f"{sample_dir}/telemetry_silver.parquet"
    run(f"train-risk --silver {silver_path} --model @model --cutoff 2026-03-11")
    run(
        f"score-risk --silver {silver_path} --model @model --since 2026-03-11 --output @scored"
    )
    run(f"query low_battery_risk --data-dir {sample_dir} --output @named")
    assert_same_rows(stored("scored"), stored("named"))
