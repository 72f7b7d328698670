"""Helpers for building small test tables and comparing results."""

import json
import math
import uuid
from datetime import UTC, datetime, timedelta
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from voltlake import schemas
from voltlake.plans.catalog import expand_sql
from voltlake.sources import tables
from voltlake.sources.files import stream_files

INPUT_TABLES = {
    "topic": tables.TOPIC,
    "bronze": tables.BRONZE,
    "silver": tables.SILVER,
    "saved_charts": tables.SAVED_CHARTS,
}
MONDAY = datetime(2026, 3, 2, tzinfo=UTC)


def at(seconds):
    """Return the timestamp ``seconds`` after ``MONDAY`` (midnight UTC), or None if given None."""
    return None if seconds is None else MONDAY + timedelta(seconds=seconds)


def make_event(seconds=0, vehicle="a", battery=50, speed=0.0, odometer=100.0, **others):
    """Build a Silver row whose ingest time defaults to its event time."""
    return {
        "event_id": f"evt-{vehicle}-{seconds}",
        "vehicle_id": vehicle,
        "source": "modem",
        "event_ts": at(seconds),
        "ingest_ts": at(seconds),
        "battery_percent": battery,
        "speed_mph": speed,
        "odometer_miles": odometer,
    } | others


def as_bronze(row, **others):
    """Build the Bronze source row for the given Silver row."""
    return {
        "event_id": row["event_id"],
        "vehicle_id": row["vehicle_id"],
        "event_time": row["event_ts"] and row["event_ts"].isoformat(),
        "ingest_time": row["ingest_ts"] and row["ingest_ts"].isoformat(),
        "source": row["source"],
        "payload": {name: row[name] for name in schemas.PAYLOAD_SCHEMA.names},
    } | others


def make_topic_rows(values, first_offset=0, partition=0):
    """Build topic rows with the given bytes, strings or Bronze rows as message values."""

    def serialize(value):
        text = json.dumps(value) if isinstance(value, dict) else value
        return text.encode() if isinstance(text, str) else text

    return [
        {
            "msg_offset": first_offset + i,
            "msg_partition": partition,
            "topic": "raw",
            "msg_ts": at(30 * i),
            "msg_ts_type": 0,
            "msg_key": None,
            "msg_value": serialize(value),
        }
        for i, value in enumerate(values)
    ]


def create_dataframe(spark, records, schema=schemas.SILVER_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def append_parquet_file(folder, records, schema=schemas.SILVER_SCHEMA):
    """Atomically add one Parquet file to a directory and return the directory path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    temp_path = Path(folder, f".{filename}")
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), temp_path)
    temp_path.rename(Path(folder, filename))
    return str(folder)


def write_tables(folder, **rows_by_table):
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for name, table in INPUT_TABLES.items():
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(table.schema)
        )
        pq.write_table(arrow_table, table.path(folder))
    return str(folder)


def rows(result):
    """Collect a result as a list of dicts, converting DataFrame timestamps to UTC."""
    if not isinstance(result, DataFrame):
        return list(result)
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in result.toArrow().to_pylist()
    ]


def _sort_key(values):
    def to_comparable(value):
        if isinstance(value, float):
            return (
                False,
                math.isnan(value),
                0 if math.isnan(value) else round(value, 6),
            )
        return (value is None, False, value)

    return [to_comparable(value) for value in values]


def collect_sorted(result, *columns):
    """Collect the given columns as sorted tuples, with nulls last."""
    return sorted(
        (tuple(row[name] for name in columns) for row in rows(result)), key=_sort_key
    )


def group_rows(records, *columns):
    """Group rows into a dict keyed by the values of the given columns."""
    sorted_rows = sorted(
        records, key=lambda row: _sort_key(row[name] for name in columns)
    )
    groups = groupby(sorted_rows, key=lambda row: tuple(row[name] for name in columns))
    return {key: list(group) for key, group in groups}


def assert_same_rows(actual, expected):
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected)
    if not expected:
        return
    columns = list(expected[0])
    assert list(actual[0]) == columns
    for actual_row, expected_row in zip(
        collect_sorted(actual, *columns), collect_sorted(expected, *columns)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES.values():
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        return connection.sql(expand_sql(statement)).to_arrow_table().to_pylist()


def list_parquet_files(folder):
    """Return the relative paths of all Parquet files under a directory."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


class FileStreamHarness:
    """Input, output and checkpoint directories for tests that feed a stream one file at a time."""

    def __init__(self, spark, folder, schema=schemas.SILVER_SCHEMA):
        self.spark, self.schema = spark, schema
        self.inbox, self.output, self.side, self.checkpoint = (
            str(folder / name) for name in ("inbox", "output", "side", "checkpoint")
        )

    def add(self, records):
        append_parquet_file(self.inbox, records, self.schema)

    def stream(self):
        return stream_files(self.spark, self.inbox, self.schema)

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash after the last batch write."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            (path.name for path in commits_dir.iterdir() if path.name.isdigit()),
            key=int,
        )
        for name in (last_batch_id, f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
