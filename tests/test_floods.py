"""Tests for correctness under data skew: one vehicle's one-minute burst and many exact duplicates."""

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_silver
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    create_dataframe,
    get_physical_plan,
    run_sql,
    write_tables,
)
from voltlake.operators.readings import (
    SKEWED_BLOCK_ROWS,
    EVENT_TIME_SEQUENCE,
    merge_readings,
)
from voltlake.operators.sequences import BLOCK_COLUMN
from voltlake.plans.catalog import load_expected_sql, get_named_queries
from voltlake.sources.tables import SILVER

FLOOD_ROWS = SKEWED_BLOCK_ROWS + 2000


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory):
    burst_events = [
        make_event(
            840.5 + i / 200,
            "veh-5bd1e995",
            battery=i // 100 % 101,
            speed=float(i // 1500 % 3),
            odometer=float(i // 700 % 9),
            ingest_ts=at(900 + i * 7919 % FLOOD_ROWS / 200),
        )
        for i in range(FLOOD_ROWS)
    ]
    duplicates = [make_event(30, "veh-fa096346", speed=5.0)] * FLOOD_ROWS
    return write_tables(
        tmp_path_factory.mktemp("flood"),
        silver=generate_edge_case_silver() + burst_events + duplicates,
    )


@pytest.mark.parametrize(
    "name",
    [
        "vehicle_trips",
        "charging_sessions",
        "battery_drain_ranking",
        "odometer_faults",
        "frozen_sensor_runs",
        "out_of_order_events",
        "silver_dedup",
    ],
)
def test_queries_match_reference_sql_on_skewed_data(
    spark, flooded_dir, as_if_large, name
):
    result = get_named_queries()[name](spark, flooded_dir)
    assert_same_rows(result, run_sql(flooded_dir, load_expected_sql(name)))


def test_block_sizes_stay_bounded_on_skewed_data(spark, flooded_dir):
    merged_df = merge_readings(SILVER.read(spark, flooded_dir), "speed_mph")
    (max_block_rows,) = (
        merged_df.groupBy("vehicle_id", BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_block_rows < FLOOD_ROWS / 10


def test_merge_and_sort_share_one_shuffle_without_skew(spark):
    merged_df = merge_readings(
        create_dataframe(spark, generate_edge_case_silver()), "speed_mph"
    )
    numbered_df = EVENT_TIME_SEQUENCE.in_blocks(merged_df).select(
        F.row_number().over(EVENT_TIME_SEQUENCE.window(BLOCK_COLUMN))
    )
    assert get_physical_plan(numbered_df).count(") Exchange") == 1
