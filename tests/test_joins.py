"""Test that broadcast and salted lookup joins return the same rows."""

import pytest
from pyspark.sql import functions as F

from tests.support import create_dataframe, collect_sorted, get_physical_plan
from voltlake.operators.joins import MAX_BROADCAST_BYTES, join_lookup
from voltlake.schemas import LONG, STRING, build_schema

LOOKUP_SCHEMA = build_schema(key=STRING, label=STRING, weight=LONG)
LOOKUP_ROWS = [
    ("hot", "a", 900),
    ("hot", "b", 900),
    ("", "c", 1),
    (None, "d", 1),
    ("idle", "e", 0),
]


@pytest.fixture
def lookup(spark):
    return create_dataframe(
        spark,
        [dict(zip(LOOKUP_SCHEMA.names, entry)) for entry in LOOKUP_ROWS],
        LOOKUP_SCHEMA,
    )


@pytest.fixture
def keys(spark):
    values = ["hot"] * 900 + ["", None, "idle", "unlisted"]
    return create_dataframe(
        spark, [{"key": key} for key in values], build_schema(key=STRING)
    ).repartition(16)


@pytest.mark.parametrize("max_bytes", [MAX_BROADCAST_BYTES, 0])
def test_join_returns_each_matching_pair_once(keys, lookup, max_bytes):
    joined_df = join_lookup(keys, lookup, ["key"], "weight", max_bytes)
    assert joined_df.columns == ["key", "label"]
    assert collect_sorted(
        joined_df.groupBy("key", "label").count(), "label", "key", "count"
    ) == [
        ("a", "hot", 900),
        ("b", "hot", 900),
        ("c", "", 1),
        ("d", None, 1),
        ("e", "idle", 1),
    ]


def test_small_lookup_is_broadcast(keys, lookup, as_if_large):
    assert "BroadcastHashJoin Inner" in get_physical_plan(
        join_lookup(keys, lookup, ["key"], "weight")
    )


def test_salted_join_spreads_hot_key_across_partitions(keys, lookup, as_if_large):
    joined_df = join_lookup(keys, lookup, ["key"], "weight", max_broadcast_bytes=0)
    assert "BroadcastHashJoin Inner" not in get_physical_plan(joined_df)
    partition_counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(collect_sorted(partition_counts_df, "count"))[0] < 1000
