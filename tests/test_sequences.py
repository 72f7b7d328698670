"""Test block-partitioned sequence and ranking operators against Python loops at several block sizes."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import create_dataframe, group_rows, collect_sorted, rows
from voltlake.operators import ranking, sequences
from voltlake.operators.sequences import SequenceSpec
from voltlake.schemas import LONG, STRING, build_schema

POINTS_SCHEMA = build_schema(key=STRING, time=LONG, level=LONG, note=LONG)


@pytest.fixture(scope="module")
def points():
    rng = random.Random(5)
    return [
        {
            "key": key,
            "time": time,
            "level": rng.choice([0, 1, 1, 1, 1, 2]),
            "note": rng.choice([None, time]),
        }
        for key, count in (("hot", 300), ("", 20), (None, 20), ("lone", 1))
        for time in sorted(rng.sample(range(-200, 400), count))
    ]


@pytest.fixture(params=[1, 7, 10_000])
def sequencing(request, spark):
    return SequenceSpec(["key"], "time", F.floor(F.col("time") / request.param))


def test_neighbours_are_found_across_blocks(spark, points, sequencing):
    expected = []
    for (key,), group in group_rows(points, "key").items():
        times = [None, *(point["time"] for point in group), None]
        expected += [
            (key, time, before, after)
            for before, time, after in zip(times, times[1:], times[2:])
        ]
    result_df = sequences.with_neighbours(
        create_dataframe(spark, points, POINTS_SCHEMA), sequencing
    ).withColumns({"before": F.col("previous.time"), "after": F.col("following.time")})
    assert collect_sorted(result_df, "key", "time", "before", "after") == expected


def test_neighbour_filter_pushdown_matches_post_filter(spark, points, sequencing):
    source_df = create_dataframe(spark, points, POINTS_SCHEMA)
    is_increasing = F.col("level") > F.col("previous.level")
    pushdown_df = sequences.with_neighbours(source_df, sequencing, keep=is_increasing)
    post_filtered_df = sequences.with_neighbours(source_df, sequencing).filter(
        is_increasing
    )
    assert (
        collect_sorted(pushdown_df, "key", "time")
        == collect_sorted(post_filtered_df, "key", "time")
        != []
    )


def test_runs_are_merged_across_blocks(spark, points, sequencing):
    expected = []
    for (key,), group in group_rows(points, "key").items():
        runs = []
        for point in group:
            if not runs or point["level"] != runs[-1][-1]["level"]:
                runs.append([])
            runs[-1].append(point)
        for run in runs:
            notes = [point["note"] for point in run if point["note"] is not None] or [
                None
            ]
            if len(run) >= 3:
                boundary_values = (run[0]["time"], run[-1]["time"], run[0]["note"])
                expected.append((key, *boundary_values, len(run), notes[0], notes[-1]))
    result_df = sequences.aggregate_runs(
        create_dataframe(spark, points, POINTS_SCHEMA),
        sequencing,
        lambda previous, current: previous["level"] == current["level"],
        {
            "opening": (sequences.first_known, F.col("note")),
            "closing": (sequences.last_known, F.col("note")),
        },
        keep=F.col("length") >= 3,
    )
    columns = (
        "key",
        "first_time",
        "last_time",
        "first_note",
        "length",
        "opening",
        "closing",
    )
    assert collect_sorted(result_df, *columns) == expected


def test_preceding_max_excludes_ties(spark, points, sequencing):
    points_with_ties = points + [
        point | {"note": 1000 + point["time"]} for point in points[::40]
    ]
    result_df = sequences.with_preceding_max(
        create_dataframe(spark, points_with_ties, POINTS_SCHEMA),
        sequencing,
        "note",
        "mark",
    )
    actual = rows(result_df)
    assert len(actual) == len(points_with_ties)
    for row in actual:
        preceding = [
            point["note"]
            for point in points_with_ties
            if point["key"] == row["key"] and point["time"] < row["time"]
        ]
        assert row["mark"] == max(
            (note for note in preceding if note is not None), default=None
        )


def test_running_total_accumulates_across_range_partitions(spark, points, as_if_large):
    hot_key_points = points[:300]
    result_df = ranking.with_running_total(
        create_dataframe(spark, hot_key_points[::-1], POINTS_SCHEMA),
        ["time"],
        F.col("level"),
        "total",
    )
    assert [total for _, total in collect_sorted(result_df, "time", "total")] == list(
        accumulate(point["level"] for point in hot_key_points)
    )


def test_ties_share_rank_across_range_partitions(spark, points, as_if_large):
    hot_key_points = points[:300]
    actual = rows(
        ranking.with_rank(
            create_dataframe(spark, hot_key_points, POINTS_SCHEMA),
            "level",
            "time",
            "rank",
        )
    )
    assert len(actual) == len(hot_key_points)
    assert all(
        row["rank"]
        == 1 + sum(point["level"] > row["level"] for point in hot_key_points)
        for row in actual
    )


@pytest.mark.parametrize(("fan_in", "most"), [(2, 500), (200, 500), (200, 5000)])
def test_top_n_applies_per_group_limit(spark, points, fan_in, most):
    source_df = create_dataframe(spark, points, POINTS_SCHEMA)
    limit = F.when(F.col("key") == "hot", 5).otherwise(most)
    result_df = ranking.top_n_per_group(
        source_df, "key", [F.desc("time")], limit, most, ["time"], fan_in
    )
    assert collect_sorted(result_df, "key", "time") == collect_sorted(
        points[295:], "key", "time"
    )
