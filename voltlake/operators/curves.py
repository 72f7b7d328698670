"""Ramer-Douglas-Peucker line simplification using vertical distance."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_POINTS_PER_TASK = 500_000


def _douglas_peucker_mask(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Return a mask of the points to keep in one curve. Splits are vectorized across segments."""
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[[0, -1]] = True
    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        anchors = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(anchors, candidates)
        left = anchors[segment_ids - 1]
        right = anchors[segment_ids]
        dx, dy = x[right] - x[left], y[right] - y[left]
        # Scale the distance by the segment width to keep it an integer.
        scaled_distance = np.abs(
            (y[candidates] - y[left]) * dx - dy * (x[candidates] - x[left])
        )
        max_distance = np.zeros(len(anchors), dtype=np.int64)
        np.maximum.at(max_distance, segment_ids, scaled_distance)
        needs_split = max_distance[segment_ids] > tolerance * dx
        is_furthest = needs_split & (scaled_distance == max_distance[segment_ids])
        _, first_indices = np.unique(segment_ids[is_furthest], return_index=True)
        keep_mask[candidates[is_furthest][first_indices]] = True
        candidates = candidates[needs_split & ~keep_mask[candidates]]
    return keep_mask


def _simplify_segment(segment: pa.Table, tolerance: float) -> pa.Table:
    segment = segment.sort_by("x")
    return segment.filter(
        _douglas_peucker_mask(
            segment["x"].to_numpy(), segment["y"].to_numpy(), tolerance
        )
    )


def _split_oversized_segments(
    points: DataFrame, endpoints: DataFrame, tolerance: float
) -> DataFrame:
    """Run one distributed Douglas-Peucker step on segments too large for a single task.

    Uses an aggregation and two joins to split each segment at its furthest point, which is included
    in both halves. If no point exceeds ``tolerance``, only the two endpoints are kept.
    """
    x, y, left, right, split_x = (
        F.col(name) for name in ("x", "y", "left", "right", "cut")
    )
    dx = right["x"] - left["x"]
    scaled_distance = F.abs(
        (y - left["y"]) * dx - (right["y"] - left["y"]) * (x - left["x"])
    )
    furthest_point = F.min(
        F.when(scaled_distance > tolerance * dx, F.struct(-scaled_distance, x))
    )
    split_points = (
        points.join(endpoints, ["curve", "piece"])
        .groupBy("curve", "piece", "left", "right")
        .agg(furthest_point["x"].alias("cut"))
    )
    segment_ids = F.array(
        F.when(split_x.isNull() | (x <= split_x), F.col("piece")),
        F.when(x >= split_x, split_x),
    )
    return (
        points.join(split_points, ["curve", "piece"])
        .filter(split_x.isNotNull() | (x == left["x"]) | (x == right["x"]))
        .select(
            "curve", F.explode(F.array_compact(segment_ids)).alias("piece"), "x", "y"
        )
    )


def simplify_curves(
    points: DataFrame, tolerance: float, max_points_per_task: int = MAX_POINTS_PER_TASK
) -> DataFrame:
    """Simplify curves so that every dropped point is within ``tolerance`` of the resulting line.

    ``points`` has a ``curve`` id and integer columns ``x`` and ``y``, with ``x`` unique per curve.
    Curves too large for one task are first split at points the algorithm would keep anyway, so the
    result does not depend on ``max_points_per_task``.
    """
    x = F.col("x").cast("long").alias("x")
    y = F.col("y").cast("long").alias("y")
    initial_segment_id = F.lit(np.iinfo(np.int64).min).alias("piece")
    segments = materialize(points.select("curve", initial_segment_id, x, y))
    small_segment_dfs = []
    while True:
        oversized = (
            segments.groupBy("curve", "piece")
            .agg(
                F.min(F.struct("x", "y")).alias("left"),
                F.max(F.struct("x", "y")).alias("right"),
                F.count("*").alias("points"),
            )
            .filter(F.col("points") > max(max_points_per_task, 2))
        )
        if oversized.isEmpty():
            break
        oversized = materialize(oversized)
        small_segment_dfs.append(segments.join(oversized, ["curve", "piece"], "anti"))
        segments = materialize(
            _split_oversized_segments(segments, oversized, tolerance)
        )
    for segment_df in small_segment_dfs:
        segments = segments.unionByName(segment_df)
    simplified = (
        segments.groupBy("curve", "piece")
        .applyInArrow(
            lambda segment: _simplify_segment(segment, tolerance), segments.schema
        )
        .drop("piece")
    )
    return simplified.distinct() if small_segment_dfs else simplified
