"""Tests comparing line simplification with a Douglas-Peucker reference using exact fractions."""

import random
from fractions import Fraction
from itertools import accumulate

import pytest

from tests.support import (
    assert_same_rows,
    create_dataframe,
    group_rows,
    collect_sorted,
    run_sql,
)
from voltlake.operators.curves import simplify_curves
from voltlake.plans.fleet import battery_curve_simplify
from voltlake.schemas import LONG, STRING, build_schema


def get_simplified_indices(points, tolerance=2):
    """Return the indices of the ordered ``(x, y)`` points retained after simplification."""
    retained_indices = {0, len(points) - 1}
    segments = [(0, len(points) - 1)]
    while segments:
        left, right = segments.pop()
        (x0, y0), (x1, y1) = points[left], points[right]
        distances = [
            abs(y - y0 - Fraction((y1 - y0) * (x - x0), x1 - x0))
            for x, y in points[left + 1 : right]
        ]
        if distances and max(distances) > tolerance:
            split_index = left + 1 + distances.index(max(distances))
            retained_indices.add(split_index)
            segments += [(left, split_index), (split_index, right)]
    return sorted(retained_indices)


@pytest.mark.parametrize("max_points_per_task", [60, 1000])
def test_result_is_independent_of_max_points_per_task(spark, max_points_per_task):
    rng = random.Random(2)
    values_by_curve = {
        "exactly at tolerance": [0, 2, 0],
        "flat": [5, 6] * 50,
        "pair": [0, 100],
        "single": [9],
        "tied peaks": [0, 9, 9, 9, 0],
        "walk": list(accumulate(rng.randint(-3, 3) for _ in range(200))),
    }
    curves = {
        name: [(3 * x - 20, y) for x, y in enumerate(values)]
        for name, values in values_by_curve.items()
    }
    points = [
        {"curve": name, "x": x, "y": y}
        for name, curve in curves.items()
        for x, y in curve
    ]
    result = simplify_curves(
        create_dataframe(spark, points, build_schema(curve=STRING, x=LONG, y=LONG)),
        2,
        max_points_per_task,
    )
    expected = [
        (name, *curve[index])
        for name, curve in curves.items()
        for index in get_simplified_indices(curve)
    ]
    assert collect_sorted(result, "curve", "x", "y") == expected


def test_battery_curves_match_reference_implementation(spark, data_dir):
    minute_rows = run_sql(
        data_dir,
        """SELECT vehicle_id, minute_ts, min_battery_percent FROM ${gold_vehicle_minute}
           WHERE vehicle_id NOTNULL AND minute_ts NOTNULL ORDER BY minute_ts""",
    )
    expected = []
    for curve in group_rows(minute_rows, "vehicle_id").values():
        points = [
            (int(row["minute_ts"].timestamp()), row["min_battery_percent"])
            for row in curve
        ]
        expected += [curve[index] for index in get_simplified_indices(points)]
    assert_same_rows(battery_curve_simplify(spark, data_dir), expected)
