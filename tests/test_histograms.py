"""Test exact percentiles and outlier clipping against brute-force integer arithmetic."""

import math
import random

import pytest

from tests.support import (
    assert_same_rows,
    create_dataframe,
    group_rows,
    collect_sorted,
    rows,
    run_sql,
)
from voltlake.operators.histograms import clip_outliers, compute_exact_percentiles
from voltlake.plans.monitoring import ingest_lag_baseline
from voltlake.schemas import LONG, STRING, build_schema


def compute_sigma_clipped_stats(values, max_passes=20):
    """Return the input count, retained count, passes, mean and stddev after 3-sigma clipping."""
    retained, passes = values, 0
    while True:
        count, total = len(retained), sum(retained)
        scaled_variance = (
            count * sum(value * value for value in retained) - total * total
        )
        inliers = [
            value
            for value in retained
            if (count * value - total) ** 2 <= 9 * scaled_variance
        ]
        if len(inliers) == count or passes == max_passes:
            return (
                len(values),
                count,
                passes,
                total / count,
                math.sqrt(scaled_variance) / count,
            )
        retained, passes = inliers, passes + 1


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(11)
    return {
        "heavy tail": [int(rng.paretovariate(0.7) * 1e5) for _ in range(5000)],
        "both signs": [int(rng.gauss(0, 1e7)) for _ in range(3000)]
        + [-(10**15), 10**12],
        "far and narrow": [
            17 * 10**14 + int(rng.expovariate(1e-6)) for _ in range(2000)
        ],
        "exactly three deviations": [333_333] * 9 + [1_000_001],
        "never settles": [3**power for power in range(36)],
        "equal": [7] * 50,
        None: [-5],
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    records = [
        {"name": name, "value": value}
        for name, samples in groups.items()
        for value in samples
    ]
    return create_dataframe(spark, records, build_schema(name=STRING, value=LONG))


def test_percentiles_are_exact_after_several_refinements(values, groups):
    actual = rows(compute_exact_percentiles(values, ["name"], [1, 50, 100], fan_out=64))
    assert len(actual) == len(groups)
    for row in actual:
        ordered = sorted(groups[row["name"]])
        assert row["negative_rows"] == sum(value < 0 for value in ordered)
        for percentile in (1, 50, 100):
            assert (
                row[f"p{percentile}"]
                == ordered[math.ceil(percentile * len(ordered) / 100) - 1]
            )


@pytest.mark.parametrize("max_passes", [2, 20])
def test_clip_outliers_matches_brute_force(values, groups, max_passes):
    result_df = clip_outliers(values, ["name"], 3, max_passes)
    assert len(rows(result_df)) == len(groups)
    for name, *stats in collect_sorted(result_df, *result_df.columns):
        assert stats == pytest.approx(
            compute_sigma_clipped_stats(groups[name], max_passes), rel=1e-7
        ), name


def test_ingest_lag_baseline_matches_brute_force(spark, data_dir):
    lags = run_sql(
        data_dir,
        """SELECT source, epoch_us(ingest_ts) - epoch_us(event_ts) AS lag
           FROM telemetry_silver WHERE lag NOTNULL""",
    )
    expected = []
    for (source,), source_rows in group_rows(lags, "source").items():
        count, retained_count, passes, mean, stddev = compute_sigma_clipped_stats(
            [row["lag"] for row in source_rows]
        )
        expected.append(
            (source, count, retained_count, passes, mean / 1e6, stddev / 1e6)
        )
    result_df = ingest_lag_baseline(spark, data_dir)
    assert_same_rows(result_df, [dict(zip(result_df.columns, row)) for row in expected])
