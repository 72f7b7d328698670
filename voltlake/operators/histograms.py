"""Exact order statistics and outlier clipping over groups of any size.

Sorting a skewed group with a third of all rows would run in one task, or at best need a full
shuffle. Instead, each group is reduced to a histogram of a few thousand bins, and statistics are
computed from those. If a bin is too coarse for an exact result, another pass over the values splits
only that bin. Every pass aggregates before the shuffle, and two or three are usually enough.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import integer_divide
from voltlake.operators.joins import join_lookup
from voltlake.schemas import DOUBLE, BOOLEAN, INT, build_schema
from voltlake.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The initial bins (the ``band`` column) are log-scaled, each with a relative width of about 1.6%.
_BINS_PER_LOG_UNIT = 64

# Prevents floating-point error from discarding a value that lies exactly on a clipping bound.
_LIMIT_TOLERANCE = 1e-12


def _summary_aggs() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    ]


def _refine_histograms(
    df: DataFrame,
    keys: Sequence[str],
    flag_bins: Callable[[DataFrame], DataFrame],
    fan_out: int,
) -> DataFrame:
    """Refine the histograms of the integer column ``value`` until no bin needs splitting.

    ``flag_bins`` adds columns to the bins, including a boolean ``split``. Each flagged bin is split
    into at most ``fan_out`` equal-width bins. Returns the final output of ``flag_bins``.
    """
    value, low, high = map(F.col, ("value", "low", "high"))
    log_bin = F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    df = df.withColumn("band", log_bin.cast("int"))
    bin_keys = [*keys, "band"]
    bins = df.groupBy(*bin_keys).agg(*_summary_aggs())
    while True:
        flagged_bins = materialize(flag_bins(bins))
        coarse_bins = flagged_bins.where("split").select(
            *bin_keys, "low", "high", "size"
        )
        if coarse_bins.isEmpty():
            return flagged_bins
        sub_bin = integer_divide(value - low, integer_divide(high - low, fan_out) + 1)
        refined_bins = (
            join_lookup(df, coarse_bins, bin_keys, weight="size")
            .where(value.between(low, high))
            .groupBy(*bin_keys, low.alias("parent"), sub_bin.alias("part"))
            .agg(*_summary_aggs())
        )
        unchanged_bins = flagged_bins.where(~F.col("split"))
        bins = unchanged_bins.select(bins.columns).union(
            refined_bins.select(bins.columns)
        )


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    fan_out: int = 16_384,
) -> DataFrame:
    """Compute nearest-rank percentiles of the integer column ``value`` per group.

    Returns ``row_count``, ``negative_rows``, ``highest`` and one ``p<n>`` column per percentile.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.col("reached")
    size = F.col("size")
    row_count = F.col("row_count")

    def contains_percentile(percentile: Column | int) -> Column:
        rank = integer_divide(row_count * percentile + 99, 100)
        return (cumulative_count - size < rank) & (rank <= cumulative_count)

    def flag_bins(bins: DataFrame) -> DataFrame:
        with_counts = bins.withColumns(
            {
                "reached": F.sum(size).over(group_window.orderBy("low")),
                "row_count": F.sum(size).over(group_window),
            }
        )
        is_target_bin = F.exists(F.lit(list(percentiles)), contains_percentile)
        return with_counts.withColumn(
            "split", is_target_bin & (F.col("low") < F.col("high"))
        )

    return (
        _refine_histograms(df, keys, flag_bins, fan_out)
        .groupBy(*keys)
        .agg(
            F.sum(size).alias("row_count"),
            F.sum(F.when(F.col("high") < 0, size).otherwise(0)).alias("negative_rows"),
            *(
                F.max(F.when(contains_percentile(p), F.col("low"))).alias(f"p{p}")
                for p in percentiles
            ),
            F.max("high").alias("highest"),
        )
    )


def _sigma_clip_histogram(
    bins: pd.DataFrame, deviations: float, max_passes: int
) -> pd.DataFrame:
    """Sigma-clip one group's histogram and flag the bins that are too coarse for an exact result.

    Once a clipping bound falls inside a bin, that pass and all later ones are approximate. They
    still estimate the later bounds, so the bins around all of them are split in one refinement.
    """
    bins = bins.sort_values("low", ignore_index=True)
    origin = bins["low"][bins["size"].idxmax()]
    low, high = ((bins[name] - origin).to_numpy(float) for name in ("low", "high"))
    bin_mean = np.clip(bins["mean"].to_numpy() - origin, low, high)
    size = bins["size"].to_numpy(float)
    variance = bins["variance"].to_numpy()
    discarded_in = np.zeros(len(bins), dtype="int32")
    near_bound = np.zeros(len(bins), dtype=bool)
    is_exact = True
    for pass_number in range(1, max_passes + 2):
        is_inlier = discarded_in == 0
        mean = np.average(bin_mean[is_inlier], weights=size[is_inlier])
        stddev = np.sqrt(
            np.average(
                variance[is_inlier] + (bin_mean[is_inlier] - mean) ** 2,
                weights=size[is_inlier],
            )
        )
        if pass_number > max_passes:
            break
        threshold = deviations * stddev * (1 + _LIMIT_TOLERANCE)
        bounds = (mean - threshold, mean + threshold)
        contains_bound = [
            is_inlier & (low < high) & (low <= bound) & (bound <= high)
            for bound in bounds
        ]
        is_exact = is_exact and not np.any(contains_bound)
        if not is_exact:
            for index in np.searchsorted(low, bounds):
                near_bound[max(index - 3, 0) : index + 2] = True
        is_outlier = is_inlier & (np.abs(bin_mean - mean) > threshold)
        if not is_outlier.any():
            break
        discarded_in[is_outlier] = pass_number
    return bins.assign(
        split=near_bound & (low < high),
        discarded_in=discarded_in,
        kept_mean=origin + mean,
        kept_stddev=stddev,
    )


def clip_outliers(
    df: DataFrame,
    keys: Sequence[str],
    deviations: float,
    max_passes: int,
    fan_out: int = 1024,
) -> DataFrame:
    """Apply iterative sigma clipping to the integer column ``value`` per group.

    Each pass discards values more than ``deviations`` standard deviations from the mean. Stops when
    a pass discards nothing, or after ``max_passes``. Returns ``row_count``, ``kept_rows``, the number
    of ``passes`` that discarded values, and the ``mean`` and ``stddev`` of the remaining values.
    """
    if deviations < 1:
        raise ValueError("a limit of less than one deviation could discard every value")

    def flag_bins(bins: DataFrame) -> DataFrame:
        schema = build_schema(
            bins.schema,
            split=BOOLEAN,
            discarded_in=INT,
            kept_mean=DOUBLE,
            kept_stddev=DOUBLE,
        )
        return bins.groupBy(*keys).applyInPandas(
            lambda group: _sigma_clip_histogram(group, deviations, max_passes), schema
        )

    return (
        _refine_histograms(df, keys, flag_bins, fan_out)
        .groupBy(*keys)
        .agg(
            F.sum("size").alias("row_count"),
            F.sum(F.when(F.col("discarded_in") == 0, F.col("size"))).alias("kept_rows"),
            F.max("discarded_in").alias("passes"),
            F.max("kept_mean").alias("mean"),
            F.max("kept_stddev").alias("stddev"),
        )
    )
