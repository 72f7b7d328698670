"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is first filled with full copies of all its documents. The remainder is
allocated as inclusion probabilities proportional to priority, and documents whose probability
reaches 1 are always selected. The other probabilities sum to the sample count. Exactly that many
documents are sampled: those with the lowest ratio of random odds to inclusion odds.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from voltlake.llm.frames import (
    Workspace,
    pack_columns,
    replicate_rows,
    create_lookup_table,
    unpack_columns,
    workspace,
)

Source = str | None

MAX_SOURCES = 100_000
MAX_DRAWS = 64

_PLAN_COLUMNS = {
    "name": "string",
    "number": "int",
    "source_size": "long",
    "target": "double",
    "whole_copies": "long",
    "remainder": "double",
    "scale": "double",
    "outsize": "long",
    "outsize_probability": "double",
    "sample_count": "long",
    "sample_size": "double",
    "buckets": "long",
    "draws": "int",
    "draw": "int",
    "cutoff": "double",
}


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing the sources of a corpus.

    The total target, ``total_ratio`` times the corpus size, is split across sources by ``weights``.
    Sources without a weight are excluded. No document appears more than ``max_copies`` times.

    A sample has a fixed document count, so its total size varies. If a source is small enough that
    the expected relative error exceeds ``tolerance``, it is sampled several times and the draw
    closest to the target is used.
    """

    weights: Mapping[Source, float]
    total_ratio: float = 1.0
    max_copies: int = 2
    tolerance: float = 0.005
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return each source's target size, redistributing any excess over ``max_copies``."""
        weights = {
            name: Fraction(self.weights[name])
            for name in sizes
            if self.weights.get(name, 0) > 0
        }
        remaining_size = Fraction(self.total_ratio) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sizes, Fraction(0))
        for source in sorted(weights, key=lambda name: sizes[name] / weights[name]):
            weighted_share = remaining_size * weights[source] / remaining_weight
            targets[source] = min(
                weighted_share, Fraction(self.max_copies * sizes[source])
            )
            remaining_size -= targets[source]
            remaining_weight -= weights[source]
        return targets


@dataclass
class _SourcePlan:
    """Per-source sampling parameters that a task needs to compute a document's copy count."""

    name: Source
    number: int
    source_size: int
    target: float
    whole_copies: int
    remainder: float
    scale: float = 0.0
    outsize: int = -1
    outsize_probability: float = 0.0
    sample_count: int = 0
    sample_size: float = 0.0
    buckets: int = 1
    draws: int = 1
    draw: int = 1
    cutoff: float = -1.0

    def start(self, totals: Row) -> None:
        """Initialize the scale to a lower bound and handle a dominant document size.

        If the largest size exceeds a quarter of the source, its documents are included or excluded
        deterministically where feasible, since no fixed-count sample could offset their variance.
        """
        max_size, combined_size = totals.largest or (0, 0)
        can_include = combined_size <= self.remainder
        can_exclude = self.remainder <= self.source_size - combined_size
        if 4 * max_size > self.source_size and (can_include or can_exclude):
            is_included = can_include and (
                not can_exclude or 2 * self.remainder >= self.source_size
            )
            self.outsize, self.outsize_probability = max_size, float(is_included)
        if totals.mass:
            self.scale = (
                self.remainder - combined_size * self.outsize_probability
            ) / float(totals.mass)

    def rescale(self, totals: Row) -> bool:
        """Raise the scale to cover what probability-1 documents do not; return whether it grew."""
        self.sample_size = self.remainder - (totals.certain_size or 0)
        required_scale = (
            self.sample_size / float(totals.open_mass) if totals.open_mass else 0.0
        )
        has_grown = required_scale > self.scale
        self.scale = max(required_scale, self.scale)
        return has_grown

    def size_sample(self, totals: Row, tolerance: float) -> None:
        if totals.open_count:
            self.sample_count = round(self.scale * float(totals.open_priority))
            self.buckets = math.isqrt(totals.open_count)
            relative_stddev = math.sqrt(totals.variance) / self.target
            self.draws = max(1, min(MAX_DRAWS, math.ceil(relative_stddev / tolerance)))


def _collect_source_totals(totals: DataFrame) -> list[Row]:
    rows = totals.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources; group them first")
    return rows


def assign_cyclic_weights(
    documents: DataFrame, pattern: Sequence[float]
) -> dict[Source, float]:
    """Assign weights by cycling ``pattern`` over the sources, in code point order, null last."""
    sources = documents.select(F.col("source").cast("string")).distinct()
    names = [row.source for row in _collect_source_totals(sources)]
    return dict(
        zip(sorted(names, key=lambda name: (name is None, name)), cycle(pattern))
    )


def _join_source_plans(df: DataFrame, plans: Sequence[_SourcePlan]) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PLAN_COLUMNS.items()
    )
    plan_lookup = create_lookup_table(df.sparkSession, map(vars, plans), schema)
    return df.join(F.broadcast(plan_lookup), F.col("source").eqNullSafe(F.col("name")))


def _inclusion_probability() -> Column:
    scaled_priority = F.least(F.col("scale") * F.col("priority"), F.lit(1.0))
    is_oversized = F.col("size") == F.col("outsize")
    return F.when(is_oversized, F.col("outsize_probability")).otherwise(scaled_priority)


def _needs_sampling() -> Column:
    """Return whether the document's inclusion probability is strictly between 0 and 1."""
    return (_inclusion_probability() > 0) & (_inclusion_probability() < 1)


def _pareto_rank() -> Column:
    """Return the ratio Q of random odds to inclusion odds, as Q / (1 + Q) to keep it below 1."""
    uniform = (F.shiftrightunsigned(F.xxhash64("lot", "draw"), 12) + 0.5) / float(2**52)
    odds_ratio = (uniform / (1 - uniform)) / (
        _inclusion_probability() / (1 - _inclusion_probability())
    )
    return F.when(_needs_sampling(), odds_ratio / (1 + odds_ratio))


def _allocate(doc_metadata: DataFrame, config: MixConfig) -> list[_SourcePlan]:
    """Compute each source's full copies and the inclusion probabilities for its remainder."""
    size = F.col("size")
    priority = F.col("priority")
    probability = _inclusion_probability()
    weighted_size = size.cast("decimal(14)") * priority
    totals_by_size = doc_metadata.groupBy("source", "size").agg(
        F.sum(size).alias("share"),
        F.sum(weighted_size).alias("mass"),
        F.min(priority).alias("priority"),
    )
    source_totals = _collect_source_totals(
        totals_by_size.groupBy("source").agg(
            F.sum("share").alias("size"),
            F.sum("mass").alias("mass"),
            F.max(F.when(priority > 0, F.struct("size", "share"))).alias("largest"),
        )
    )
    targets = config.targets({totals.source: totals.size for totals in source_totals})
    plans = []
    for source_idx, totals in enumerate(source_totals):
        target = targets[totals.source]
        whole_copies, remainder = divmod(target, totals.size or 1)
        plan = _SourcePlan(
            totals.source,
            source_idx,
            totals.size,
            float(target),
            whole_copies,
            float(remainder),
        )
        plan.start(totals)
        plans.append(plan)
    aggregations = (
        F.sum(F.when(probability == 1, size)).alias("certain_size"),
        F.sum(F.when(_needs_sampling(), weighted_size)).alias("open_mass"),
        F.sum(F.when(_needs_sampling(), priority)).alias("open_priority"),
        F.count_if(_needs_sampling()).alias("open_count"),
        F.sum(probability * (1 - probability) * size * size).alias("variance"),
    )
    while True:
        sampling_totals = _collect_source_totals(
            _join_source_plans(doc_metadata, plans).groupBy("number").agg(*aggregations)
        )
        scale_increased = [
            plans[totals.number].rescale(totals) for totals in sampling_totals
        ]
        if not any(scale_increased):
            break
    for totals in sampling_totals:
        plans[totals.number].size_sample(totals, config.tolerance)
    return plans


def _find_sample_thresholds(candidates: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value that completes each draw, and the count and size left to fill."""
    totals = candidates.groupBy(
        "number", "draw", "sample_count", "sample_size", order_col
    ).agg(F.count("*").alias("count"), F.sum("size").alias("size"))
    cumulative_window = Window.partitionBy("number", "draw").orderBy(order_col)
    remaining_cols = {
        f"sample_{name}": F.col(f"sample_{name}")
        - (F.sum(name).over(cumulative_window) - F.col(name))
        for name in ("count", "size")
    }
    return totals.withColumns(remaining_cols).filter(
        F.col("sample_count").between(1, F.col("count"))
    )


def _find_cutoffs(
    ws: Workspace, doc_metadata: DataFrame, plans: Sequence[_SourcePlan]
) -> None:
    """Set each plan's best draw and cutoff rank without sorting a whole source.

    A histogram of ranks locates the bucket containing the cutoff, and only that bucket is sorted.
    For a source of n documents, the histogram and the bucket each have about sqrt(n) rows.
    """
    candidates = (
        _join_source_plans(doc_metadata, plans)
        .filter(_needs_sampling())
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "draws")))
        .withColumn("rank", _pareto_rank())
        .withColumn("bucket", F.floor(F.col("rank") * F.col("buckets")))
    )
    cutoff_buckets = ws.lookup(
        _find_sample_thresholds(candidates, "bucket").drop("count", "size")
    )
    cutoff_candidates = candidates.drop("sample_count", "sample_size").join(
        cutoff_buckets, ["number", "draw", "bucket"]
    )
    size_error = F.abs(F.col("sample_size") - F.col("size")).alias("miss")
    draws = _find_sample_thresholds(cutoff_candidates, "rank").groupBy("number")
    for source_idx, best in _collect_source_totals(
        draws.agg(F.min(F.struct(size_error, "draw", "rank")))
    ):
        plans[source_idx].draw, plans[source_idx].cutoff = best.draw, best.rank


def _assign_copy_counts(
    documents: DataFrame, config: MixConfig, size: Column, priority: Column | None
) -> DataFrame:
    # Decimal sums are order-independent, which makes reruns exactly reproducible.
    decimal_priority = (F.lit(1) if priority is None else priority).try_cast(
        "decimal(18, 6)"
    )
    packed = pack_columns(
        documents,
        source=F.col("source").cast("string"),
        size=F.greatest(size.cast("long"), F.lit(0)),
        priority=F.greatest(decimal_priority, F.lit(0)),
        lot=F.xxhash64(F.lit(config.seed), "doc_id"),
    )
    prepared = packed.withColumns(
        {
            "priority": F.when(F.col("size") > 0, F.col("priority")).otherwise(0),
            "lot": F.xxhash64("lot", "size"),
        }
    )
    with workspace() as ws:
        doc_metadata = ws.table(prepared.drop("row"))
        plans = _allocate(doc_metadata, config)
        _find_cutoffs(ws, doc_metadata, plans)
    is_sampled = F.coalesce(
        _pareto_rank() <= F.col("cutoff"), _inclusion_probability() == 1
    )
    copies = F.col("whole_copies") + is_sampled.cast("long")
    return _join_source_plans(prepared, plans).withColumn("copies", copies)


def plan_mix(
    documents: DataFrame,
    config: MixConfig,
    *,
    size: Column,
    priority: Column | None = None,
) -> DataFrame:
    """Compute the copy count for each row of ``documents``, which needs ``doc_id`` and ``source``.

    Adds ``size``, the source's ``source_size`` and ``target``, the ``probability`` of one extra
    copy beyond the full copies, and ``copies``. The result depends on the seed and the rows, not on
    row order or partitioning, and document contents are never shuffled.

    Null is treated as a separate source. A null or negative size or priority is treated as 0, in
    which case the document gets no extra copy. Rows with the same id (including null), size and
    priority have the same rank and are included or excluded together.
    """
    planned = _assign_copy_counts(documents, config, size, priority).withColumn(
        "probability", _inclusion_probability()
    )
    added_cols = ("size", "source_size", "target", "probability", "copies")
    return unpack_columns(planned, **{name: F.col(name) for name in added_cols})


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    *,
    size: Column,
    priority: Column | None = None,
) -> DataFrame:
    """Return the mixed corpus, replicating each row unchanged by its :func:`plan_mix` count."""
    planned = _assign_copy_counts(documents, config, size, priority).select(
        "row", "copies"
    )
    return unpack_columns(replicate_rows(planned, F.col("copies")))
