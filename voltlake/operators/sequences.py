"""Skew-resistant, order-dependent operators that never put all rows of a key into one task.

A window partitioned by vehicle would sort the busiest vehicle's entire history on one core.
Instead, each sequence is split into *blocks*, contiguous ranges of its sort order that are
processed in parallel. Only the *boundary rows*, at most two per block, are then colocated by key to
merge results across blocks. Results are exact and independent of block size.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from voltlake.functions.columns import is_true

BLOCK_COLUMN = "_block"
_BOUNDARY_COLUMN = "_edge"
_BUCKET_COLUMN = "_lane"
_TASKS_KEY = "tasks"

# A row uses up to 1 kB of task memory while it is merged, sorted and aggregated into a run.
ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_TASK = 50_000


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a sort partition count that gives each task at most about :data:`ROWS_PER_TASK` rows.

    By default Spark sizes partitions by compressed bytes, and a reading takes only about 12 bytes.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(row_count / ROWS_PER_TASK), parallelism, 1)


def exceeds_task_capacity(row_count: int | Column) -> bool | Column:
    """Return whether ``row_count`` is more than a single task should sort."""
    return row_count > ROWS_PER_TASK


@dataclass(frozen=True, eq=False)
class SequenceSpec:
    """Defines one sequence of rows per value of ``keys``, sorted by the column ``order``.

    ``order`` must not be null, and ``block`` must be non-decreasing in ``order``. If ``block`` is
    omitted, the input must already contain :data:`BLOCK_COLUMN`.
    """

    keys: Sequence[str]
    order: str
    block: Column | None = None

    def values(self, df: DataFrame) -> list[str]:
        """Return all column names except the keys and the block column."""
        return [name for name in df.columns if name not in (*self.keys, BLOCK_COLUMN)]

    def with_block(self, df: DataFrame) -> DataFrame:
        return df if self.block is None else df.withColumn(BLOCK_COLUMN, self.block)

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Repartition by keys and block. Input with preassigned blocks keeps its partitioning."""
        return (
            df
            if self.block is None
            else self.with_block(df).repartition(*self.keys, BLOCK_COLUMN)
        )

    def deal(self, df: DataFrame, row_count: int) -> DataFrame:
        """Repartition by keys and block, sized by :func:`estimate_sort_partitions`.

        The partition count is stored in the metadata of :data:`BLOCK_COLUMN` for later shuffles.
        """
        num_partitions = estimate_sort_partitions(df.sparkSession, row_count)
        return self.regroup(
            self.with_block(df).withMetadata(
                BLOCK_COLUMN, {_TASKS_KEY: num_partitions}
            ),
            BLOCK_COLUMN,
        )

    def regroup(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        """Repartition by keys and ``partition_columns`` if :meth:`deal` stored a partition count."""
        num_partitions = df.schema[BLOCK_COLUMN].metadata.get(_TASKS_KEY)
        return (
            df.repartition(num_partitions, *self.keys, *partition_columns)
            if num_partitions
            else df
        )

    def window(self, partition_column: str, order: str | None = None) -> WindowSpec:
        return Window.partitionBy(*self.keys, partition_column).orderBy(
            order or self.order
        )


def _is_boundary_row(order: str, window: WindowSpec) -> Column:
    return F.lag(order).over(window).isNull() | F.lead(order).over(window).isNull()


def _colocate_boundary_rows(
    df: DataFrame, spec: SequenceSpec, keep: Column
) -> DataFrame:
    """Put each key's boundary rows in one bucket, and bucket other rows matching ``keep`` by block.

    In sparse blocks nearly every row is a boundary row, so buckets need as many tasks as blocks do.
    """
    filtered_df = df.filter(F.col(_BOUNDARY_COLUMN) | keep)
    return spec.regroup(
        filtered_df.withColumn(
            _BUCKET_COLUMN, F.when(~F.col(_BOUNDARY_COLUMN), F.col(BLOCK_COLUMN))
        ),
        _BUCKET_COLUMN,
    )


def with_neighbours(
    df: DataFrame, spec: SequenceSpec, keep: Column | None = None
) -> DataFrame:
    """Add the lag and lead rows as structs ``previous`` and ``following``, null at sequence ends.

    Order values must be unique within a sequence. ``keep`` is a predicate on a row and its
    neighbours that filters the result; passing it here drops most rows before the second shuffle.
    """
    keep = F.lit(True) if keep is None else keep
    row_struct = F.struct(*spec.values(df))
    block_window = spec.window(BLOCK_COLUMN)
    bucket_window = spec.window(_BUCKET_COLUMN)
    neighbours_df = (
        spec.in_blocks(df)
        .withColumns(
            {
                "previous": F.lag(row_struct).over(block_window),
                "following": F.lead(row_struct).over(block_window),
            }
        )
        .withColumn(_BOUNDARY_COLUMN, F.isnull("previous") | F.isnull("following"))
    )
    resolved_df = _colocate_boundary_rows(neighbours_df, spec, keep).select(
        *spec.keys,
        *spec.values(df),
        F.coalesce("previous", F.lag(row_struct).over(bucket_window)).alias("previous"),
        F.coalesce("following", F.lead(row_struct).over(bucket_window)).alias(
            "following"
        ),
    )
    return resolved_df.filter(keep)


CombineFn = Callable[[Column, Column], Column]
"""Aggregate function of ``(value, order)``. It must also be valid on its own partial results."""


def total(value: Column, order: Column) -> Column:
    return F.sum(value)


def lowest(value: Column, order: Column) -> Column:
    return F.min(value)


def highest(value: Column, order: Column) -> Column:
    return F.max(value)


def first_known(value: Column, order: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), order))


def last_known(value: Column, order: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), order))


Fields = Mapping[str, Column]
"""The columns of one row, keyed by name."""

RunPredicate = Callable[[Fields, Fields], Column]
"""Predicate on two consecutive rows that is true if they belong to the same run."""


def aggregate_runs(
    df: DataFrame,
    spec: SequenceSpec,
    is_same_run: RunPredicate,
    measures: Mapping[str, tuple[CombineFn, Column]] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows linked by ``is_same_run``.

    Each run has the keys, its ``length``, ``first_<column>`` and ``last_<column>`` for every other
    column, and the given ``measures``. Order values must be unique within a sequence. ``keep``
    filters the runs; passing it here drops most of them before the second shuffle.
    """
    keep = F.lit(True) if keep is None else keep
    value_columns = spec.values(df)
    measures = {
        **{f"first_{name}": (F.min_by, F.col(name)) for name in value_columns},
        **{f"last_{name}": (F.max_by, F.col(name)) for name in value_columns},
        "length": (total, F.lit(1)),
        **(measures or {}),
    }
    start_column = f"first_{spec.order}"
    initial_exprs = [value.alias(name) for name, (_, value) in measures.items()]
    agg_exprs = [
        agg_fn(F.col(name), F.col(start_column)).alias(name)
        for name, (agg_fn, _) in measures.items()
    ]

    def merge_partial_runs(
        partial_runs_df: DataFrame, partition_column: str
    ) -> DataFrame:
        """Merge adjacent partial runs that belong to the same run, within each block or bucket."""
        window = spec.window(partition_column, start_column)
        previous_row = {
            name: F.lag(f"last_{name}").over(window) for name in value_columns
        }
        extends_run = is_same_run(
            previous_row, {name: F.col(f"first_{name}") for name in value_columns}
        )
        if partition_column == _BUCKET_COLUMN:
            extends_run &= F.lag(BLOCK_COLUMN).over(window) != F.col(BLOCK_COLUMN)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            partial_runs_df.withColumns(
                {
                    "_opens": ~is_true(extends_run),
                    _BOUNDARY_COLUMN: _is_boundary_row(start_column, window),
                }
            )
            .withColumn("_run", F.count_if("_opens").over(cumulative_window))
            .groupBy(*spec.keys, partition_column, "_run")
            .agg(F.max(_BOUNDARY_COLUMN).alias(_BOUNDARY_COLUMN), *agg_exprs)
        )

    single_row_runs_df = spec.in_blocks(df).select(
        *spec.keys, BLOCK_COLUMN, *initial_exprs
    )
    runs_df = merge_partial_runs(
        _colocate_boundary_rows(
            merge_partial_runs(single_row_runs_df, BLOCK_COLUMN), spec, keep
        ),
        _BUCKET_COLUMN,
    )
    return runs_df.select(*spec.keys, *measures).filter(keep)


def with_preceding_max(
    df: DataFrame, spec: SequenceSpec, value: str, name: str
) -> DataFrame:
    """Add column ``name``: the maximum ``value`` over the sequence's rows of strictly lower order.

    The order column must be an integer and may have ties. The maximum of all preceding blocks is
    carried into each block as one synthetic row that sorts first, which avoids a join.
    """
    keys, order = spec.keys, spec.order
    blocks_df = spec.with_block(df)
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        blocks_df.groupBy(*keys, BLOCK_COLUMN)
        .agg(F.max(value).alias(value), (F.min(order) - 1).alias(order))
        .transform(spec.regroup)
        .withColumns(
            {
                value: F.max(value).over(preceding_blocks_window),
                "_inherited": F.lit(True),
            }
        )
    )
    preceding_rows_window = spec.window(BLOCK_COLUMN).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        blocks_df.unionByName(carryover_df, allowMissingColumns=True)
        .transform(spec.regroup, BLOCK_COLUMN)
        .withColumn(name, F.max(value).over(preceding_rows_window))
        .filter(F.col("_inherited").isNull())
        .select(*df.columns, name)
    )


def explode_to_future_slots(
    series_df: DataFrame, slot: str, offsets: Sequence[int]
) -> DataFrame:
    """Copy each row to the slots ``offsets`` ahead, recording the offset in ``distance``.

    Grouping the result by slot gives trailing aggregates without a window over the whole series.
    """
    offset = F.explode(F.lit(list(offsets))).alias("distance")
    return series_df.select("*", offset).withColumn(
        slot, F.col(slot) + F.col("distance")
    )
