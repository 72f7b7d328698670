"""Running totals, ranks and top-N per group without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import ColumnOrName
from voltlake.session import get_shuffle_partitions
from voltlake.sources.scratch import materialize


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], weight: Column, output_column: str
) -> DataFrame:
    """Add the running total of the integer ``weight``, including the current row.

    ``order_by`` must have no ties. Rows are range-partitioned and summed in parallel, and each
    partition is offset by the total of those before it. Only one total per partition is collected
    to the driver.
    """
    weighted = df.withColumn("_weight", weight).repartitionByRange(*order_by)
    partitioned = materialize(weighted.withColumn("_range", F.spark_partition_id()))
    totals = dict(partitioned.groupBy("_range").agg(F.sum("_weight")).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    partition_offset = F.array(*(F.lit(offset).cast("long") for offset in offsets))[
        F.col("_range")
    ]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *df.columns,
        (partition_offset + F.sum("_weight").over(window)).alias(output_column)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must have no ties."""
    return with_running_total(df, order_by, F.lit(1), output_column)


def with_rank(
    df: DataFrame, score_column: str, identity: str, output_column: str
) -> DataFrame:
    """Add a global rank: 1 plus the number of rows with a higher score. Scores must not be null.

    Rows are numbered with the unique column ``identity`` as a tiebreaker, so even a heavily skewed
    score is spread across partitions. Tied rows then share their minimum row number.
    """
    numbered = with_row_number(df, [F.desc(score_column), identity], output_column)
    ranks = numbered.groupBy(score_column).agg(
        F.min(output_column).alias(output_column)
    )
    return (
        numbered.drop(output_column)
        .join(ranks, score_column)
        .select(*df.columns, output_column)
    )


def top_n_per_group(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[Column],
    limit: Column,
    max_limit: int,
    identity: Sequence[str],
    fan_in: int = 200,
) -> DataFrame:
    """Return the top ``limit`` rows of each group. No group's limit may exceed ``max_limit``.

    Each group is first hashed by ``identity`` into one bucket per shuffle partition. A tree
    reduction then merges the top rows of about ``fan_in`` buckets at a time until one remains. If
    ``max_limit`` is small, Spark's window group limit optimization prunes rows in each task before
    the shuffle, so the first round is skipped.
    """
    bucket_counts = [get_shuffle_partitions(df.sparkSession)]
    while bucket_counts[-1] > 1:
        bucket_counts.append(ceil(bucket_counts[-1] / fan_in))
    if max_limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        bucket_counts = bucket_counts[1:] or [1]
    is_within_limit = (F.col("_position") <= max_limit) & (F.col("_position") <= limit)
    top_rows = df
    for num_buckets in bucket_counts:
        bucket = F.pmod(F.xxhash64(*identity), F.lit(num_buckets))
        position = F.row_number().over(
            Window.partitionBy(group_column, bucket).orderBy(*order_by)
        )
        top_rows = top_rows.withColumn("_position", position).filter(is_within_limit)
    return top_rows.select(*df.columns)
