"""Skew-aware joins against a lookup table whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import null_safe_join_condition
from voltlake.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_bytes() -> Column:
    return F.octet_length(F.to_json(F.struct("*")))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table is small enough to broadcast, based on its JSON size."""
    return (df.agg(F.sum(_row_bytes())).first()[0] or 0) <= MAX_BROADCAST_BYTES


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a null-safe 'semi' or 'anti' join on all columns of ``keys_df``."""
    return df.alias("rows").join(
        keys_df.alias("keys"),
        null_safe_join_condition("rows", "keys", keys_df.columns),
        how,
    )


def _null_safe_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``join_keys`` using null-safe equality."""
    joined = df.alias("rows").join(
        lookup.alias("lookup"),
        null_safe_join_condition("rows", "lookup", join_keys),
        how,
    )
    return joined.select(
        "rows.*", *(name for name in lookup.columns if name not in join_keys)
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], weight_fraction: Column
) -> DataFrame:
    """Join with salted keys, giving each key one salt per shuffle partition its rows would fill.

    There are fewer hot keys than shuffle partitions, which bounds the size of the broadcast.
    """
    required_salts = F.ceil(
        F.sum(weight_fraction) * get_shuffle_partitions(df.sparkSession)
    ).alias("_salts")
    hot_keys = F.broadcast(
        lookup.groupBy(*join_keys).agg(required_salts).filter(F.col("_salts") > 1)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salt by partition id rather than by value so that exact duplicates are also distributed.
    with_partition_id = df.withColumn("_salt", F.spark_partition_id())
    salted = _null_safe_join(with_partition_id, hot_keys, join_keys, "left").select(
        *df.columns, F.pmod("_salt", num_salts).alias("_salt")
    )
    replicated_lookup = _null_safe_join(lookup, hot_keys, join_keys, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return _null_safe_join(salted, replicated_lookup, [*join_keys, "_salt"]).drop(
        "_salt"
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    weight: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join ``df`` to the materialized table ``lookup`` using null-safe equality.

    ``lookup`` is measured first and broadcast if it fits in ``max_broadcast_bytes``. Otherwise both
    sides are shuffled with their hot keys salted. The ``weight`` column estimates how many rows each
    lookup entry matches. It only guides salting, never changes the result, and is dropped.
    """
    lookup_bytes, total_weight = lookup.agg(F.sum(_row_bytes()), F.sum(weight)).first()
    if (lookup_bytes or 0) <= max_broadcast_bytes:
        return _null_safe_join(df, F.broadcast(lookup.drop(weight)), join_keys)
    return _salted_join(
        df, lookup, join_keys, F.col(weight) / (total_weight or 1)
    ).drop(weight)
