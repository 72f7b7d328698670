"""Uniform shuffling into exact-size shards using a hypergeometric matrix (Gustedt, 2003).

Each input partition permutes its rows locally. A communication matrix specifies how many rows each
partition sends to each shard, sampled from the distribution of those counts under a uniform
permutation. Rows are assigned to shards accordingly, and each shard then permutes its own rows.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.frames import pack_columns, create_lookup_table, unpack_columns
from voltlake.session import get_shuffle_partitions
from voltlake.sources.scratch import materialize

MAX_MATRIX_CELLS = 2**22
_SUBSHARDS_PER_TASK = 4
# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def _sample_multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, num_draws: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample without NumPy's limit of one billion items.

    Each round runs a Bernoulli trial per item. If too many items are drawn, they become the new
    population; otherwise they are added to the sample. Every step treats all items alike, so all
    subsets of the requested size are equally likely.
    """
    sample = np.zeros_like(counts)
    while num_draws:
        drawn = rng.binomial(counts, num_draws / counts.sum())
        if drawn.sum() > num_draws:
            counts = drawn
        else:
            sample = sample + drawn
            counts = counts - drawn
            num_draws = num_draws - drawn.sum()
    return sample


def sample_communication_matrix(
    partition_sizes: Sequence[int], num_shards: int, seed: int
) -> np.ndarray:
    """Sample a count matrix with row sums ``partition_sizes`` and column sums at most one apart."""
    rng = np.random.default_rng(seed)
    base_size, remainder = divmod(sum(partition_sizes), num_shards)
    capacity = base_size + (np.arange(num_shards) < remainder).astype(np.int64)
    matrix = np.zeros((len(partition_sizes), num_shards), np.int64)
    for sender, count in enumerate(partition_sizes):
        matrix[sender] = _sample_multivariate_hypergeometric(rng, capacity, count)
        capacity -= matrix[sender]
    return matrix


def _permute_partitions(df: DataFrame, max_partitions: int, seed: int) -> DataFrame:
    """Number the rows of each partition in random order and materialize the result.

    The matrix is sampled for these exact partitions, so they must not be recomputed after an
    executor failure.
    """
    row_id = F.monotonically_increasing_id()
    permuted = (
        pack_columns(df)
        .coalesce(max_partitions)
        .withColumn("lot", F.xxhash64(F.lit(seed), row_id))
        .sortWithinPartitions("lot")
    )
    row_index = row_id.bitwiseAND(_ROW_INDEX_MASK).alias("place")
    return materialize(
        permuted.select("row", F.spark_partition_id().alias("sender"), row_index)
    )


def _assign_shards(permuted: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Add ``shard`` by binary search for each row index in its partition's cumulative counts."""
    sizes = dict(sorted(permuted.groupBy("sender").count().collect()))
    ends = sample_communication_matrix(list(sizes.values()), num_shards, seed).cumsum(
        axis=1
    )
    records = (
        {"sender": sender, "ends": row.tolist()} for sender, row in zip(sizes, ends)
    )
    matrix = create_lookup_table(
        permuted.sparkSession, records, "sender int, ends array<long>"
    )
    sharded = permuted.join(F.broadcast(matrix), "sender").withColumn("shard", F.lit(0))
    for power in reversed(range((num_shards - 1).bit_length())):
        probe = F.col("shard") + 2**power
        can_advance = F.get("ends", probe - 1) <= F.col("place")
        sharded = sharded.withColumn(
            "shard", F.when(can_advance, probe).otherwise(F.col("shard"))
        )
    return sharded.drop("ends")


def _permute_shards(sharded: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Add ``slot`` by splitting shards into random subshards, permuting each and concatenating."""
    num_subshards = math.ceil(
        _SUBSHARDS_PER_TASK * get_shuffle_partitions(sharded.sparkSession) / num_shards
    )
    random_key = F.xxhash64(F.lit(seed), "sender", "place")
    subsharded = sharded.withColumn("lane", F.pmod(random_key, num_subshards))
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    subshard_sizes = subsharded.groupBy("shard", "lane").count()
    subshard_offsets = subshard_sizes.select("shard", "lane", offset.alias("start"))
    subshard_window = Window.partitionBy("shard", "lane").orderBy(
        random_key, "sender", "place"
    )
    return subsharded.join(F.broadcast(subshard_offsets), ["shard", "lane"]).withColumn(
        "slot", F.col("start") + F.row_number().over(subshard_window) - 1
    )


def shuffle_into_shards(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns that define a uniform random permutation.

    Shard sizes differ by at most one row, with the extra rows in the lowest-numbered shards, and
    slots are contiguous. Column values are never inspected, so nulls, long texts and duplicates get
    no special handling. The result is deterministic for a given seed and input partitioning. Rows
    are shuffled in a single exchange, and no task holds an entire shard.
    """
    if not 1 <= num_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"the number of shards must lie from 1 to {MAX_MATRIX_CELLS}")
    permuted = _permute_partitions(df, MAX_MATRIX_CELLS // num_shards, seed)
    sharded = _permute_shards(
        _assign_shards(permuted, num_shards, seed), num_shards, seed
    )
    return unpack_columns(sharded, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
