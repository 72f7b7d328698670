"""Mixing and sharding settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.mixing import MixConfig, assign_cyclic_weights

NUM_SHARDS = 8


def build_training_mix(documents: DataFrame) -> MixConfig:
    """Configure a mix of 1.5x the corpus, with cyclic source weights 5, 2, 1 and up to 2 epochs."""
    return MixConfig(
        assign_cyclic_weights(documents, (5, 2, 1)), total_ratio=1.5, max_copies=2
    )


def length_priority(size: Column) -> Column:
    """Return a sampling priority that slightly favors longer documents for their extra context."""
    return F.log1p(size)
