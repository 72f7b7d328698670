"""Tests for Arrow batch size limits in Python text UDFs."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voltlake.llm.tasks import ARROW_BATCH_BYTES_CONF, SLICE_BYTES, apply_text_udf


@pytest.fixture
def no_batch_limit(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)


def test_limits_batch_size_without_splitting_oversized_text(spark, no_batch_limit):
    def measure_sizes(texts: pa.Array) -> list[tuple]:
        return [(len(text.as_py()), texts.get_total_buffer_size()) for text in texts]

    length = F.when(F.col("id") == 400, 3 * SLICE_BYTES).otherwise(100_000)
    documents_df = spark.range(401, numPartitions=1).select(
        F.repeat(F.lit("a"), length).alias("text")
    )
    sizes = documents_df.select(
        apply_text_udf("text", "length long, batch long", measure_sizes)
    ).collect()
    assert [size.length for (size,) in sizes] == [100_000] * 400 + [3 * SLICE_BYTES]
    assert max(size.batch for (size,) in sizes) < 6 * SLICE_BYTES


def test_preserves_existing_session_batch_limit(spark, no_batch_limit):
    spark.conf.set(ARROW_BATCH_BYTES_CONF, "1000")
    apply_text_udf("text", "long", list)
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "1000"
