"""Helpers for running Python code on size-bounded batches of text inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from voltlake.llm.text import text_or_empty

SLICE_BYTES = 2 * 1024 * 1024
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ROWS_PER_BATCH = 50_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at twice ``SLICE_BYTES``, unless the session already sets a limit.

    Spark's default is 64 MB. The JVM and the Python worker each hold several off-heap copies of a
    batch, and their allocators retain that memory after the task finishes.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def clean_text(col_name: str) -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(text_or_empty(col_name))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of total weight up to ``limit``; a heavier element gets its own range."""
    offsets = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts up to ``SLICE_BYTES``; an oversized text gets its own slice."""
    for start, stop in split_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        yield texts[start:stop]


def apply_text_udf(
    col_name: str, result_type: str, func: Callable[[pa.Array], Sequence]
) -> Column:
    """Apply ``func`` to slices of a column as an Arrow UDF. It must return one value per text."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(chunk), arrow_type) for chunk in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)(clean_text(col_name))


def map_text_partitions(
    documents: DataFrame,
    col_name: str,
    schema: str,
    func: Callable[[Iterator[pa.Array]], Iterator[tuple]],
) -> DataFrame:
    """Map each partition's text slices to any number of rows using the generator ``func``."""
    limit_arrow_batch_size(documents.sparkSession)
    row_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = func(
            chunk for batch in batches for chunk in iter_text_slices(batch.column(0))
        )
        while batch_rows := list(islice(rows, _MAX_ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return documents.select(clean_text(col_name).alias("text")).mapInArrow(
        process_partition, schema
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in reading order.

    For each word, ``codes`` holds its index in ``vocabulary`` and ``owners`` the index of its text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            text_indices[is_word],
        )


class _PickleByValueWrapper:
    """A wrapper that serializes an object with cloudpickle and unpickles as that object.

    Unlike a plain broadcast, this ships the object's class definitions to the workers.
    """

    def __init__(self, obj: object):
        self._bytes = cloudpickle.dumps(obj)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._bytes,)


def broadcast_object(spark: SparkSession, obj: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker keeps one copy for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(obj))
