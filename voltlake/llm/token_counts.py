"""Exact token counting with a two-tier lookup that avoids shuffling pre-tokens.

A text's token count is the sum over its pre-tokens, most of which are frequent. Their lengths come
from a compact hash table broadcast to all workers. The rest are looked up in a per-worker cache,
and only cache misses are encoded. Both tiers are optimizations and never affect the result.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from voltlake.llm.encoders import Encoder, load_encoder
from voltlake.llm.frames import sample_rows
from voltlake.llm.length_table import MAX_KEY_BYTES, LengthTable
from voltlake.llm.tasks import (
    clean_text,
    limit_arrow_batch_size,
    apply_text_udf,
    broadcast_object,
    iter_text_slices,
)

_SAMPLE_TASKS = 8
_MAX_CACHED_CHARS = 64


class TokenCounter:
    """A per-worker token counter backed by a lookup table and a two-generation cache.

    The cache retains entries used in the current or previous generation.
    """

    def __init__(self, encoder: Encoder, table: LengthTable, cache_entries: int):
        self._encoder = encoder
        self._table = table
        self._generation_size = cache_entries // 2
        self._recent: dict[str, int] = {}
        self._older: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, offsets = self._encoder.pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        lengths = self._table.look_up(encoded.dictionary)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = self._through_cache(
            encoded.dictionary.take(misses).to_pylist()
        )
        prefix_sums = np.concatenate(
            [[0], np.cumsum(lengths[encoded.indices.to_numpy()])]
        )
        return np.diff(prefix_sums[offsets])

    def _through_cache(self, pre_tokens: list[str]) -> list[int]:
        lengths = {
            key: self._recent.get(key) or self._older.get(key) for key in pre_tokens
        }
        misses = [key for key, length in lengths.items() if length is None]
        lengths.update(zip(misses, self._encoder.lengths(misses)))
        for key, length in lengths.items():
            if len(self._recent) >= self._generation_size:
                self._older, self._recent = self._recent, {}
            if len(key) <= _MAX_CACHED_CHARS:
                self._recent[key] = length
        return list(lengths.values())


def _get_most_frequent(counts: pa.Table, limit: int) -> pa.Table:
    summed = counts.group_by("piece", use_threads=False).aggregate([("times", "sum")])
    totals = summed.select(["piece", "times_sum"]).rename_columns(["piece", "times"])
    return totals.take(
        pc.array_sort_indices(totals["times"], order="descending")[:limit]
    )


def _find_frequent_pre_tokens(
    sample: DataFrame, encoder: Encoder, limit: int
) -> pa.Array:
    """Return the most frequent short pre-tokens in the sample.

    A fixed number of tasks each return at most ``limit`` candidates to the driver.
    """
    schema = pa.schema({"piece": pa.string(), "times": pa.int64()})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = schema.empty_table()
        for batch in batches:
            for texts in iter_text_slices(batch.column(0)):
                pre_tokens, frequencies = (
                    encoder.pre_tokens(texts)[0].value_counts().flatten()
                )
                fits_in_key = pc.less_equal(pc.binary_length(pre_tokens), MAX_KEY_BYTES)
                new_counts = pa.table([pre_tokens, frequencies], schema=schema).filter(
                    fits_in_key
                )
                counts = pa.concat_tables([counts, new_counts])
                if len(counts) > 4 * limit:
                    counts = _get_most_frequent(counts, 2 * limit)
        yield from _get_most_frequent(counts, limit).to_batches()

    limit_arrow_batch_size(sample.sparkSession)
    texts = sample.select(clean_text("text").alias("text")).repartition(_SAMPLE_TASKS)
    partial_counts = texts.mapInArrow(
        count_partition, "piece string, times long"
    ).filter("times > 1")
    return _get_most_frequent(partial_counts.toArrow(), limit)["piece"].combine_chunks()


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | Path,
    *,
    table_entries: int = 200_000,
    cache_entries: int = 800_000,
    sample_size: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, using a ``tokenizers`` or SentencePiece file.

    No special tokens are added, and there is no truncation or padding. Special token strings in the
    text follow each library's default: a single token in ``tokenizers``, plain text in
    SentencePiece. The tokenizer must never merge a word with the following space, and is rejected
    if this is detected.

    The broadcast table holds up to ``table_entries`` pre-tokens, chosen from about ``sample_size``
    documents, and each worker caches up to ``cache_entries`` more.

    Each row is counted independently and in full. Null or empty texts have 0 tokens.
    """
    encoder = load_encoder(tokenizer_file)
    sample = sample_rows(documents, sample_size, seed)
    frequent_pre_tokens = _find_frequent_pre_tokens(sample, encoder, table_entries)
    table = LengthTable(
        frequent_pre_tokens, encoder.lengths(frequent_pre_tokens.to_pylist())
    )
    counter = TokenCounter(encoder, table, cache_entries)
    counter_broadcast = broadcast_object(documents.sparkSession, counter)
    n_tokens = apply_text_udf(
        "text", "long", lambda texts: counter_broadcast.value.count(texts)
    )
    return documents.withColumn("n_tokens", n_tokens)
