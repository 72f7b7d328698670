"""Benchmark decontamination: fuzzy-match benchmark passages and drop documents that contain them.

The benchmark is indexed in blocks of bounded size. Each block is broadcast and searched in one scan
of the corpus (see :mod:`voltlake.llm.qgrams`), so no document is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from voltlake.functions.columns import integer_divide
from voltlake.llm.qgrams import QGramIndex, SearchConfig
from voltlake.llm.tasks import clean_text, apply_text_udf, broadcast_object
from voltlake.operators.ranking import with_running_total
from voltlake.sources.scratch import materialize

BLOCK_CHARS = 4_000_000


@dataclass
class _Passage:
    """A span of text formed by merging overlapping window matches of one benchmark item."""

    item: int
    start: int
    end: int
    edits: int
    windows: set[int]


def _find_passages(index: QGramIndex, texts: list[str]) -> list[list[_Passage]]:
    passages: list[list[_Passage]] = [[] for _ in texts]
    for text_idx, item_idx, start, end, window, edits in sorted(index.matches(texts)):
        last = passages[text_idx][-1] if passages[text_idx] else None
        if last and last.item == item_idx and start <= last.end:
            last.end, last.edits = max(last.end, end), min(last.edits, edits)
            last.windows.add(window)
        else:
            passages[text_idx].append(_Passage(item_idx, start, end, edits, {window}))
    return passages


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, config: SearchConfig, block_chars: int
) -> Iterator[list[Row]]:
    """Yield distinct items in one or more blocks, each at most one item over ``block_chars``."""
    items_df = benchmark_df.select(
        "item_id", clean_text("text").alias("text")
    ).distinct()
    item_chars = F.length("text") + config.reach
    total_chars = items_df.agg(F.sum(item_chars)).first()[0] or 0
    if total_chars <= block_chars:
        yield items_df.collect()
        return
    cumulative_df = materialize(
        with_running_total(items_df, ["item_id", "text"], item_chars, "end")
    )
    item_block = integer_divide(F.col("end") - 1, block_chars)
    for block_idx in range(-(-total_chars // block_chars)):
        if block_items := cumulative_df.filter(item_block == block_idx).collect():
            yield block_items


def _match_benchmark_items(
    items: list[Row], benchmark_df: DataFrame, config: SearchConfig
) -> Column:
    """Return an array column of the passages in ``text`` that match ``items``."""
    index = QGramIndex([item.text for item in items], config)
    broadcast_index = broadcast_object(
        benchmark_df.sparkSession, (index, [item.item_id for item in items])
    )

    def match_batch(texts: pa.Array) -> list[list[tuple]]:
        index, item_ids = broadcast_index.value

        def to_row(passage: _Passage) -> tuple:
            coverage = len(passage.windows) / index.window_counts[passage.item]
            return (
                item_ids[passage.item],
                passage.start,
                passage.end,
                passage.edits,
                coverage,
            )

        return [
            list(map(to_row, passages))
            for passages in _find_passages(index, texts.to_pylist())
        ]

    id_type = benchmark_df.select("item_id").dtypes[0][1]
    fields = f"item_id: {id_type}, start: long, end: long, edits: int, coverage: double"
    return apply_text_udf("text", f"array<struct<{fields}>>", match_batch)


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: SearchConfig = SearchConfig(),
    *,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document passage that matches a benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``start`` and ``end`` (code point offsets into the
    document's ``text``), ``edits`` (the minimum edit distance of any window) and ``coverage`` (the
    fraction of the item's windows matched in the passage). Clean documents produce no rows.

    Null and empty texts on either side never match, and long texts are not truncated. IDs pass
    through unchanged, including nulls. Benchmark items are deduplicated, but duplicate documents
    are each reported.
    """
    match_dfs = [
        materialize(
            documents_df.select(
                "doc_id", F.inline(_match_benchmark_items(items, benchmark_df, config))
            )
        )
        for items in _iter_benchmark_blocks(benchmark_df, config, block_chars)
    ]
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: SearchConfig = SearchConfig(),
    *,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop rows whose ``text`` has a :func:`find_leaks` match, leaving the rest unchanged."""
    clean_df = documents_df
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark_df, config, block_chars)
    ):
        # Materialize between blocks so that a worker holds only one index at a time.
        remaining_df = materialize(clean_df) if block_idx else clean_df
        clean_df = remaining_df.filter(
            F.size(_match_benchmark_items(items, benchmark_df, config)) == 0
        )
    return clean_df
