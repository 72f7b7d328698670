"""Tests for the q-gram filter against brute-force edit distance. The edited texts are synthetic."""

import random
import re
import tracemalloc

import numpy as np
import pytest

from tests.llm.support import (
    replace_random_words,
    generate_text,
    read_stored_rows,
    table,
)
from tests.support import collect_sorted, rows
from voltlake.llm import qgrams, queries
from voltlake.llm.decontamination import drop_contaminated, find_leaks
from voltlake.llm.qgrams import QGramIndex, SearchConfig

BENCHMARK_SCHEMA = "item_id long, text string"


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower()).lstrip()


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        partial_costs = np.minimum(costs[:-1] + (text_chars != char), costs[1:] + 1)
        costs = (
            np.minimum.accumulate(
                np.concatenate([[costs[0] + 1], partial_costs]) - offsets
            )
            + offsets
        )
    return costs.min()


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        inserted, n_deleted = rng.choice([("q", 0), ("q", 1), ("", 1)])
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(40, 7, 0.15, 4, 10), SearchConfig(30, 30, 0, 12)],
)
@pytest.mark.parametrize("hits, chars", [(25, 10**6), (10**6, 10**6), (10**6, 11)])
def test_finds_exactly_the_windows_within_max_edit_distance(
    monkeypatch, search, hits, chars
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits)
    monkeypatch.setattr(qgrams, "_CHARS_AT_ONCE", chars)
    rng = random.Random(1)
    items = [generate_text(n_words, n_words) for n_words in (2, 5, 7, 12, 20)] + [
        "ab " * 30
    ]
    texts = [
        f"{generate_text(seed % 3 * 4, 50 + seed)} {apply_random_edits(item, seed, rng)} {generate_text(seed % 2, seed)}"
        for item in items
        for seed in range(min(16, len(item) // 2))
    ]
    last_positions = {
        (item_idx, item[start : start + search.window]): (item_idx, start)
        for item_idx, item in enumerate(normalize_text(text).strip() for text in items)
        for start in search.window_starts(len(item))
    }
    windows = sorted(last_positions, key=last_positions.get)
    expected = {
        (text_idx, item_idx, window_idx): edits
        for text_idx, text in enumerate(texts)
        for window_idx, (item_idx, window) in enumerate(windows)
        if (edits := min_substring_edit_distance(window, normalize_text(text)))
        <= search.edits(len(window))
    }
    matches = sorted(
        QGramIndex(items, search).matches(texts), key=lambda match: -match[-1]
    )
    assert {
        (text_idx, item_idx, window_idx): edits
        for text_idx, item_idx, _, _, window_idx, edits in matches
    } == expected
    assert search.edits(search.window) in expected.values()


def test_long_repetitive_item_matches_itself_without_quadratic_blowup():
    text = "word " * 20_000
    matches = list(QGramIndex([text], SearchConfig()).matches([text]))
    assert len(text) / 100 < len(matches) < len(text)


def test_finds_passages_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(qgrams, "_CHARS_AT_ONCE", 150)
    item = generate_text(9, 1)
    padded_item = item.replace(" ", " -_-" * 60)
    texts = [
        f"{'x' * prefix_len} {padded_item} {generate_text(40, 2)}"
        for prefix_len in range(0, 300, 7)
    ]
    matches = QGramIndex([item], SearchConfig(error_rate=0)).matches(texts)
    assert {
        (text_idx, texts[text_idx][start:end])
        for text_idx, _, start, end, *_ in matches
    } == {(text_idx, padded_item) for text_idx in range(len(texts))}


def test_peak_memory_does_not_grow_with_text_length():
    item = generate_text(30, 1)
    filler = generate_text(100_000, 2)
    index = QGramIndex([item], SearchConfig())

    def measure_peak_bytes(text):
        tracemalloc.start()
        try:
            assert max(end for _, _, _, end, *_ in index.matches([text])) == len(text)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(f"{filler * 12} {item}") < 1.5 * measure_peak_bytes(
        f"{filler} {item}"
    )


def test_rejects_error_rate_beyond_qgram_lemma_bound():
    with pytest.raises(ValueError, match="lower q"):
        SearchConfig(error_rate=0.2)


@pytest.mark.parametrize("block_chars", [700, 10**6])
def test_detects_exact_fuzzy_and_partial_leaks_among_edge_case_rows(spark, block_chars):
    first_item = generate_text(40, 1)
    second_item = generate_text(40, 2)
    filler = generate_text(100_000, 3)
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    documents = [
        (1, f"😀😀 {first_item.upper().replace(' ', ',  ')}!"),
        (2, f"{filler} {first_item}"),
        (3, replace_random_words(first_item, 2, 1)),
        (None, second_item[50:170]),
        (None, second_item[50:170]),
        (6, None),
        (7, ""),
        (8, f"too short {first_item[:50]} {filler}"),
    ]
    docs_df = table(spark, documents).selectExpr("*", "'mine' AS item_id", "0 AS start")
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA).selectExpr("*", "1 AS end")
    leaks = rows(find_leaks(docs_df, benchmark_df, block_chars=block_chars))
    assert collect_sorted(leaks, "doc_id", "item_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        *[(None, None)] * 2,
    ]
    assert collect_sorted(leaks, "doc_id", "start", "end", "edits", "coverage")[:2] == [
        (1, 3, len(documents[0][1]) - 1, 0, 1.0),
        (2, len(filler) + 1, len(documents[1][1]), 0, 1.0),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df, block_chars=block_chars)
    assert collect_sorted(clean_df, "doc_id", "item_id") == [
        (6, "mine"),
        (7, "mine"),
        (8, "mine"),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    records = [(1, generate_text(40, 1))]
    assert (
        rows(find_leaks(table(spark, []), table(spark, records, BENCHMARK_SCHEMA)))
        == []
    )
    assert (
        drop_contaminated(
            table(spark, records), table(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_sample_data_leaks_match_substring_search(spark, sample_dir):
    benchmark = read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    items = [(item_id, normalize_text(text).strip()) for item_id, text in benchmark]
    texts = [
        (doc_id, normalize_text(text))
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    assert expected
    assert (
        set(
            collect_sorted(
                queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id"
            )
        )
        == expected
    )
