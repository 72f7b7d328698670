"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    ascii_lower,
    replace_random_words,
    get_final_plan,
    generate_text,
    read_stored_rows,
    table,
    split_words,
)
from tests.support import collect_sorted, rows
from voltlake.llm import queries
from voltlake.llm.components import connected_components
from voltlake.llm.frames import workspace
from voltlake.llm.minhash import MinHashConfig
from voltlake.llm.near_duplicates import (
    _drop_exact_duplicates,
    drop_near_duplicates,
    find_near_duplicates,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def build_shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        if (pair := sorted([roots[src], roots[dst]]))[0] != pair[1]:
            roots = {
                node: pair[0] if root == pair[1] else root
                for node, root in roots.items()
            }
    return roots


def reference_near_duplicates(documents, shingle_size, threshold_percent):
    shingles = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in documents
    }

    def meets_jaccard_threshold(left, right):
        n_shared = len(left & right)
        return n_shared and 100 * n_shared >= threshold_percent * (
            len(left) + len(right) - n_shared
        )

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    )


def test_sample_data_groups_match_pairwise_reference(spark, sample_dir):
    expected = reference_near_duplicates(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 3, 85
    )
    assert (
        collect_sorted(queries.near_duplicate_groups(spark, sample_dir), *COLUMNS)
        == expected
    )


def test_finds_edges_across_blocks_of_large_groups(spark, nothing_is_small):
    texts = [
        replace_random_words(generate_text(200, 1), 1, seed) for seed in range(120)
    ]
    texts += [
        replace_random_words(generate_text(200, 1), 4 + seed % 3, seed)
        for seed in range(200, 240)
    ]
    texts += [
        replace_random_words(generate_text(200, 2), 3, seed) for seed in range(60)
    ]
    texts += [
        f"{generate_text(150, 3)} {generate_text(20 + seed % 2, 100 + seed // 2)}"
        for seed in range(60)
    ]
    chain_words = generate_text(700, 4).split()
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 500, 10)]
    random.Random(0).shuffle(texts)
    documents = list(enumerate(texts))
    result_df = find_near_duplicates(
        table(spark, documents), MinHashConfig(3, 0.85), block_shingles=3000
    )
    assert collect_sorted(result_df, *COLUMNS) == reference_near_duplicates(
        documents, 3, 85
    )


def test_applies_exact_threshold_and_handles_edge_case_texts(spark):
    base_words = generate_text(102, 5).split()
    long_text = generate_text(60_000, 6)
    texts = [
        " ".join(base_words),
        " ".join(base_words[:87]),
        " ".join(base_words[-86:]),
    ]
    texts += [None, None, "", " \n", "Two words", "two\tWORDS ", "two", "É", "é"]
    texts += [
        long_text,
        replace_random_words(long_text, 50, 1),
        f"{long_text[:200_000]} {generate_text(30_000, 7)}",
    ]
    documents = [(2**40 - i, text) for i, text in enumerate(texts)] + [(-5, "two")]
    edge_case_rows = [(None, "two"), (-5, "two")]
    conflicting_columns_df = table(spark, documents + edge_case_rows).selectExpr(
        "*", "1 AS bands", "2 AS kept"
    )
    expected = [
        (-5, 1, -5, True),
        *reference_near_duplicates(documents, 3, 85),
        (None, 1, None, True),
    ]
    assert (
        collect_sorted(
            find_near_duplicates(conflicting_columns_df, MinHashConfig(3, 0.85)),
            *COLUMNS,
        )
        == expected
    )
    assert [row[2] for row in expected[-4:-1]] == [2**40 - 2, 2**40 - 1, 2**40 - 1]


def test_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(300, 8)
    documents = [
        (3, text),
        (3, text),
        (4, replace_random_words(text, 2, 1)),
        (5, None),
        (6, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, documents).selectExpr("*", "'mine' AS kept")
    )
    assert collect_sorted(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (3, 5, 6, None)
    ]


def test_shuffles_text_only_for_duplicate_ids(spark):
    docs_df = table(spark, [(1, "a"), (2, "a"), (None, "b"), (None, "b")])
    duplicated_df = docs_df.union(table(spark, [(2, "a")] * 500 + [(2, "c")]))
    with workspace() as scratch:
        assert "Exchange" not in get_final_plan(
            _drop_exact_duplicates(scratch, docs_df, docs_df)
        )
        actual = collect_sorted(
            _drop_exact_duplicates(scratch, duplicated_df, duplicated_df),
            "doc_id",
            "text",
        )
    assert actual == [(1, "a"), (2, "a"), (2, "c"), (None, "b"), (None, "b")]


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_near_duplicates(table(spark, []))) == []


@pytest.mark.parametrize("threshold", [0.8, 0.85, 0.98])
def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(threshold):
    config = MinHashConfig(1, threshold)
    for seed in range(100):
        words = [f"w{seed}x{i}" for i in range(400)]
        word_counts = 400, round(400 * threshold), round(400 * (threshold - 0.3))
        shingle_sets = config.shingle_sets(
            pa.array(" ".join(words[:count]) for count in word_counts)
        )
        full_sketch, *prefix_sketches = map(config.odd_sketch, shingle_sets)
        assert config.sketches_agree(
            full_sketch, np.stack(prefix_sketches)
        ).tolist() == [True, False]
        assert (
            config.band_keys(shingle_sets[0]) == config.band_keys(shingle_sets[1])
        ).any()


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(40), 40)
    edges = [*zip(path_nodes, path_nodes[1:]), *((99, leaf) for leaf in range(50, 90))]
    edges_df = table(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with workspace() as scratch:
        actual = dict(
            collect_sorted(connected_components(scratch, edges_df), "node", "root")
        )
    assert actual == {node: root for node, root in expected.items() if node != root}
