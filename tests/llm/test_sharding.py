"""Tests for uniformly shuffling rows into shards of exact sizes."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    write_input_table,
    get_final_plan,
    uses_python_workers,
    table,
)
from tests.support import group_rows, collect_sorted, rows
from voltlake.llm import queries
from voltlake.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)


def assert_exact_shards(records, num_shards):
    base_size, remainder = divmod(len(records), num_shards)
    expected = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(base_size + (shard < remainder))
    ]
    assert collect_sorted(records, "shard", "slot") == expected


def test_matrix_marginals_are_exact_above_one_billion_rows():
    row_counts = [7 * 10**11, 0, 3, 10**10 + 1]
    matrix = sample_communication_matrix(row_counts, 5, seed=1)
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == row_counts
    assert np.ptp(matrix.sum(axis=0)) == 1


def test_matrix_follows_hypergeometric_distribution():
    num_samples = 4000
    observed = Counter(
        sample_communication_matrix([2, 5, 5], 3, seed)[1, 2]
        for seed in range(num_samples)
    )
    for count in range(5):
        probability = math.comb(4, count) * math.comb(8, 5 - count) / math.comb(12, 5)
        assert abs(observed[count] - num_samples * probability) < 4 * math.sqrt(
            num_samples * probability
        )


@pytest.mark.parametrize("shards", [1, 5])
def test_shard_and_slot_are_uncorrelated_with_input_order(spark, shards):
    actual = rows(shuffle_into_shards(spark.range(0, 6003, numPartitions=3), shards))
    assert_exact_shards(actual, shards)
    assert collect_sorted(actual, "id") == [(i,) for i in range(6003)]
    for shard_rows in group_rows(actual, "shard").values():
        ids = [row["id"] for row in sorted(shard_rows, key=lambda row: row["slot"])]
        assert abs(np.mean(ids) - 3001) < 200
        assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.12
        assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.12


def test_write_handles_duplicate_rows_and_column_name_collisions(spark, tmp_path):
    records = [(None, None)] * 30 + [(1, "same")] * 30
    colliding_df = table(spark, records).selectExpr(
        "*", "'mine' AS Shard", "7 AS lane", "8 AS row"
    )
    write_shards(shuffle_into_shards(colliding_df, 4), str(tmp_path / "shards"))
    actual = rows(spark.read.parquet(str(tmp_path / "shards")))
    assert_exact_shards(actual, 4)
    assert Counter(collect_sorted(actual, "doc_id", "text", "lane", "row")) == {
        (None, None, 7, 8): 30,
        (1, "same", 7, 8): 30,
    }
    assert rows(shuffle_into_shards(table(spark, []), 4)) == []


def test_manifest_covers_all_documents_and_is_reproducible(spark, tmp_path):
    texts = [None, "", "é😀", "long " * 100_000, "a", "a"]
    input_dir = write_input_table(tmp_path, "documents", list(enumerate(texts)))
    result = queries.shuffled_shards(spark, input_dir)
    encoded = [(text or "").encode() for text in texts]
    assert collect_sorted(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (i, len(data) + 1, zlib.crc32(data), "rows", None)
        for i, data in enumerate(encoded)
    ]
    assert_exact_shards(rows(result), 8)
    rerun_result = queries.shuffled_shards(spark, input_dir)
    assert collect_sorted(rerun_result, "doc_id", "shard") == collect_sorted(
        result, "doc_id", "shard"
    )
    assert not uses_python_workers(get_final_plan(result))
