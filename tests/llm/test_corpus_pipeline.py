"""Tests for the pipeline stages that turn raw documents into shards."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    write_input_table,
    replace_random_words,
    generate_text,
    table,
)
from tests.support import collect_sorted, rows
from voltlake.sources.storage import Location

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, slot string"
BENCHMARK_ITEM = generate_text(30, 0)
CLEAN_DOCUMENTS = [
    (i, generate_text(100, i), "en", "web", None, 1, "mine") for i in range(1, 41)
]
EDGE_CASE_DOCUMENTS = [
    (None, None, None, None, None, None, None),
    (50, "", "en", "web", 0, 1, "mine"),
    (51, generate_text(30_000, 51), None, None, 0, 1, "mine"),
    CLEAN_DOCUMENTS[0],
    CLEAN_DOCUMENTS[0],
]


@pytest.fixture
def folder(spark, tmp_path):
    return write_input_table(
        tmp_path, "benchmark", [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )


def test_pipeline_applies_all_stages(spark, folder):
    rejected_texts = [
        None,
        "too short",
        replace_random_words(CLEAN_DOCUMENTS[3][1], 1, 1),
        f"{generate_text(60, 99)} {BENCHMARK_ITEM}",
    ]
    documents = [*CLEAN_DOCUMENTS, CLEAN_DOCUMENTS[0]]
    documents += [
        (100 + i, text, *CLEAN_DOCUMENTS[0][2:])
        for i, text in enumerate(rejected_texts)
    ]
    actual = rows(
        corpus_pipeline.run(
            spark, write_input_table(folder, "documents", documents, SCHEMA)
        )
    )
    copy_counts = Counter(
        collect_sorted(actual, "doc_id", "text", "lang", "source", "n_chars", "size")
    )
    assert set(copy_counts) == {row[:-1] for row in CLEAN_DOCUMENTS}
    assert Counter(copy_counts.values()) == {1: 20, 2: 20}
    assert collect_sorted(actual, "shard", "slot") == sorted(
        (i % 8, i // 8) for i in range(60)
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", [1, 1, 51]),
        ("near_duplicates", [1, 50, 51, None]),
        ("decontamination", [1, 1, 50, 51, None]),
        ("source_mixing", [1, 1, 1, 1, 50, 50, 51, None]),
        ("sharding", [1, 1, 50, 51, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, folder, name, expected):
    docs_df = table(spark, EDGE_CASE_DOCUMENTS, SCHEMA)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    assert [doc_id for (doc_id,) in collect_sorted(result_df, "doc_id")] == expected
    assert name == "sharding" or result_df.dtypes == docs_df.dtypes


def test_intermediate_table_is_deleted_after_next_is_written(
    spark, folder, monkeypatch
):
    input_files, exists_by_stage = [], []

    def record_file_existence(spark, docs, sf_dir):
        input_files.append(Location(spark, docs.inputFiles()[0]))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("note", record_file_existence)] * 4
    )
    result_df = corpus_pipeline.run(
        spark, write_input_table(folder, "documents", CLEAN_DOCUMENTS, SCHEMA)
    )
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [file.exists() for file in input_files] == [True, False, False, False]
    assert result_df.count() == len(CLEAN_DOCUMENTS)


def test_empty_input_returns_no_rows(spark, folder):
    assert (
        rows(
            corpus_pipeline.run(
                spark, write_input_table(folder, "documents", [], SCHEMA)
            )
        )
        == []
    )
