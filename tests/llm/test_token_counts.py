"""Tests comparing two-tier token counts with full-text tokenization."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.support import (
    write_input_table,
    get_final_plan,
    generate_text,
    read_stored_rows,
    table,
)
from tests.support import collect_sorted, rows
from voltlake.llm import queries
from voltlake.llm.encoders import load_encoder
from voltlake.llm.length_table import LengthTable
from voltlake.llm.token_counts import TokenCounter, count_tokens

FRAGMENTS = [
    *" \t\n\r\v\f\x00\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    *[
        "  ",
        " ",
        " ",
        "the",
        "It",
        "'s",
        "'",
        "ll",
        "12",
        "...",
        "e\u0301",
        "\u0301",
        "é",
        "à",
    ],
    *[
        "ΟΔΟΣ",
        "İ",
        "日本語",
        "😀",
        "—",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "unbelievably",
    ],
    *["\u2581", "<s>", "</s>", ";"],
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name, texts):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=str(get_tokenizer_path(name)))
        return [len(model.encode(text or "")) for text in texts]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_two_tier_counts_match_tokenizer_on_edge_cases(name):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(6000)]
    encoder = load_encoder(get_tokenizer_path(name))
    pieces = encoder.pre_tokens(pa.array(texts[:1500]))[0].unique().to_pylist()
    short_pieces = [piece for piece in pieces if len(piece.encode()) <= 15]
    length_table = LengthTable(pa.array(short_pieces), encoder.lengths(short_pieces))
    counter = TokenCounter(encoder, length_table, cache_entries=3000)
    batches = [
        counter.count(pa.array(texts)[start : start + 500])
        for start in range(0, 6000, 500)
    ]
    assert [count for batch in batches for count in batch] == reference_token_counts(
        name, texts
    )


def test_length_table_has_few_misses_and_no_false_positives():
    keys = [f"k{i}" for i in range(5000)] + ["x" * 15]
    lengths = [i % 200 for i in range(len(keys))]
    length_table = LengthTable(pa.array(keys), lengths)
    actual_lengths = length_table.look_up(pa.array(keys)).tolist()
    assert all(
        actual in (expected, -1) for actual, expected in zip(actual_lengths, lengths)
    )
    assert actual_lengths.count(-1) < 100
    unknown_keys = ["", "k1\x00", "k", "x" * 14, "x" * 16, "x" * 300]
    assert length_table.look_up(pa.array(unknown_keys)).tolist() == [-1] * 6


def test_counts_tokens_for_all_documents_without_shuffle(spark, sample_dir, tmp_path):
    texts = [
        None,
        "",
        "a " * 2048,
        "a " * 2049,
        "語" * 20_000,
        generate_text(50_000, 1),
    ]
    documents = [(i - 9, text) for i, text in enumerate(texts)] + [(-1, "twice")] * 2
    documents += read_stored_rows(sample_dir, "documents", "doc_id", "text") + [
        (None, "no id")
    ]
    result = queries.document_tokens(
        spark, write_input_table(tmp_path, "documents", documents)
    )
    expected_counts = reference_token_counts(
        "word_bpe_49k.json", [text for _, text in documents]
    )
    assert collect_sorted(result, *result.columns) == [
        (doc_id, len((text or "").encode()), count, count > 2048)
        for (doc_id, text), count in zip(documents, expected_counts)
    ]
    plan = get_final_plan(result)
    assert "Exchange" not in plan and plan.count("over_slices") == 1


def test_sentencepiece_model_is_distributed_to_workers(spark, sample_dir):
    name = "piece_bpe_32k.model"
    documents = [(-3, None), (-2, ""), (-1, " ")]
    documents += read_stored_rows(sample_dir, "documents", "doc_id", "text")
    counts_df = count_tokens(table(spark, documents), get_tokenizer_path(name))
    ids, texts = zip(*documents)
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == list(
        zip(ids, reference_token_counts(name, texts))
    )


def test_rejects_unsupported_tokenizer_file_extension():
    with pytest.raises(ValueError, match="must end in"):
        load_encoder(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def test_handles_empty_input_and_column_name_collisions(spark):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    assert rows(count_tokens(table(spark, []), tokenizer_path)) == []
    colliding_df = table(spark, [(1, None)]).selectExpr(
        "*", "'mine' AS n_tokens", "2 AS piece"
    )
    assert rows(count_tokens(colliding_df, tokenizer_path)) == [
        {"doc_id": 1, "text": None, "n_tokens": 0, "piece": 2}
    ]


def test_rejects_tokenizer_that_crosses_word_boundaries(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        str(tmp_path / "whole.json")
    )
    with pytest.raises(ValueError, match="word by word"):
        count_tokens(table(spark, []), tmp_path / "whole.json")
