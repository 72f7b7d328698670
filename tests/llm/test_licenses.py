"""Tests for the license scanner's rare-word index against a brute-force search."""

import math
import re
import sys

import pytest

from tests.llm.support import (
    ascii_lower,
    write_input_table,
    get_final_plan,
    generate_text,
    uses_python_workers,
    read_stored_rows,
    table,
)
from tests.support import collect_sorted, rows
from voltlake.llm import queries
from voltlake.llm.license_templates import LICENSE_WORD, TEMPLATES, LicenseTemplate
from voltlake.llm.licenses import compute_idf, scan_licenses

PHRASES = {
    ("under", "the", "mit", "license"): "mit",
    ("apache", "license", "version", "2"): "apache-2",
    ("cc", "by", "nc"): "cc-by-nc",
}


def reference_license_scan(doc_id, text):
    words = re.findall(LICENSE_WORD, ascii_lower(text))
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start] == phrase[0]
        and tuple(words[start : start + len(phrase)]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts or [None]),
        max(starts or [None]),
        labels,
    )


def test_license_name_phrases_match_brute_force_search(spark, sample_dir, tmp_path):
    texts = [
        None,
        "",
        "cc",
        "by nc",
        "CC_BY-NC cc by nc cc by",
        "under the MİT license",
    ]
    texts += [
        "cc\u00a0by nc",
        "apache license version 20",
        f"{generate_text(80_000, 1)} cc by nc",
    ]
    texts += ["cc by nc " * 5000, "Apache License Version 2.0 or under the MIT license"]
    documents = [(i - 99, text) for i, text in enumerate(texts)] + [
        (-1, "cc by nc")
    ] * 2
    documents += read_stored_rows(sample_dir, "documents", "doc_id", "text") + [
        (None, "cc by nc")
    ]
    result_df = queries.license_labels(
        spark, write_input_table(tmp_path, "documents", documents)
    )
    actual = rows(result_df)
    assert collect_sorted(actual, *result_df.columns[:6]) == [
        reference_license_scan(*doc) for doc in documents
    ]
    for row in actual:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0.7 <= row["score"] <= 1 if row["labels"] else row["score"] == 0
    assert {"gpl-3", "all-rights-reserved"} <= {row["labels"] for row in actual}
    plan = get_final_plan(result_df)
    assert (
        "Exchange" not in plan
        and "from_json" not in plan
        and not uses_python_workers(plan)
    )


def test_each_template_matches_its_own_text(spark):
    actual = rows(
        scan_licenses(
            table(spark, list(enumerate(template.text for template in TEMPLATES)))
        )
    )
    for row in actual:
        assert (row["doc_id"], 0, 1.0) in collect_sorted(
            row["notices"], "template", "start", "score"
        )


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    # Synthetic license for this test.
    template = LicenseTemplate(
        "pond", "You may {feed the ducks} on any day of each week {unless told}"
    )
    texts = [
        "Notice: you may feed the ducks on any sunny day of a week, unless told.",
        "You may feed the geese on any day of each week unless told",
        "You may feed the ducks on any day of each week unless asked",
        "You may feed the ducks on any day of each week a b c d unless told",
        "a b feed the ducks c d e f g h unless told",
        "ducks",
    ]
    docs_df = table(spark, list(enumerate(texts))).selectExpr(
        "*", "1 AS Notices", "2 AS record"
    )
    actual = rows(
        scan_licenses(docs_df, [template, LicenseTemplate("fowl", "{geese}")])
    )
    notices = [
        (row["doc_id"], notice["label"], notice["start"])
        for row in actual
        for notice in row["notices"]
    ]
    assert sorted(notices) == [(0, "pond", 1), (1, "fowl", 4)]
    assert list(actual[0]) == ["doc_id", "text", "record", "n_words", "notices"]


def test_idf_uses_document_frequency(spark):
    docs_df = table(spark, [(1, "a b b b b"), (2, "a"), (3, None)])
    idf = compute_idf(docs_df, [LicenseTemplate("x", "{a b c}")])
    assert idf["a"] < idf["b"] < idf["c"]


def test_idf_counts_documents_without_template_words(spark):
    docs_df = table(spark, [(1, "a A"), (1, "a A"), (2, "z"), (3, ""), (None, None)])
    idf = compute_idf(docs_df, [LicenseTemplate("x", "{a b}")])
    assert idf == {"a": 1 + math.log(6 / 3), "b": 1 + math.log(6)}


def test_labeling_does_not_rescan_corpus(spark, tmp_path):
    input_dir = write_input_table(
        tmp_path, "documents", [(1, "CC BY-NC"), (2, generate_text(50, 1))]
    )
    result_df = queries.license_labels(spark, input_dir)
    assert not any("documents.parquet" in path for path in result_df.inputFiles())
    assert collect_sorted(result_df, "doc_id", "n_words", "labels") == [
        (1, 3, "cc-by-nc"),
        (2, 50, ""),
    ]


def test_keep_text_false_only_drops_text_column(spark):
    texts = [
        None,
        "",
        "?!",
        "rights all reserved",
        "É: All rights reserved",
        generate_text(30, 1),
    ]
    docs_df = table(
        spark, [*enumerate(texts), *enumerate(texts), (None, "CC0 1.0"), (0, "cc0")]
    )
    expected = rows(scan_licenses(docs_df).drop("text"))
    actual = rows(scan_licenses(docs_df, keep_text=False))
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert len(actual) == 14 and sum(len(row["notices"]) for row in actual) == 3


def test_non_ascii_uppercase_never_matches_ascii_letters(spark):
    uppercase_chars = [
        char
        for char in map(chr, range(128, sys.maxunicode + 1))
        if char != char.lower()
    ]
    templates = [
        LicenseTemplate(letter, f"{{x{letter}x}}")
        for letter in "abcdefghijklmnopqrstuvwxyz"
    ]
    docs_df = table(spark, [(ord(char), f"X{char}X XIX") for char in uppercase_chars])
    for row in rows(scan_licenses(docs_df, templates)):
        assert (row["n_words"], collect_sorted(row["notices"], "label", "start")) == (
            2,
            [("i", 1)],
        )


def test_non_ascii_templates_ignore_only_ascii_case(spark):
    # Synthetic license for this test.
    template = LicenseTemplate("pond", "{Étang libre}")
    actual = rows(
        scan_licenses(
            table(spark, [(0, "ÉTANG LIBRE"), (1, "étang libre")]), [template]
        )
    )
    assert [row["doc_id"] for row in actual if row["notices"]] == [0]


def test_handles_empty_input_and_rejects_templates_without_key_phrases(spark):
    assert rows(scan_licenses(table(spark, []))) == []
    assert rows(scan_licenses(table(spark, []), keep_text=False)) == []
    with pytest.raises(ValueError, match="key phrases"):
        LicenseTemplate("vague", "anything goes")
