"""Tests for the quality rule cascade. The low-quality texts are synthetic."""

import time
from collections import Counter

import pytest

from tests.llm.support import (
    write_input_table,
    generate_words,
    generate_text,
    read_stored_rows,
    table,
    split_words,
)
from tests.support import collect_sorted, rows
from voltlake.llm import quality, queries
from voltlake.llm.quality import RULES, TextMetrics, QualityRule, RuleProfile

LINES = [generate_text(6, seed) for seed in range(12)]
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(49, 1),
    "repeated_words": f"{generate_text(49, 1)} {'again ' * 51}",
    "repeated_lines": "\n".join(f"menu\nhome\n{line}" for line in LINES),
    "symbols": " | ".join(generate_words(60, 1)),
    "word_length": " ".join(word * 5 for word in generate_words(60, 1)),
    "digits": " ".join(str(1000 + i) for i in range(60)),
    "shouting": generate_text(60, 1).upper(),
    "bullet_list": "\n".join(f"• {line}" for line in LINES),
    "trailing_off": "\n".join(f"{line}…" for line in LINES),
}


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


@pytest.mark.parametrize("name", [rule.name for rule in RULES])
def test_each_low_quality_text_fails_only_its_own_rule(name):
    assert [
        rule.name
        for rule in RULES
        if rule.rejects(TextMetrics(LOW_QUALITY_TEXTS[name].encode()))
    ] == [name]


def test_orders_rules_by_marginal_rejections_per_cost():
    costs = {"cheap": 1, "shadowed": 2, "costly": 50, "idle": 3}
    profile = RuleProfile(
        costs, {frozenset({"cheap", "shadowed"}): 40, frozenset({"costly"}): 60}
    )
    ordered_rules = profile.order([QualityRule(name, bool) for name in reversed(costs)])
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "costly",
        "shadowed",
        "idle",
    ]


def test_cascade_orders_slow_rule_last_and_short_circuits_on_rejection(spark):
    def slow_predicate(metrics):
        time.sleep(0.002)
        return metrics.n_words == 1

    docs_df = table(spark, [(i, "a " * (i % 3)) for i in range(30)])
    blank_rule = QualityRule("blank", lambda metrics: not metrics.text)
    assert (
        quality.plan_cascade(
            docs_df, [QualityRule("slow", slow_predicate), blank_rule]
        )[0]
        == blank_rule
    )
    rule_requiring_words = QualityRule(
        "single", lambda metrics: 1 / metrics.n_words == 1
    )
    result_df = quality.evaluate_quality(
        docs_df.selectExpr("*", "7 AS kept"), [blank_rule, rule_requiring_words]
    )
    assert Counter(collect_sorted(result_df, "kept", "rejected_by")) == {
        (False, "blank"): 10,
        (False, "single"): 10,
        (True, None): 10,
    }


def test_metrics_match_reference_implementation(spark, sample_dir, tmp_path):
    texts = [
        None,
        "",
        " \n\n \n",
        "a a a a",
        "x\nx\r\nx\n x",
        "é\u00a0😀\x1c #<",
        generate_text(50, 1),
    ]
    texts += [
        f"{generate_text(50, 1)} {'again ' * 50}",
        generate_text(90_000, 2),
        *LOW_QUALITY_TEXTS.values(),
    ]
    documents = [(i - 99, text) for i, text in enumerate(texts)] + [
        (-1, generate_text(60, 3))
    ] * 2
    documents += read_stored_rows(sample_dir, "documents", "doc_id", "text") + [
        (None, generate_text(60, 4))
    ]
    result_df = queries.quality_verdicts(
        spark, write_input_table(tmp_path, "documents", documents)
    )
    actual = rows(result_df)
    assert collect_sorted(actual, *result_df.columns[:-1]) == [
        reference_quality_metrics(*doc) for doc in documents
    ]
    assert not any(row["kept"] and row["base_failed"] for row in actual)
    assert {-93, -92, -91, -1, None} <= {row["doc_id"] for row in actual if row["kept"]}


def test_verdicts_match_ground_truth_labels(spark, large_dir):
    labels = dict(read_stored_rows(large_dir, "labels", "doc_id", "quality"))
    actual = rows(queries.quality_verdicts(spark, large_dir))
    label_matches = [
        row["kept"] == labels[row["doc_id"]]
        for row in actual
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(label_matches) > 0.995 * len(label_matches)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert (
        rows(quality.drop_low_quality(empty_df, quality.plan_cascade(empty_df))) == []
    )
