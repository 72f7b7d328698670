"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
import string
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa

from tests.llm.support import write_input_table, generate_text, read_stored_rows, table
from tests.support import collect_sorted, rows
from voltlake.llm import queries
from voltlake.llm.detectors import DETECTORS, Detector, find_mentions
from voltlake.llm.sanitization import SanitizationPolicy, find_disclosures, sanitize
from voltlake.llm.text import WORD_PATTERN


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_entity_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_term_spans(texts, policy):
    """Return the sensitive term spans in each text, using document-level co-occurrence counts."""
    term_counts = Counter()
    entity_counts = Counter()
    texts_by_pair = defaultdict(list)
    candidate_words = []
    for text, mentions in zip(texts, find_mentions(pa.array(texts), DETECTORS)):
        words = list(re.finditer(WORD_PATTERN, text))
        terms = [word[0].strip(string.punctuation).lower() for word in words]
        entity_positions = [
            (mention.entity, i)
            for mention in mentions
            for i, word in enumerate(words)
            if word.start() < mention.end and mention.start < word.end()
        ]
        term_positions = [
            i
            for i, term in enumerate(terms)
            if term and all(i != j for _, j in entity_positions)
        ]
        candidate_words.append([(terms[i], words[i]) for i in term_positions])
        term_counts.update(set(terms))
        entity_counts.update({entity for entity, _ in entity_positions})
        radius = policy.context_words
        pairs = {
            (entity, terms[i])
            for entity, j in entity_positions
            for i in term_positions
            if abs(i - j) <= radius
        }
        for pair in pairs:
            texts_by_pair[pair].append(text)

    def is_sensitive(entity, term, pair_texts):
        pmi = math.log2(
            len(pair_texts) * len(texts) / (entity_counts[entity] * term_counts[term])
        )
        information_content = math.log2(len(texts) / entity_counts[entity])
        return (
            len(set(pair_texts)) >= policy.min_support
            and pmi >= information_content / policy.strictness
        )

    sensitive_terms = {
        pair[1]
        for pair, pair_texts in texts_by_pair.items()
        if is_sensitive(*pair, pair_texts)
    }
    return [
        [
            (
                "term",
                start := word.start() + word[0].lower().index(term),
                start + len(term),
            )
            for term, word in words
            if term in sensitive_terms
        ]
        for words in candidate_words
    ]


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def test_detectors_match_reference_patterns():
    rng = random.Random(1)
    fragments = [
        *"@@...--  +(a0😀",
        "12",
        "255",
        "256",
        "1.2.3",
        "x.yz",
        "4111 1111",
        "11111111",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(30_000)]
    actual = [
        [mention[:3] for mention in mentions]
        for mentions in find_mentions(pa.array(texts), DETECTORS)
    ]
    assert actual == [reference_entity_spans(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == set(REFERENCE_PATTERNS)


def test_detection_runs_in_linear_time_on_repeated_characters():
    text = f"{'a' * 10**6} @ {'1' * 10**6}.2.3 {'0' * 10**5}1.2.3.4 +1{' ' * 10**6}"
    assert [
        mention.entity for mention in find_mentions(pa.array([text]), DETECTORS)[0]
    ] == ["1.2.3.4"]


def test_spans_match_reference_implementation(spark, sample_dir, tmp_path):
    pii_texts = [
        f'{generate_text(30, i)} 😀 "Zorblat," at z@q.example {generate_text(5, i)}'
        for i in range(15)
    ]
    texts = [
        None,
        "",
        *pii_texts,
        "Ask zorblat.",
        f"{generate_text(60_000, 1)} 10.0.0.1",
    ]
    documents = [(i - 99, text) for i, text in enumerate(texts)] + [
        (-1, "Quux 10.0.0.2")
    ] * 3
    documents += read_stored_rows(sample_dir, "documents", "doc_id", "text") + [
        (None, pii_texts[0])
    ]
    term_spans_per_doc = reference_term_spans(
        [text or "" for _, text in documents], SanitizationPolicy()
    )
    expected = [
        (
            doc_id,
            *(
                Counter(kind for kind, *_ in entity_spans)[kind]
                for kind in REFERENCE_PATTERNS
            ),
            sha256(format_spans(entity_spans).encode()).hexdigest(),
            format_spans(entity_spans + term_spans),
        )
        for (doc_id, text), term_spans in zip(documents, term_spans_per_doc)
        for entity_spans in [reference_entity_spans(text)]
    ]
    result = queries.personal_data(
        spark, write_input_table(tmp_path, "documents", documents)
    )
    assert collect_sorted(result, *result.columns) == expected
    assert [row[-1] for row in expected if row[0] in (-82, -1)] == [
        "term:4:11",
        *["ip:5:13"] * 3,
    ]


def test_generalizes_terms_when_safe_and_redacts_otherwise(spark, nothing_is_small):
    taxonomy = {"zorbamycin": "drug", "aspirin": "drug"}
    policy = SanitizationPolicy(
        [*DETECTORS, Detector.of_phrases("illness", ["blue fever"])],
        broader=lambda term: taxonomy.get(term, term[:3]),
    )
    texts = [f"Case {i}: Blue Fever, so Zorbamycin at Quuxville." for i in range(3)]
    texts += [f"Case {i}: so aspirin at home." for i in range(9)]
    texts += [None, "Call +1.2.3.4 567 8901 now"]
    documents_df = table(spark, list(enumerate(texts))).selectExpr(
        "*", "1 AS spans", "2 AS digest"
    )
    expected = [f"Case {i}: [ILLNESS], so drug at [REMOVED]." for i in range(3)]
    expected += [*texts[3:-1], "Call [PHONE] now"]
    assert collect_sorted(
        sanitize(documents_df, policy), "doc_id", "text", "digest"
    ) == [(i, text, 2) for i, text in enumerate(expected)]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_disclosures(table(spark, []))) == []
