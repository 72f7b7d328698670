"""License scanning with a positional inverted index of rare words.

One pass computes the document frequency of each template word. Each template is then indexed by
two of its rarest required words and their offsets. Only those words are looked up in a document:
each posting votes for a template start position, and positions with both votes are verified.
Because the indexed words are required, the index has no false negatives. Documents that lack a
required word for every template skip the lookup. No text is shuffled.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import evaluate_once
from voltlake.llm.frames import with_struct_fields
from voltlake.llm.license_templates import TEMPLATES, LicenseTemplate
from voltlake.llm.text import ascii_lower, text_or_empty
from voltlake.sources.scratch import materialize

# LICENSE_WORD written with Java's named character classes, which match faster than negated ranges.
_WORD = r"[\p{Alnum}\P{ASCII}]+"

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_ENTRIES_SCHEMA = """array<struct<
    label: string,
    total: long,
    words: array<struct<word: string, offset: int, weight: long>>,
    phrases: array<struct<offsets: array<int>, drift: int>>
>>"""


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> list[str]:
    return sorted({word for template in templates for word in template.words})


def _tokenize(column_name: str, templates: Sequence[LicenseTemplate]) -> Column:
    """Split a text column into lowercase words for comparison with the templates.

    Spark's ``lower`` is several times faster than :func:`ascii_lower`. They yield the same ASCII
    words, except that ``lower`` maps the Kelvin sign to k. The explicit collation makes the result
    locale-independent.
    """
    text = text_or_empty(column_name)
    lowercased = ascii_lower(text)
    if all(word.isascii() for word in _build_vocabulary(templates)):
        unicode_lowercased = F.collate(
            F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY"
        )
        lowercased = F.when(text.contains("\N{KELVIN SIGN}"), lowercased).otherwise(
            unicode_lowercased
        )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _filter_template_words(
    words: Column, templates: Sequence[LicenseTemplate]
) -> Column:
    """Return the distinct ``words`` that occur in any template."""
    return F.array_intersect(
        words, _typed_literal(_build_vocabulary(templates), "array<string>")
    )


def _summarize_text(templates: Sequence[LicenseTemplate]) -> Column:
    """Summarize ``text`` for the scan: its word count (``n_words``) and template words (``_held``).

    ``_suspect`` is the text itself if it contains all required words of a template, otherwise null.
    """
    required_words = [
        [template.words[pos] for phrase in template.key_phrases for pos in phrase]
        for template in templates
    ]

    def summarize(words: Column, matched_words: Column) -> Column:
        may_match = F.exists(
            _typed_literal(required_words, "array<array<string>>"),
            lambda required: F.forall(
                required, lambda word: F.array_contains(matched_words, word)
            ),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            matched_words.alias("_held"),
            F.when(may_match, text_or_empty("text")).alias("_suspect"),
        )

    return evaluate_once(
        _tokenize("text", templates),
        lambda words: evaluate_once(
            _filter_template_words(words, templates),
            lambda matched_words: summarize(words, matched_words),
        ),
    )


def compute_idf(
    documents_df: DataFrame,
    templates: Sequence[LicenseTemplate],
    words: Column | None = None,
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each template word over all documents.

    If pre-tokenized ``words`` are provided, the ``text`` column is not read.
    """
    matched_words = _filter_template_words(
        _tokenize("text", templates) if words is None else words, templates
    )
    # Append an empty-string sentinel to each document so the same pass also counts the documents.
    words_df = documents_df.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    doc_counts = Counter(dict(words_df.groupBy("word").count().collect()))
    return {
        word: 1 + math.log((1 + doc_counts[""]) / (1 + doc_counts[word]))
        for word in _build_vocabulary(templates)
    }


class _TemplateIndex:
    """The templates and their postings, embedded in the query plan as literals."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], idf: Mapping[str, float], drift: int
    ):
        postings, entries = defaultdict(list), []
        for template_idx, template in enumerate(templates):
            words, phrases = template.words, template.key_phrases
            weights = [round(100 * idf[word]) for word in words]
            anchor_phrase = max(
                phrases, key=lambda phrase: sum(weights[pos] for pos in phrase)
            )
            rarest_offsets = sorted(
                anchor_phrase, key=weights.__getitem__, reverse=True
            )[:2]
            # A single-word key phrase is indexed twice so that it supplies both votes.
            for offset in rarest_offsets[0], rarest_offsets[-1]:
                postings[words[offset]].append(
                    {"template": template_idx, "offset": offset}
                )
            entries.append(
                {
                    "label": template.label,
                    "total": sum(weights),
                    "words": [
                        {"word": word, "offset": pos, "weight": weights[pos]}
                        for pos, word in enumerate(words)
                    ],
                    "phrases": [
                        {
                            "offsets": list(phrase),
                            "drift": 0 if phrase == anchor_phrase else drift,
                        }
                        for phrase in phrases
                    ],
                }
            )
        self._drift = drift
        self._rare_words = sorted(postings)
        self._postings = _typed_literal(postings, _POSTINGS_SCHEMA)
        self._entries = _typed_literal(entries, _ENTRIES_SCHEMA)

    def candidates(self, words: Column) -> Column:
        """Return the (``start``, ``template``) pairs on which both postings of a template agree."""

        def get_votes(pos: Column) -> Column:
            return F.transform(
                self._postings[words[pos]],
                lambda posting: F.struct(
                    (pos - posting.offset).alias("start"),
                    posting.template.alias("template"),
                ),
            )

        rare_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(self._rare_words), pos)
        )
        votes = F.sort_array(
            F.flatten(F.transform(F.array_compact(rare_positions), get_votes))
        )
        return evaluate_once(
            votes,
            lambda sorted_votes: F.filter(
                sorted_votes, lambda vote, i: vote == F.get(sorted_votes, i + 1)
            ),
        )

    def verified(self, words: Column, candidate: Column) -> Column:
        """Return the scored notice for a candidate. A missing key phrase gives a null ``score``."""
        entry = self._entries[candidate.template]

        def matches_word(expected: Column, shift: Column) -> Column:
            return F.get(words, candidate.start + expected.offset + shift).eqNullSafe(
                expected.word
            )

        def has_phrase(phrase: Column) -> Column:
            return F.exists(
                F.sequence(-phrase.drift, phrase.drift),
                lambda shift: F.forall(
                    phrase.offsets, lambda pos: matches_word(entry.words[pos], shift)
                ),
            )

        def add_matched_weight(acc: Column, expected: Column) -> Column:
            shifts = F.sequence(F.lit(-self._drift), F.lit(self._drift))
            is_within_drift = F.exists(
                shifts, lambda shift: matches_word(expected, shift)
            )
            return acc + F.when(is_within_drift, expected.weight).otherwise(0)

        score = (
            F.aggregate(entry.words, F.lit(0).cast("long"), add_matched_weight)
            / entry.total
        )
        return F.struct(
            entry.label.alias("label"),
            candidate.template.alias("template"),
            F.greatest(candidate.start, F.lit(0)).cast("long").alias("start"),
            F.when(F.forall(entry.phrases, has_phrase), score).alias("score"),
        )


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_score: float = 0.7,
    drift: int = 3,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of template matches in ``text`` sorted by position.

    Each notice has a ``label``, a ``template`` index, a zero-based ``start`` word offset and a
    ``score``: the IDF-weighted fraction of the template's words that are present. A match must
    contain every key phrase verbatim and reach ``min_score``. Insertions and deletions may shift
    words by up to ``drift`` positions. ASCII case and punctuation are ignored.

    Each row is scanned independently and in full, regardless of its other columns. Null or empty
    text has no words and no notices.

    With ``keep_text=False``, ``text`` is dropped and the documents are read once instead of twice.
    This materializes their other columns, their template words and any candidate texts.
    """
    summaries_df = with_struct_fields(documents_df, _summarize_text(templates))
    if not keep_text:
        summaries_df = materialize(summaries_df.drop("text"))
    index = _TemplateIndex(
        templates, compute_idf(summaries_df, templates, F.col("_held")), drift
    )

    def find_notices(words: Column) -> Column:
        scored_notices = F.transform(
            index.candidates(words), lambda candidate: index.verified(words, candidate)
        )
        return F.struct(
            F.filter(scored_notices, lambda notice: notice.score >= min_score).alias(
                "notices"
            )
        )

    scanned_df = with_struct_fields(
        summaries_df, evaluate_once(_tokenize("_suspect", templates), find_notices)
    )
    return scanned_df.drop("_held", "_suspect")
