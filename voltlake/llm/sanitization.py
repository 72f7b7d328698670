"""Information-theoretic PII sanitization (Sánchez and Batet, 2016).

Redacting an address or a number is not enough if it can be inferred from the surrounding words. An
entity that occurs in a fraction p of all documents carries -log p bits of information. A term's
pointwise mutual information (PMI) with the entity measures how many of those bits it discloses.
Terms that disclose too much are sanitized throughout the corpus: they are generalized to a broader
term if that term is safe, and redacted otherwise.

All probabilities are computed over the full corpus. The count tables store hashes, not raw words.
"""

import operator
import re
import string
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.detectors import DETECTORS, Detector, Mention, find_mentions
from voltlake.llm.frames import (
    Workspace,
    broadcast_if_small,
    pack_columns,
    unpack_columns,
    workspace,
)
from voltlake.llm.tasks import (
    Words,
    clean_text,
    map_text_partitions,
    apply_text_udf,
    broadcast_object,
)
from voltlake.llm.text import WORD_PATTERN
from voltlake.sources.scratch import materialize

TERM = "term"
REMOVED = "[REMOVED]"

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, replacement: string>>"
)
# The Bloom filter uses one 64-bit word per two terms, clamped to a total of 1 to 128 MB.
_MIN_SCREEN_WORDS = 2**17
_MAX_SCREEN_WORDS = 2**24
# Offsets into a term's hash that select the three bits to set in its word.
_SCREEN_SHIFTS = (45, 51, 57)
_TALLY_TERMS = 500_000
_ROUNDING_TOLERANCE = 1e-9


def first_letters(term: str) -> str:
    """Generalize a term by masking all but its prefix, as is common for postcodes and surnames."""
    return f"{term[:3]}*"


@dataclass(frozen=True)
class SanitizationPolicy:
    """Settings that control which entities are protected and how strictly.

    A term co-occurs with an entity in a document if it is within ``context_words`` of it. It is
    revealing if it co-occurs in at least ``min_support`` distinct texts and discloses at least
    1 / ``strictness`` of the entity's information. At strictness 1, only terms that never occur
    without the entity qualify. ``broader`` maps a term to its generalization, for example through
    a taxonomy lookup.
    """

    detectors: Sequence[Detector] = DETECTORS
    strictness: float = 1.02
    context_words: int = 10
    min_support: int = 3
    broader: Callable[[str], str] = first_letters

    def keys(self, word: str) -> tuple[int, int]:
        """Hash a word's normalized term and its broader term; both are 0 for bare punctuation."""
        term = _normalize_term(word)
        return (_hash(term), _hash(self.broader(term))) if term else (0, 0)


def _normalize_term(word: str) -> str:
    return word.strip(string.punctuation).lower()


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


class _WordLayout:
    """The word positions in a text and the range of words that each mention overlaps."""

    def __init__(self, text: str, mentions: Sequence[Mention]):
        self.words = list(re.finditer(WORD_PATTERN, text))
        starts = [word.start() for word in self.words]
        ends = [word.end() for word in self.words]
        self.touched = [
            range(bisect_right(ends, m.start), bisect_left(starts, m.end))
            for m in mentions
        ]
        self.in_mentions = set().union(*self.touched)

    def around(self, indices: range, radius: int) -> Iterator[str]:
        window = range(
            max(0, indices.start - radius), min(len(self.words), indices.stop + radius)
        )
        return (self.words[i][0] for i in window if i not in self.in_mentions)


class _TermBloomFilter:
    """A size-bounded Bloom filter over the terms of a materialized table.

    This is only a prefilter to reduce shuffle volume. An exact join always follows to remove false
    positives, regardless of the table's size.
    """

    def __init__(self, terms: DataFrame, policy: SanitizationPolicy):
        size = min(max(terms.count() // 2, _MIN_SCREEN_WORDS), _MAX_SCREEN_WORDS)
        mask = F.expr(
            " | ".join(
                f"(1L << int((term >> {shift}) & 63))" for shift in _SCREEN_SHIFTS
            )
        )
        bitmap_df = terms.groupBy(F.col("term") % size).agg(F.bit_or(mask))
        positions, bits = (column.to_numpy() for column in bitmap_df.toArrow().columns)
        bitmap = np.zeros(size, np.int64)
        bitmap[positions] = bits
        self._bitmap: Broadcast = broadcast_object(terms.sparkSession, bitmap)
        self._policy = policy

    def keys(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return both hash keys of each distinct word, and a mask of those that pass the filter."""
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        keys = np.array(
            [self._policy.keys(word) for word in vocabulary], np.int64
        ).reshape(-1, 2)
        bitmap = self._bitmap.value
        masks = reduce(
            operator.or_, (1 << ((keys >> shift) & 63) for shift in _SCREEN_SHIFTS)
        )
        return keys, ((bitmap[keys % len(bitmap)] & masks) == masks) & (keys != 0)


def _extract_entity_term_pairs(
    text: str, mentions: Sequence[Mention], policy: SanitizationPolicy
) -> set[tuple]:
    layout = _WordLayout(text, mentions)
    text_hash = _hash(text)
    pairs = set()
    for mention, word_indices in zip(mentions, layout.touched):
        entity = _hash(f"{mention.kind}:{mention.entity}")
        context = layout.around(word_indices, policy.context_words)
        terms = [0, *(key for word in context for key in policy.keys(word))]
        pairs.update((entity, term, text_hash) for term in terms)
    return pairs


def _count_co_occurrences(
    documents: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Count documents and distinct texts per (entity, term); term 0 holds the entity's totals."""

    def extract_pairs(slices: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in slices:
            for text, mentions in zip(texts, find_mentions(texts, policy.detectors)):
                if mentions:
                    yield from _extract_entity_term_pairs(
                        text.as_py(), mentions, policy
                    )

    pairs = map_text_partitions(
        documents, "text", "entity long, term long, text_hash long", extract_pairs
    )
    return pairs.groupBy("entity", "term").agg(
        F.count("*").alias("together"), F.count_distinct("text_hash").alias("support")
    )


def _count_texts_per_term(
    texts: pa.Array, bloom_filter: _TermBloomFilter
) -> dict[int, int]:
    """Count the texts containing each term that passes the Bloom filter."""
    words = Words.of(texts)
    keys, is_candidate = bloom_filter.keys(words)
    terms, candidate_ids = np.unique(keys[is_candidate], return_inverse=True)
    term_ids = np.full(keys.shape, -1)
    term_ids[is_candidate] = candidate_ids
    postings = term_ids[words.codes] * len(texts) + words.owners[:, None]
    postings = np.sort(postings[postings >= 0])
    distinct_postings = postings[np.diff(postings, prepend=-1) > 0]
    return dict(
        zip(terms.tolist(), np.bincount(distinct_postings // len(texts)).tolist())
    )


def _compute_document_frequencies(
    documents: DataFrame, bloom_filter: _TermBloomFilter
) -> DataFrame:
    def count_partition(slices: Iterator[pa.Array]) -> Iterator[tuple]:
        counts: Counter[int] = Counter()
        for texts in slices:
            counts.update(_count_texts_per_term(texts, bloom_filter))
            if len(counts) > _TALLY_TERMS:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    partial_counts = map_text_partitions(
        documents, "text", "term long, holders long", count_partition
    )
    return partial_counts.groupBy("term").agg(F.sum("holders").alias("with_term"))


def _find_revealing_terms(
    work: Workspace, documents: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    has_min_support = F.col("support") >= policy.min_support
    counts = work.table(
        _count_co_occurrences(documents, policy).filter(has_min_support)
    )
    entities = counts.filter("term = 0").select(
        "entity", F.col("together").alias("with_entity")
    )
    pairs = counts.filter("term != 0")
    frequencies = work.lookup(
        _compute_document_frequencies(documents, _TermBloomFilter(pairs, policy))
    )
    information_content = F.log2(F.lit(documents.count()) / F.col("with_entity"))
    pmi = information_content + F.log2(F.col("together") / F.col("with_term"))
    return (
        pairs.join(frequencies, "term")
        .join(broadcast_if_small(entities), "entity")
        .filter(
            (pmi > 0)
            & (pmi * policy.strictness >= information_content - _ROUNDING_TOLERANCE)
        )
        .select("term")
        .distinct()
    )


def _iter_candidate_words(
    texts: pa.Array, bloom_filter: _TermBloomFilter, policy: SanitizationPolicy
) -> Iterator[tuple]:
    """Yield each non-mention word that passes the Bloom filter, with text digest and offsets."""
    words = Words.of(texts)
    hits = np.flatnonzero(bloom_filter.keys(words)[1][words.codes, 0])
    text_indices, first_hits = np.unique(words.owners[hits], return_index=True)
    all_positions = np.split(
        hits - np.searchsorted(words.owners, words.owners[hits]), first_hits[1:]
    )
    candidate_texts = texts.take(text_indices)
    all_mentions = find_mentions(candidate_texts, policy.detectors)
    for text, mentions, positions in zip(
        candidate_texts.to_pylist(), all_mentions, all_positions
    ):
        layout, digest = _WordLayout(text, mentions), sha256(text.encode()).digest()
        for word in (layout.words[i] for i in positions if i not in layout.in_mentions):
            start = word.end() - len(word[0].lstrip(string.punctuation))
            end = word.start() + len(word[0].rstrip(string.punctuation))
            yield digest, start, end, *policy.keys(word[0]), policy.broader(
                _normalize_term(word[0])
            )


def _find_term_spans(
    documents: DataFrame, revealing_terms: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Return the spans of revealing terms, keyed by text digest, for texts that contain any."""
    bloom_filter = _TermBloomFilter(revealing_terms, policy)

    def find_candidates(slices: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in slices:
            yield from _iter_candidate_words(texts.unique(), bloom_filter, policy)

    schema = (
        "digest binary, start long, end long, term long, broader long, stand_in string"
    )
    lookup = broadcast_if_small(revealing_terms)
    unsafe_terms = lookup.select(
        F.col("term").alias("broader"), F.lit(REMOVED).alias("removal")
    )
    replacement = F.coalesce("removal", "stand_in").alias("replacement")
    span = F.struct(F.lit(TERM).alias("kind"), "start", "end", replacement)
    return (
        map_text_partitions(documents, "text", schema, find_candidates)
        .join(lookup, "term")
        .join(unsafe_terms, "broader", "left")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set(span)).alias("terms"))
    )


def _find_mention_spans(policy: SanitizationPolicy) -> Column:
    def detect_spans(texts: pa.Array) -> list[list[tuple]]:
        return [
            [(m.kind, m.start, m.end, f"[{m.kind.upper()}]") for m in mentions]
            for mentions in find_mentions(texts, policy.detectors)
        ]

    return apply_text_udf("text", _SPANS_SCHEMA, detect_spans)


def find_disclosures(
    documents: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Add a ``spans`` column locating the protected entities and revealing terms in ``text``.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a
    ``replacement``. Spans are ordered by kind (detector order, with ``term`` last), then by start.
    Entities of different kinds can overlap; term spans never overlap another span.

    Null or empty texts have no spans, and long texts are not truncated. Identical texts get
    identical spans. Duplicates count toward the probabilities but not toward support. Only the
    ``text`` column is inspected.
    """
    with workspace() as work:
        revealing_terms = work.table(_find_revealing_terms(work, documents, policy))
        term_spans = materialize(_find_term_spans(documents, revealing_terms, policy))
    digest = F.unhex(F.sha2(clean_text("text"), 256))
    packed = pack_columns(
        documents, digest=digest, mentions=_find_mention_spans(policy)
    )
    spans = F.concat("mentions", F.coalesce("terms", F.array()))
    return unpack_columns(
        packed.join(broadcast_if_small(term_spans), "digest", "left"), spans=spans
    )


def _replace_spans(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], span["replacement"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def sanitize(
    documents: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Run :func:`find_disclosures` and replace each detected span in ``text``.

    Overlapping spans are merged and use the first span's replacement. Null texts stay null.
    """

    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_spans, texts.to_pylist(), spans.to_pylist()), texts.type
        )

    redacted_text = F.arrow_udf(redact, "string")(F.make_valid_utf8("text"), "spans")
    return find_disclosures(documents, policy).withColumn("text", redacted_text)
