"""Quality filtering with a short-circuit rule cascade, ordered by rejections per unit of cost.

Each rule is first profiled on a sample to record its runtime and the documents it rejects. Rules
are then ordered greedily by rejections per second among the documents not yet rejected. Evaluation
of a document stops at the first failed rule. Rule order affects cost, never which rows are kept.
"""

import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.frames import sample_rows, with_struct_fields
from voltlake.llm.tasks import apply_text_udf

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SPACE = string.whitespace.encode()
_UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(mark.encode() for mark in "-*•‣◦")
_ELLIPSES = (b"...", "…".encode())


class TextMetrics:
    """Lazily computed metrics for one UTF-8 text."""

    def __init__(self, text: bytes):
        self.text = text

    def count(self, characters: bytes) -> int:
        """Count the bytes of the text that appear in ``characters``."""
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.text) - self.count(_SPACE + _UTF8_CONTINUATION)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        return 3 + sum(
            min(3, current - previous) for previous, current in pairwise(starts)
        )


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that is true for texts to reject."""

    name: str
    rejects: Callable[[TextMetrics], bool]


def _is_mostly_uppercase(it: TextMetrics) -> bool:
    return it.count(string.ascii_uppercase.encode()) > 0.5 * it.word_chars


def _is_bullet_list(it: TextMetrics) -> bool:
    n_bullet_lines = sum(line.lstrip().startswith(_BULLETS) for line in it.lines)
    return n_bullet_lines > max(2, 0.9 * len(it.lines))


def _has_excess_ellipsis_lines(it: TextMetrics) -> bool:
    n_ellipsis_lines = sum(line.rstrip().endswith(_ELLIPSES) for line in it.lines)
    return n_ellipsis_lines > max(2, 0.3 * len(it.lines))


# These rules are language-agnostic, provided that words are separated by whitespace.
RULES = (
    QualityRule("too_short", lambda it: it.n_words < MIN_WORDS),
    QualityRule(
        "repeated_words",
        lambda it: 100 * it.n_repeat_words > MAX_REPEATED_PERCENT * it.n_words,
    ),
    QualityRule("repeated_lines", lambda it: it.n_dup_lines > 0.5 * len(it.lines)),
    QualityRule("symbols", lambda it: it.n_symbols > 0.1 * it.n_words),
    QualityRule(
        "word_length", lambda it: not 2 * it.n_words <= it.word_chars <= 15 * it.n_words
    ),
    QualityRule(
        "digits", lambda it: it.count(string.digits.encode()) > 0.8 * it.word_chars
    ),
    QualityRule("shouting", _is_mostly_uppercase),
    QualityRule("bullet_list", _is_bullet_list),
    QualityRule("trailing_off", _has_excess_ellipsis_lines),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results: the runtime per rule and the document count per set of failed rules."""

    nanoseconds: dict[str, int]
    rejections: dict[frozenset[str], int]

    def order(self, rules: Sequence[QualityRule]) -> list[QualityRule]:
        """Order rules greedily by the remaining documents they reject per unit of cost."""
        remaining_rejections, remaining_rules, cascade = (
            dict(self.rejections),
            list(rules),
            [],
        )

        def score_rule(rule: QualityRule) -> tuple[float, int]:
            cost = max(1, self.nanoseconds[rule.name])
            return (
                sum(
                    count
                    for names, count in remaining_rejections.items()
                    if rule.name in names
                )
                / cost,
                -cost,
            )

        while remaining_rules:
            cascade.append(best := max(remaining_rules, key=score_rule))
            remaining_rules.remove(best)
            remaining_rejections = {
                names: count
                for names, count in remaining_rejections.items()
                if best.name not in names
            }
        return cascade


def _to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def profile_rules(sample: DataFrame, rules: Sequence[QualityRule]) -> RuleProfile:
    """Profile every rule on every ``text`` in a sample, without sharing cached metrics."""

    def profile_text(text: bytes) -> tuple[list[str], list[int]]:
        failed_rules, costs = [], []
        for rule in rules:
            start_ns = time.perf_counter_ns()
            if rule.rejects(TextMetrics(text)):
                failed_rules.append(rule.name)
            costs.append(time.perf_counter_ns() - start_ns)
        return failed_rules, costs

    profile_col = apply_text_udf(
        "text",
        "failed array<string>, costs array<long>",
        lambda texts: [profile_text(text) for text in _to_utf8_bytes(texts)],
    )
    total_costs = F.array(*(F.sum(F.col("costs")[i]) for i in range(len(rules))))
    profiled = with_struct_fields(sample.select("text"), profile_col)
    groups = profiled.groupBy("failed").agg(F.count("*"), total_costs).collect()
    return RuleProfile(
        {
            rule.name: sum(costs[i] for *_, costs in groups)
            for i, rule in enumerate(rules)
        },
        {frozenset(failed_rules): count for failed_rules, count, _ in groups},
    )


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    sample_size: int = 2000,
    seed: int = 0,
) -> list[QualityRule]:
    """Order ``rules`` by profiling them on about ``sample_size`` documents."""
    return profile_rules(sample_rows(documents, sample_size, seed), rules).order(rules)


def _find_first_failed_rule(
    cascade: Sequence[QualityRule], metrics: TextMetrics
) -> str | None:
    return next((rule.name for rule in cascade if rule.rejects(metrics)), None)


def evaluate_quality(
    documents: DataFrame, cascade: Sequence[QualityRule], *, report: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule in the cascade that rejects ``text``.

    ``report`` lists the :class:`TextMetrics` counts to add to every row, including rejected ones.
    The result depends only on a row's full text, so duplicate rows get the same result and other
    columns are ignored. A null or empty text has counts of 0, which the default rules reject as
    too short.
    """

    def evaluate_text(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        failed_rule = _find_first_failed_rule(cascade, metrics)
        return (
            *(getattr(metrics, name) for name in report),
            failed_rule is None,
            failed_rule,
        )

    schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean, rejected_by string"]
    )
    result_col = apply_text_udf(
        "text",
        schema,
        lambda texts: [evaluate_text(text) for text in _to_utf8_bytes(texts)],
    )
    return with_struct_fields(documents, result_col)


def drop_low_quality(documents: DataFrame, cascade: Sequence[QualityRule]) -> DataFrame:
    """Return the original rows that :func:`evaluate_quality` marks as kept."""

    def passes_all_rules(texts: pa.Array) -> list[bool]:
        return [
            _find_first_failed_rule(cascade, TextMetrics(text)) is None
            for text in _to_utf8_bytes(texts)
        ]

    return documents.filter(apply_text_udf("text", "boolean", passes_all_rules))
