"""Regex detectors for direct personal identifiers (PII). All patterns run in linear time."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc


class Mention(NamedTuple):
    """A detected entity in canonical form, with its span in the text as code point offsets."""

    kind: str
    start: int
    end: int
    entity: str


@dataclass(frozen=True)
class Detector:
    """A detector for one type of sensitive entity.

    ``pattern`` finds leftmost, non-overlapping matches. ``canonical`` normalizes a match to its
    entity, or returns None to discard it without rescanning the span. ``hint`` is an RE2 prefilter
    used to skip texts in bulk, so it must match every text that contains an entity.
    """

    kind: str
    pattern: re.Pattern
    canonical: Callable[[str], str | None]
    hint: str = ""

    @classmethod
    def of_phrases(cls, kind: str, phrases: Iterable[str]) -> "Detector":
        """Build a detector that matches the given phrases as whole words, ignoring case."""
        alternatives = "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))
        return cls(kind, re.compile(rf"(?i)(?<!\w)(?:{alternatives})(?!\w)"), str.lower)


def _normalize_email(match: str) -> str | None:
    return match.lower() if "@" in match else None


def _normalize_ip(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _extract_digits(match: str, min_digits: int, max_digits: int) -> str | None:
    digits = re.sub("[^0-9]", "", match)
    return digits if min_digits <= len(digits) <= max_digits else None


def _normalize_card_number(match: str) -> str | None:
    digits = _extract_digits(match, 13, 19) or ""
    luhn_terms = (int(digit) << (i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        digits
        if digits and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        else None
    )


DETECTORS = (
    # The domain is optional so that a long run without one is scanned once, not once per character.
    Detector(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _normalize_email,
        hint="@",
    ),
    Detector(
        "ip",
        re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        _normalize_ip,
        hint=r"[0-9]\.[0-9]+\.",
    ),
    Detector(
        "card",
        re.compile("[0-9](?:[ -]?[0-9])+"),
        _normalize_card_number,
        hint="[0-9](?:[ -]?[0-9]){12}",
    ),
    Detector(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: _extract_digits(match, 9, 15),
        hint=r"\+[0-9]",
    ),
)


def find_mentions(
    texts: pa.Array, detectors: Sequence[Detector]
) -> list[list[Mention]]:
    """Return the mentions in each text, ordered by detector and then by start offset."""
    mentions: list[list[Mention]] = [[] for _ in range(len(texts))]
    for detector in detectors:
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.hint)
        ).to_pylist():
            mentions[text_idx] += (
                Mention(detector.kind, *match.span(), entity)
                for match in detector.pattern.finditer(texts[text_idx].as_py())
                if (entity := detector.canonical(match[0]))
            )
    return mentions
