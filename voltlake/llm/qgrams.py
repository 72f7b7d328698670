"""Approximate passage search using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

If a window of w characters occurs with at most k edits, at least w + 1 - q (k + 1) of its q-grams
occur unchanged, all within k + 1 neighbouring diagonals of the alignment matrix. Shared q-grams are
therefore counted in bands of diagonals that overlap by k. A band that reaches a window's threshold
is aligned with that window. No other band can contain a match, so the filter is lossless.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from voltlake.llm.tasks import split_by_weight

_SPACE = ord(" ")
_HASH_BASE = np.uint32(0x9E3779B1)
_MAX_TABLE_BITS = 23
# Searching uses about 50 bytes of memory per character of text.
_CHARS_AT_ONCE = 512 * 1024
_HITS_AT_ONCE = 1_000_000
_ALIGNMENT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SearchConfig:
    """Match criteria, measured in characters after normalizing case and punctuation.

    Each item is split into windows that start every ``stride`` characters, and a window matches
    with up to ``error_rate`` edits per character. An item shorter than ``window`` forms a single
    window, with edits capped so that at least one q-gram stays intact. Items shorter than
    ``min_length`` are skipped because they are too short to indicate copying.
    """

    window: int = 80
    stride: int = 16
    error_rate: float = 0.1
    q: int = 8
    min_length: int = 24

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_length <= self.window
            and 1 <= self.stride <= self.window
        ):
            raise ValueError(
                "q, min_length and window must not fall, and stride must fit a window"
            )
        if self.edits(self.window) < int(self.error_rate * self.window):
            raise ValueError(
                "so many edits could destroy every q-gram of a window; lower q"
            )

    def edits(self, length: int) -> int:
        return min(int(self.error_rate * length), length // self.q - 1)

    @property
    def band_step(self) -> int:
        """The distance between bands: a power of two, well above their overlap."""
        return 2 << self.edits(self.window).bit_length()

    @property
    def band_width(self) -> int:
        return self.band_step + self.edits(self.window)

    @property
    def reach(self) -> int:
        """A strict upper bound on the number of characters one window's alignment can span."""
        return self.window + self.band_width

    def window_starts(self, length: int) -> list[int]:
        if length < self.min_length:
            return []
        last_start = max(0, length - self.window)
        return [*range(0, last_start, self.stride), last_start]


@dataclass(frozen=True)
class NormalizedTexts:
    """Texts concatenated into one code point array, padded so that no band spans two texts."""

    codes: np.ndarray
    origins: np.ndarray
    text_origins: np.ndarray
    text_lengths: np.ndarray

    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's start and end offsets in ``codes``, excluding any trailing space."""
        starts = np.searchsorted(self.origins, self.text_origins)
        ends = np.searchsorted(self.origins, self.text_origins + self.text_lengths)
        return starts, ends - (self.codes[ends - 1] == _SPACE)

    def locate(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map each span of ``codes`` to its text index and its offsets in the original text."""
        first = self.origins[starts]
        last = self.origins[ends - 1]
        text_indices = np.searchsorted(self.text_origins, last, "right") - 1
        offset = self.text_origins[text_indices]
        length = self.text_lengths[text_indices]
        return (
            text_indices,
            np.maximum(first - offset, 0),
            np.minimum(last + 1 - offset, length),
        )


class TextNormalizer:
    """Lowercases text and collapses each run of non-alphanumeric characters into one space."""

    def __init__(self, gap: int):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._table = np.where(
            np.strings.isalnum(code_points.view("U1")), code_points, _SPACE
        )
        for code in np.flatnonzero(np.strings.isupper(self._table.view("U1"))):
            self._table[code] = ord(chr(code).lower()[0])
        self._gap = gap

    def __call__(self, texts: Sequence[str]) -> NormalizedTexts:
        joined = (" " * self._gap).join(["", *texts, ""])
        codes = self._table.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
        lengths = np.array([len(text) for text in texts], np.int64)
        offsets = self._gap + np.concatenate([[0], np.cumsum(lengths + self._gap)])
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        gap_indices = offsets[:, None] - np.arange(1, self._gap + 1)
        codes[gap_indices], keep_mask[gap_indices] = 0, True
        keep_indices = np.flatnonzero(keep_mask)
        return NormalizedTexts(
            codes.take(keep_indices), keep_indices, offsets[:-1], lengths
        )


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def _split_with_overlap(text: str, overlap: int) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) offsets of chunks overlapping by ``overlap`` letters or digits."""
    overlap_pattern = re.compile(rf"[\W_]*+((?:[^\W_][\W_]*+){{0,{overlap}}})")
    start = stop = 0
    while stop < len(text):
        next_start, stop = overlap_pattern.match(text, start + _CHARS_AT_ONCE).span(1)
        yield start, stop
        start = next_start


class QGramIndex:
    """An inverted index from q-grams to their positions in the items' windows."""

    def __init__(self, items: Sequence[str], config: SearchConfig):
        self._search = config
        self._fold = TextNormalizer(config.reach)
        normalized = self._fold(items)
        self._codes = normalized.codes
        self._position_bits = len(self._codes).bit_length()

        windows = []
        # The lemma's minimum hit count at each position where a window's q-gram starts, else 0.
        self._bounds = np.zeros(len(self._codes), np.int32)
        for item_idx, (start, end) in enumerate(zip(*normalized.bounds())):
            length = min(end - start, config.window)
            max_edits = config.edits(length)
            # Deduplicate windows, or a repetitive item would match itself at every position.
            window_starts = (
                start + offset for offset in config.window_starts(end - start)
            )
            unique_windows = {
                self._codes[pos : pos + length].tobytes(): pos for pos in window_starts
            }
            for pos in sorted(unique_windows.values()):
                windows.append((item_idx, pos, length, max_edits))
                self._bounds[pos : pos + length - config.q + 1] = (
                    length + 1 - config.q * (max_edits + 1)
                )
        columns = np.array(windows, np.int64).reshape(-1, 4).T.copy()
        self._items, self._starts, self._lengths, self._edits = columns
        self.window_counts = np.bincount(self._items, minlength=len(items))

        positions = np.flatnonzero(self._bounds)
        self._table_bits = min(_MAX_TABLE_BITS, len(positions).bit_length() + 5)
        slots = self._slots(self._codes)[positions]
        self._postings = positions[np.argsort(slots)].astype(np.int32)
        posting_counts = np.bincount(slots, minlength=2**self._table_bits)
        self._is_used = posting_counts > 0
        self._first_posting = np.concatenate([[0], np.cumsum(posting_counts)]).astype(
            np.int32
        )

    def matches(self, texts: Sequence[str]) -> Iterator[tuple[int, ...]]:
        """Yield (text, item, start, end, window, edits) per match, possibly with duplicates."""
        chunks = [
            (text_idx, *bounds)
            for text_idx, text in enumerate(texts)
            for bounds in _split_with_overlap(text, self._search.reach)
        ]
        text_indices, starts, stops = np.array(chunks, np.int64).reshape(-1, 3).T
        for batch_start, batch_stop in split_by_weight(stops - starts, _CHARS_AT_ONCE):
            batch = [
                texts[text_idx][start:stop]
                for text_idx, start, stop in chunks[batch_start:batch_stop]
            ]
            for chunk_idx, start, end, windows, edits in self._search_pieces(batch):
                text, offset = (
                    text_indices[batch_start + chunk_idx],
                    starts[batch_start + chunk_idx],
                )
                match_columns = (
                    text,
                    self._items[windows],
                    offset + start,
                    offset + end,
                    windows,
                    edits,
                )
                yield from zip(*(column.tolist() for column in match_columns))

    def _search_pieces(self, chunks: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Search a batch of chunks and yield arrays of (chunk, start, end, window, edits)."""
        normalized = self._fold(chunks)
        for hits in self._hits_by_band(normalized.codes):
            for bands, windows in self._regions(hits):
                windows, starts, ends, edits = self._align(
                    normalized.codes, bands, windows
                )
                yield *normalized.locate(starts, ends), windows, edits

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a table slot. Alignment removes false positives from collisions."""
        hashes = np.zeros(len(codes) - self._search.q + 1, np.uint32)
        for offset in range(self._search.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= _HASH_BASE
        return (hashes >> (32 - self._table_bits)).astype(np.int64)

    def _hits_by_band(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted (band, item position) keys of shared q-grams, in overlapping batches."""
        config, slots = self._search, self._slots(codes)
        text_positions = np.flatnonzero(
            self._is_used.take(slots) & (codes[: len(slots)] != 0)
        )
        posting_starts = self._first_posting.take(slots[text_positions])
        counts = self._first_posting.take(slots[text_positions] + 1) - posting_starts
        for start, stop in split_by_weight(counts, _HITS_AT_ONCE):
            overlap_end = text_positions[stop - 1] + config.reach
            batch = slice(start, np.searchsorted(text_positions, overlap_end))
            item_positions = self._postings.take(
                _concat_ranges(posting_starts[batch], counts[batch])
            )
            diagonals = np.repeat(text_positions[batch], counts[batch]) - item_positions
            keys = (
                diagonals // config.band_step << self._position_bits
            ) + item_positions
            in_overlap = diagonals & (config.band_step - 1) < config.edits(
                config.window
            )
            yield np.sort(
                np.concatenate([keys, keys[in_overlap] - (1 << self._position_bits)])
            )

    def _regions(self, hits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (band, window) pairs that meet the q-gram lemma's minimum hit count."""
        config, bits = self._search, self._position_bits
        min_hits = self._bounds.take(hits & (2**bits - 1))
        run_ends = hits.take(np.arange(len(hits)) + min_hits - 1, mode="wrap")
        spans = run_ends - hits
        dense_runs = np.flatnonzero((spans >= 0) & (spans <= config.window - config.q))
        # Every window that fully contains a dense run of hits becomes a candidate region.
        positions = hits[dense_runs] & (2**bits - 1)
        first_windows = np.searchsorted(
            self._starts + self._lengths, positions + spans[dense_runs] + config.q
        )
        counts = np.maximum(
            np.searchsorted(self._starts, positions, "right") - first_windows, 0
        )
        regions = np.unique(
            np.repeat(hits[dense_runs] - positions, counts)
            + _concat_ranges(first_windows, counts)
        )
        for start in range(0, len(regions), _ALIGNMENT_BATCH_SIZE):
            batch = regions[start : start + _ALIGNMENT_BATCH_SIZE]
            yield batch >> bits, batch & (2**bits - 1)

    def _align(
        self, codes: np.ndarray, bands: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run banded alignment and return (window, start, end, edits) within the edit limit.

        Each cell stores its edit distance times the band width, plus its path's starting diagonal.
        """
        width = self._search.band_width
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        offsets = self._starts[windows] + bands * self._search.band_step
        cells = np.repeat(diagonals, len(windows), axis=1)
        matches, row = [], 0
        while len(windows):
            item_codes = self._codes[self._starts[windows] + row]
            is_mismatch = (
                codes.take(offsets + row + diagonals, mode="clip") != item_codes
            )
            deletion_costs = cells[1:] + width
            cells += is_mismatch * np.int32(width)
            np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
            cells = np.minimum.accumulate(cells - diagonals * width) + diagonals * width
            row += 1
            edits, start_diagonals = np.divmod(cells.min(axis=0), width)
            within_limit = edits <= self._edits[windows]
            is_match = within_limit & (self._lengths[windows] == row)
            ends = offsets[is_match] + row + cells[:, is_match].argmin(axis=0)
            matches.append(
                (
                    windows[is_match],
                    offsets[is_match] + start_diagonals[is_match],
                    ends,
                    edits[is_match],
                )
            )
            is_active = within_limit & ~is_match
            windows = windows[is_active]
            offsets = offsets[is_active]
            cells = cells[:, is_active]
        return tuple(np.concatenate(column) for column in zip(*matches))
