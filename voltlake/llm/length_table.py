"""A compact hash table that maps short strings to small integers, with vectorized lookups."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

MAX_KEY_BYTES = 15

_MAX_PROBES = 4
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)
# Row n is a mask that selects the first n of 16 bytes.
_PREFIX_BYTE_MASKS = (255 * np.tri(17, 16, -1)).astype(np.uint8)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data and offset buffers of a string array, which must not contain nulls."""
    large_strings = strings.cast(pa.large_string())
    _, offset_buffer, data_buffer = large_strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _keys(strings: pa.Array) -> np.ndarray:
    """Pack each string into two 64-bit words: its first 15 bytes, then ``min(length, 16) + 1``."""
    data, offsets = get_string_buffers(strings)
    lengths = np.minimum(np.diff(offsets), MAX_KEY_BYTES + 1)
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, 16)), 16)
    keys = windows[offsets[:-1]] & _PREFIX_BYTE_MASKS[lengths]
    keys[:, -1] = lengths + 1
    return keys.view(np.uint64)


class LengthTable:
    """An open-addressing hash table with 17-byte slots. Storing full keys prevents false positives.

    The strings must be distinct and at most ``MAX_KEY_BYTES`` long, and the lengths below 256.
    The few strings with no free slot within the probe limit are dropped, later entries first.
    """

    def __init__(self, strings: pa.Array, lengths: Sequence[int]):
        self._bits = max(1, (2 * len(strings)).bit_length())
        self._keys = np.zeros((2**self._bits + _MAX_PROBES, 2), np.uint64)
        self._lengths = np.zeros(len(self._keys), np.uint8)
        keys = _keys(strings)
        values = np.array(lengths, np.uint8)
        initial_slots = self._homes(keys)
        pending = np.arange(len(keys))
        for probe in range(_MAX_PROBES):
            slots, first_indices = np.unique(
                initial_slots[pending] + probe, return_index=True
            )
            is_free = self._keys[slots, 1] == 0
            inserted = pending[first_indices[is_free]]
            self._keys[slots[is_free]] = keys[inserted]
            self._lengths[slots[is_free]] = values[inserted]
            pending = np.delete(pending, first_indices[is_free])

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return ((keys @ _HASH_MULTIPLIERS) >> np.uint64(64 - self._bits)).astype(
            np.int64
        )

    def look_up(self, strings: pa.Array) -> np.ndarray:
        """Return the stored length for each string, or -1 if it is not in the table."""
        keys = _keys(strings)
        lengths = np.full(len(keys), -1, np.int64)
        initial_slots = self._homes(keys)
        pending = np.arange(len(keys))
        for probe in range(_MAX_PROBES):
            slots = initial_slots[pending] + probe
            stored_keys = self._keys[slots]
            is_hit = (stored_keys == keys[pending]).all(axis=1)
            lengths[pending[is_hit]] = self._lengths[slots[is_hit]]
            pending = pending[~is_hit & (stored_keys[:, 1] != 0)]
        return lengths
