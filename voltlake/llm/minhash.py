"""Shingling, MinHash LSH banding and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash sample. Samples shared by two sets cancel out in the XOR of
their sketches, so its population count reflects only their symmetric difference. This makes a
small sketch accurate at high similarity.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from voltlake.llm.tasks import Words

_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. LSH banding and the subsequent sketch filter each have a
    false negative rate of about ``miss_rate`` at the threshold, and a much lower rate above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    band_rows: int = 6
    sketch_samples: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.5 <= self.threshold < 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie from 0.5 to below 1"
            )
        if self.sketch_samples < 32 or self.sketch_samples % 32:
            raise ValueError(
                "the number of sketch samples must be a positive multiple of 32"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-self.threshold**self.band_rows)
        )

    @property
    def sketch_bits(self) -> int:
        return 2 * self.sketch_samples

    @cached_property
    def max_sketch_distance(self) -> float:
        """Probabilistic upper bound on the Hamming distance between near-duplicate sketches."""
        num_bits = self.sketch_bits
        similarity = self.threshold
        expected_flips = 2 * self.sketch_samples * (1 - similarity)
        decay = math.exp(-2 * expected_flips / num_bits)
        collision_variance = num_bits / 4 * (1 - decay**2) - expected_flips * decay**2
        sampling_variance = 2 * expected_flips * similarity * decay**2
        z_score = NormalDist().inv_cdf(1 - self.miss_rate)
        # The last term corrects for the long upper tail at small counts.
        margin = (
            z_score * math.sqrt(collision_variance + sampling_variance) + z_score**2 / 3
        )
        return num_bits / 2 * (1 - decay) + margin

    @cached_property
    def _multipliers(self) -> np.ndarray:
        num_permutations = max(self.sketch_samples, self.bands * self.band_rows)
        return (
            np.random.default_rng(self.seed).integers(
                2**64, size=(2, num_permutations), dtype="u8"
            )
            | 1
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, ignoring ASCII case.

        If a text has fewer than ``shingle_words`` words, they form a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1)).tolist()
        return [
            self._shingles(word_hashes[start:stop]) for start, stop in pairwise(offsets)
        ]

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        shingles = word_hashes[: len(word_hashes) - width + 1].copy()
        for offset in range(1, width):
            shingles *= _SHINGLE_BASE
            shingles += word_hashes[offset : offset + len(shingles)]
        shingles.sort()
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    def _scrambled_samples(
        self, shingles: np.ndarray, num_permutations: int
    ) -> np.ndarray:
        """Compute the MinHash signature, mixing each minimum with a per-permutation multiplier."""
        perm_multipliers, mix_multipliers = self._multipliers[:, :num_permutations]
        perm_multipliers = perm_multipliers.astype(np.uint32)
        values = (shingles >> 32).astype(np.uint32)[:, None] | 1
        min_hashes = np.full(num_permutations, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                (values[start : start + _SHINGLE_BATCH_SIZE] * perm_multipliers).min(0),
                min_hashes,
            )
        return min_hashes * mix_multipliers

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Sets share a key if all samples in that band match."""
        samples = self._scrambled_samples(shingles, self.bands * self.band_rows)
        return samples.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)

    def odd_sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return the parity of the sample count at each bit position, packed into 64-bit words."""
        samples = self._scrambled_samples(shingles, self.sketch_samples)
        bit_positions = (((samples >> 32) * self.sketch_bits) >> 32).astype(np.int64)
        return np.packbits(
            np.bincount(bit_positions, minlength=self.sketch_bits) % 2
        ).view(np.uint64)

    def sketches_agree(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate sketches within ``max_sketch_distance`` of ``sketch``."""
        return (
            np.bitwise_count(candidates ^ sketch).sum(axis=-1)
            <= self.max_sketch_distance
        )

    def reaches_threshold(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        threshold = self._exact_threshold
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
