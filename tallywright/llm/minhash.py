"""MinHash signatures over word shingles, with sequential Bayesian pruning of candidate pairs.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tallywright.llm.words import Sequences, Words

HASH_BYTES = 2
SKETCH_TYPE = "struct<n_shingles: bigint, fingerprint: binary, signature: binary>"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``threshold``. Banding and pruning each have a false negative rate of at most roughly
    ``miss_probability``; the rate is much lower for pairs well above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    batches: int = 8
    batch_hashes: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1 <= self.shingle_words
        ):
            raise ValueError(f"A setting is out of range in {self}")
        if not self.band_hashes:
            raise ValueError(f"{self.hashes} hashes are too few for this threshold")

    @property
    def hashes(self) -> int:
        """The number of hashes per signature."""
        return self.batches * self.batch_hashes

    @cached_property
    def band_hashes(self) -> int:
        """The largest band width that satisfies ``miss_probability`` at the threshold."""
        widths = np.arange(1, self.hashes + 1)
        miss_rates = (1 - self.threshold**widths) ** (self.hashes // widths)
        return int(widths[miss_rates <= self.miss_probability].max(initial=0))

    @property
    def bands(self) -> int:
        """The number of LSH bands per signature."""
        return self.hashes // self.band_hashes

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative hash matches a pair needs after each batch to avoid pruning."""
        alpha = self.miss_probability / self.batches
        hash_counts = range(self.batch_hashes, self.hashes + 1, self.batch_hashes)
        return [
            min(int(np.searchsorted(self.posterior(n), alpha)), n) for n in hash_counts
        ]

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each match count from 0 to ``n_compared``.

        Under a uniform prior this is the tail of a beta distribution, which is a binomial sum.
        """
        trials, p = n_compared + 1, self.threshold
        terms = [
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
        ]
        return np.cumsum(terms)

    def shingle_sets(self, texts: Sequence[bytes]) -> Sequences:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        return (
            Words(texts)
            .hashes()
            .grams(range(self.shingle_words), keep_short=True)
            .distinct()
        )

    def sketch(self, texts: Sequence[bytes]) -> pa.Array:
        """Return each shingle set's size, 128-bit fingerprint and signature as ``SKETCH_TYPE``."""
        sets = self.shingle_sets(texts)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        multipliers = np.random.default_rng(self.seed).integers(
            0, 1 << 32, self.hashes, np.uint32
        )
        shingles = sets.values.astype(np.uint32) | 1
        starts = sets.starts
        permuted = np.empty_like(shingles)
        min_hashes = [
            np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), starts)
            for multiplier in multipliers | 1
        ]
        signatures = np.zeros((len(texts), self.hashes), "<u2")
        signatures[sets.sizes > 0] = np.stack(min_hashes, axis=1) >> 1
        fields = {
            "n_shingles": pa.array(sets.sizes),
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "signature": pa.array(map(bytes, signatures), pa.binary()),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def unpack(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Deserialize signatures into a matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures), "<u2").reshape(-1, self.hashes)

    def prune(
        self, signatures: np.ndarray, sizes: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the row index pairs that may still meet the threshold after all batches.

        A pair is dropped as soon as its posterior is too low, so most need only one batch.
        """
        pairs = pairs[self.reaches(sizes[pairs].min(axis=1), sizes[pairs].max(axis=1))]
        match_counts = np.zeros(len(pairs), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, self.batches), self.least_matches
        ):
            match_counts += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(axis=1)
            is_candidate = match_counts >= min_matches
            pairs = pairs[is_candidate]
            match_counts = match_counts[is_candidate]
        return pairs

    def first_shared_band(
        self, signatures: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return each pair's first matching band, used to avoid verifying a pair twice."""
        banded = signatures[:, : self.bands * self.band_hashes]
        matches = banded[pairs[:, 0]] == banded[pairs[:, 1]]
        return (
            matches.reshape(-1, self.bands, self.band_hashes).all(axis=2).argmax(axis=1)
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether exact Jaccard similarity meets the threshold. Empty sets never match."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and self.reaches(overlap, len(left) + len(right) - overlap)

    def reaches(
        self, count: int | np.ndarray, total: int | np.ndarray
    ) -> bool | np.ndarray:
        """Check ``count / total >= threshold`` in integer arithmetic so that ties are exact."""
        return count * self._ratio.denominator >= total * self._ratio.numerator

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()
