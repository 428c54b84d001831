"""One-bit quantization of randomly rotated vectors, based on RaBitQ (Gao and Long, 2024)."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

# Zero-pad vectors to a multiple of this size so that error bounds stay useful in low dimensions.
_CODE_UNIT_BITS = 64


@dataclass(frozen=True)
class BinaryCodes:
    """Quantizer for finding pairs of unit vectors with cosine similarity of at least ``threshold``.

    The confidence bound and LSH bucketing each have a false-negative probability of at most
    ``miss_probability`` per pair.
    """

    threshold: float = 0.93
    miss_probability: float = 1e-7
    seed: int = 0
    _rotations: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(f"A setting is out of range in {self}")

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Apply a uniformly random rotation determined by the seed and the vector dimension."""
        dim = vectors.shape[1]
        if dim not in self._rotations:
            bits = math.ceil(dim / _CODE_UNIT_BITS) * _CODE_UNIT_BITS
            gaussian = np.random.default_rng([self.seed, dim]).standard_normal(
                (bits, dim)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dim] = (q * np.sign(np.diag(r))).T
        return vectors @ self._rotations[dim]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and correction factor of each rotated unit vector.

        The factor is the cosine similarity between the rotated vector and its sign vector.
        """
        rotated = self.rotate(vectors)
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return np.packbits(rotated > 0, axis=1), factors

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return unbiased inner product estimates for each encoded vector and unit query vector."""
        signs = np.unpackbits(codes, axis=1) * 2.0 - 1
        corrected = signs / (factors[:, None] * math.sqrt(signs.shape[1]))
        return corrected.astype(np.float32) @ self.rotate(queries).astype(np.float32).T

    def margin(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return a per-code bound on how far a true match's estimate can fall below the threshold.

        The error is one coordinate of a random unit vector, scaled by the components of the code
        and the query vector that are orthogonal to the encoded vector.
        """
        bits = 8 * codes.shape[1]
        coordinate_bound = math.sqrt(-2 * math.log(self.miss_probability) / (bits - 1))
        orthogonal_scale = np.sqrt(
            np.maximum(1 - factors**2, 0) * (1 - self.threshold**2)
        )
        rounding_error = bits * np.finfo(np.float32).eps
        return coordinate_bound * orthogonal_scale / factors + rounding_error

    def bucket_keys(self, vectors: np.ndarray, bits: int) -> np.ndarray:
        """Return random-hyperplane LSH bucket keys, with enough tables for ``miss_probability``.

        Falls back to a single bucket, which is cheaper, if the number of tables would reach the
        number of buckets per table.
        """
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** max(bits, 1)
        num_tables = math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_prob)
        )
        if num_tables >= 2**bits:
            return np.zeros((len(vectors), 1), np.int64)
        rng = np.random.default_rng([self.seed, vectors.shape[1], bits])
        signatures = (
            vectors @ rng.standard_normal((vectors.shape[1], bits)) > 0
            for _ in range(num_tables)
        )
        return np.column_stack(
            [signature @ (1 << np.arange(bits)) for signature in signatures]
        )
