"""Vectorized tokenization and word hashing for batches of texts in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"

# A task processes about this much text at a time, which keeps its arrays in the CPU cache.
_BATCH_BYTES = 1 << 19
_BYTES_PER_ROW = 64
# Words up to this length use a vectorized hash, eight bytes at a time. Longer words are hashed
# individually.
_SHORT_WORD_BYTES = 32
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def iter_text_batches(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield whole texts as UTF-8 in batches of about 512 KiB. Nulls become empty texts."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    cumulative_bytes = np.cumsum(pc.binary_length(encoded).to_numpy() + _BYTES_PER_ROW)
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // _BATCH_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries, len(encoded)]):
        yield encoded[start:stop].to_pylist()


def make_text_udf(
    func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that returns one value per text in a batch."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_text_batches(texts)])

    return F.arrow_udf(apply_in_batches, return_type)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Sequences:
    """A ragged array with one sequence of values per text. Text ``i`` starts at ``offsets[i]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each non-empty sequence."""
        return self.offsets[:-1][self.sizes > 0]

    @property
    def remaining(self) -> np.ndarray:
        """The number of values from each position to the end of its sequence, inclusive."""
        return np.repeat(self.offsets[1:], self.sizes) - np.arange(len(self.values))

    def where(self, mask: np.ndarray) -> Sequences:
        """Filter the values with a boolean mask."""
        indices = np.flatnonzero(mask)
        return Sequences(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each sequence."""
        totals = np.zeros(len(self.sizes))
        totals[self.sizes > 0] = np.add.reduceat(weights, self.starts, dtype=np.float64)
        return totals

    def distinct(self) -> Sequences:
        """Sort and deduplicate each sequence."""
        ordered, is_first = self._sorted()
        return ordered.where(is_first)

    def counted(self) -> tuple[Sequences, np.ndarray]:
        """Return the sorted distinct values of each sequence and their occurrence counts."""
        ordered, is_first = self._sorted()
        return ordered.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )

    def grams(
        self, ngram_offsets: Sequence[int], keep_short: bool = False
    ) -> Sequences:
        """Hash the n-gram formed by the values at the given offsets from each position.

        ``(0, 1, 2)`` gives trigrams and ``(0, 2)`` gives skip-grams that skip one word. With
        ``keep_short``, a non-empty sequence too short for a full n-gram counts as a single n-gram.
        """
        remaining = self.remaining
        combined = np.full_like(
            self.values, sum(1 << offset for offset in ngram_offsets) % (1 << 64)
        )
        for offset in ngram_offsets:
            combined *= _GOLDEN_GAMMA
            combined += np.roll(self.values, -offset) * (remaining > offset)
        is_valid = remaining > max(ngram_offsets)
        if keep_short:
            is_valid[self.starts] = True
        return Sequences(splitmix64_finalize(combined), self.offsets).where(is_valid)

    def to_arrow(self) -> pa.Array:
        """Convert sequences of 64-bit hashes to an ``array<bigint>`` column."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )

    def _sorted(self) -> tuple[Sequences, np.ndarray]:
        """Return the sorted sequences and a mask of each value's first occurrence per sequence."""
        ordered = Sequences(self.values.copy(), self.offsets)
        for sequence in ordered:
            sequence.sort()
        is_first = ordered.values != np.roll(ordered.values, 1)
        is_first[self.starts] = True
        return ordered, is_first


class Words:
    """A batch of texts tokenized into words, with ASCII letters lowercased."""

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE):
        self._buffer = b" ".join([b"", *texts, b" " * 8]).lower()
        translation_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self._buffer.translate(translation_table), np.bool_)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        offsets = np.searchsorted(self._starts, text_starts)
        self.lengths = Sequences(boundaries[1::2] - self._starts, offsets)

    def hashes(self, stem_bytes: int | None = None) -> Sequences:
        """Return a 64-bit hash of each word, or of its first ``stem_bytes`` bytes."""
        starts = self._starts
        lengths = self.lengths.values.clip(0, stem_bytes)
        uint64_view = np.ndarray(len(self._buffer) - 7, "<u8", self._buffer, strides=1)

        def read_chunks(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            excess_bytes = np.maximum(offset + 8 - lengths[indices], 0).view(np.uint64)
            return uint64_view[starts[indices] + offset] << (excess_bytes << 3)

        hashes = splitmix64_finalize(
            lengths.view(np.uint64) * _GOLDEN_GAMMA ^ read_chunks(slice(None), 0)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            hashes[pending] = splitmix64_finalize(
                hashes[pending] ^ read_chunks(pending, offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        for index, start, length in zip(pending, starts[pending], lengths[pending]):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._buffer[start : start + length]
            )
        return Sequences(hashes, self.lengths.offsets)
