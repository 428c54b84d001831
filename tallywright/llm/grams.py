"""Word n-gram hashing and exact distributed n-gram counting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.llm.words import (
    Sequences,
    Words,
    splitmix64_finalize,
    iter_text_batches,
)
from tallywright.operators.reshape import aggregate

# End-of-text token. Also used as the context of a text's first word.
END = 0
# Sentinel context for n-grams that would start before that initial context. They are never counted.
_OUTSIDE = -1

_CONTEXT_SEED = np.uint64(0x9E3779B97F4A7C15)
# 32 MB. A fuller Bloom filter has more false positives, but never false negatives.
_MAX_FILTER_SLOTS = 1 << 22
_SLICES_AT_ONCE = 32
_TOKENS_PER_BUCKET = 500_000
_MIN_BUCKETS = 512
_BUCKETS_PER_TASK = 16


def tokenize(texts: Sequence[bytes]) -> Sequences:
    """Return the word hashes of each text, followed by ``END``."""
    words = Words(texts).hashes()
    tokens = np.insert(words.values.view(np.int64), words.offsets[1:], END)
    return Sequences(tokens, words.offsets + np.arange(len(words.offsets)))


class NgramCursor:
    """Tracks the n-grams of tokenized texts one order at a time, starting with unigrams.

    ``keys`` holds the key of the n-gram ending at each token, and ``places`` holds the remaining
    candidate positions. A unigram's key is its word hash. A higher-order key combines the keys of
    the context (all but the last token) and the suffix (all but the first token).
    """

    def __init__(self, tokens: Sequences):
        self.places = np.arange(len(tokens.values))
        self.keys = tokens.values
        self.contexts: np.ndarray | None = None
        self._starts = tokens.starts
        self._before_text = END

    def narrow(self, bloom_filter: np.ndarray) -> None:
        """Keep only the positions whose n-grams pass a filter from ``build_bloom_filter``."""
        self.places = self.places[_might_contain(bloom_filter, self.keys[self.places])]

    def extend(self, any_context: bool = False) -> None:
        """Advance to the next order, by default dropping n-grams whose context was pruned."""
        has_context = np.full(len(self.keys) + 1, any_context)
        has_context[self.places + 1] = True
        has_context[self._starts] = self.contexts is None
        self.places = self.places[has_context[self.places]]
        self.contexts = np.roll(self.keys, 1)
        self.contexts[self._starts] = self._before_text
        self.keys = _to_context_keys(self.contexts) ^ self.keys
        self._before_text = _OUTSIDE


def build_bloom_filter(df: DataFrame) -> np.ndarray:
    """Build a size-capped Bloom filter over the ``key`` column of a materialized DataFrame."""
    size = min(1 << (df.count() // 4).bit_length(), _MAX_FILTER_SLOTS)
    slot = F.expr(f"int(shiftright(key, 12) & {size - 1})").alias("slot")
    mask_sql = (
        "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    )
    slot_masks = aggregate(df, [slot], bits=F.bit_or(F.expr(mask_sql))).toArrow()
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test keys against a Bloom filter. False positives are possible, false negatives are not."""
    masks = (1 << (keys & 63)) | (1 << ((keys >> 6) & 63))
    return (bloom_filter[(keys >> 12) & (len(bloom_filter) - 1)] & masks) == masks


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``key`` and count ``n`` of each distinct token."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_arrays = [
                tokenize(chunk).values for chunk in iter_text_batches(batch["text"])
            ]
            keys, counts = np.unique(np.concatenate(token_arrays), return_counts=True)
            yield pa.record_batch({"key": keys, "n": counts})

    return aggregate(
        texts.mapInArrow(count_batches, "key bigint, n bigint"), ["key"], n=F.sum("n")
    )


def count_next_order_ngrams(
    texts: DataFrame,
    bloom_filters: Sequence[np.ndarray],
    tokens: int,
    min_count: int,
    shard_index: int = 0,
    shares: int = 1,
) -> DataFrame:
    """Count the next-order n-grams that occur at least ``min_count`` times.

    Returns ``key``, ``context``, ``suffix`` and ``n``. ``bloom_filters`` hold the frequent n-grams
    of each lower order and prune candidates that contain a rare one. Most candidates occur once, so
    they are shuffled as arrays, one per key-range bucket. Buckets are assigned round-robin to
    ``shares`` shards, and each call scans all texts but counts only shard ``shard_index``.
    """
    broadcast_filters = texts.sparkSession.sparkContext.broadcast(list(bloom_filters))
    num_buckets = max(tokens // _TOKENS_PER_BUCKET, _MIN_BUCKETS)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism

    def assign_buckets(keys: np.ndarray) -> np.ndarray:
        return (((keys >> 33) + (1 << 30)) * num_buckets) >> 31

    def find_candidates(chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        cursor = NgramCursor(tokenize(chunk))
        for bloom_filter in broadcast_filters.value:
            cursor.narrow(bloom_filter)
            cursor.extend()
        indices = cursor.places[
            assign_buckets(cursor.keys[cursor.places]) % shares == shard_index
        ]
        return cursor.keys[indices], cursor.contexts[indices]

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in iter_text_batches(batch["text"])
        )
        for chunk_group in batched(chunks, _SLICES_AT_ONCE):
            keys, contexts = map(
                np.concatenate, zip(*map(find_candidates, chunk_group))
            )
            totals = _sum_counts_by_key(keys, contexts, np.ones(len(keys), np.int32))
            bucket_ids = assign_buckets(totals["key"])
            starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
            offsets = np.append(starts, len(bucket_ids)).astype(np.int32)
            columns = {
                name: pa.ListArray.from_arrays(offsets, v) for name, v in totals.items()
            }
            yield pa.record_batch({"bucket": bucket_ids[starts], **columns})

    def merge_and_filter(bucket: pa.Table) -> pa.Table:
        columns = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("key", "context", "n")
        )
        keys, contexts, counts = columns
        totals = _sum_counts_by_key(keys, contexts, counts.astype(np.int64))
        totals["suffix"] = _to_context_keys(totals["context"]) ^ totals["key"]
        return pa.table(totals).filter(totals["n"] >= min_count)

    packed_schema = (
        "bucket bigint, key array<bigint>, context array<bigint>, n array<int>"
    )
    return (
        texts.mapInArrow(count_batches, packed_schema)
        .repartition(
            max(num_buckets // shares // _BUCKETS_PER_TASK, parallelism), "bucket"
        )
        .groupBy("bucket")
        .applyInArrow(
            merge_and_filter, "key bigint, context bigint, n bigint, suffix bigint"
        )
    )


def _to_context_keys(keys: np.ndarray) -> np.ndarray:
    return splitmix64_finalize(keys.view(np.uint64) + _CONTEXT_SEED).view(np.int64)


def _sum_counts_by_key(
    keys: np.ndarray, contexts: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the sorted distinct keys, each with its context and total count."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_group_start = sorted_keys != np.roll(sorted_keys, 1)
    is_group_start[:1] = True
    starts = np.flatnonzero(is_group_start)
    totals = np.add.reduceat(counts[order], starts, dtype=counts.dtype)
    return {"key": sorted_keys[starts], "context": contexts[order[starts]], "n": totals}
