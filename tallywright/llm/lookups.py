"""Look up long arrays of hashed keys in a large table and sum the matching values.

Exploding and joining the arrays would shuffle and sort one row per key. Instead, keys are shuffled
as one array per row block and table bucket, and the partial sums are shuffled back the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

# Each task holds one table bucket in memory and probes it with a stream of lookup keys.
_ENTRIES_PER_BUCKET = 500_000
_KEYS_AT_ONCE = 500_000
# The low bits of a row id are its position within a block; the remaining bits are the block id.
_PLACE_BITS = 11


def sum_matches(lists: DataFrame, table: DataFrame) -> DataFrame:
    """Return ``row`` and the sum of each value column in ``table`` over that row's keys.

    ``lists`` has a unique, mostly consecutive id ``row`` and an array ``keys``. The materialized
    ``table`` has a unique 64-bit hash ``key`` and value columns of type double. Nulls are not
    allowed. Duplicate keys count once per occurrence, and rows with no match are omitted.
    """
    value_cols = [name for name in table.columns if name != "key"]
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(table.count() // _ENTRIES_PER_BUCKET + 1, parallelism)
    value_schema = ", ".join(f"{name} array<double>" for name in value_cols)

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            yield _group_by_bucket(
                {name: chunk[name].to_numpy() for name in ["key", *value_cols]},
                num_buckets,
            )

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _build_requests(
                batch["row"].to_numpy(), batch["keys"], num_buckets
            )

    def probe_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _split_batch(batch))
        for _, bucket_chunks in groupby(
            chunks, lambda chunk: chunk["bucket"][0].as_py()
        ):
            yield from _resolve_requests(bucket_chunks, value_cols)

    def merge_partial_sums(
        block_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block_size = 1 << _PLACE_BITS
        is_matched = np.zeros(block_size, bool)
        sums = np.zeros((len(value_cols), block_size))
        for batch in batches:
            positions = _flatten_column(batch, "place")
            is_matched[positions] = True
            sums += [
                np.bincount(positions, _flatten_column(batch, name), block_size)
                for name in value_cols
            ]
        row_ids = (block_key[0].as_py() << _PLACE_BITS) + np.flatnonzero(is_matched)
        yield pa.record_batch(
            {"row": row_ids, **dict(zip(value_cols, sums[:, is_matched]))}
        )

    key_schema = "bucket int, key array<bigint>"
    entries = table.mapInArrow(pack_entries, f"{key_schema}, {value_schema}")
    requests = lists.mapInArrow(
        pack_keys, f"{key_schema}, place array<smallint>, block bigint"
    )
    return (
        entries.unionByName(requests, allowMissingColumns=True)
        .repartitionById(num_buckets, "bucket")
        # Table entries have a null block, so they sort before the requests that probe them.
        .sortWithinPartitions("bucket", "block")
        .mapInArrow(
            probe_buckets, f"block bigint, place array<smallint>, {value_schema}"
        )
        .repartition(num_buckets, "block")
        .groupBy("block")
        .applyInArrow(
            merge_partial_sums,
            "row bigint, " + ", ".join(f"{name} double" for name in value_cols),
        )
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``_KEYS_AT_ONCE`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _KEYS_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _group_by_bucket(
    columns: dict[str, np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Pack columns into one row of arrays per ``key`` bucket, preserving order within each."""
    bucket = (columns["key"].view(np.uint64) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    offsets = _run_offsets(bucket[order])
    lists = {
        name: pa.ListArray.from_arrays(offsets, v[order]) for name, v in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[offsets[:-1]]].astype(np.int32), **lists}
    )


def _build_requests(
    rows: np.ndarray, keys: pa.ListArray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Group lookup keys by block and bucket, tagging each with its row's position in the block."""
    sizes = keys.value_lengths().to_numpy()
    blocks = rows >> _PLACE_BITS
    positions = (rows - (blocks << _PLACE_BITS)).astype(np.int16)
    offsets = _run_offsets(blocks, np.cumsum(sizes) // _KEYS_AT_ONCE)
    for row_slice in map(slice, offsets, offsets[1:]):
        flat_keys = keys[row_slice].flatten().to_numpy()
        packed = _group_by_bucket(
            {
                "key": flat_keys,
                "place": np.repeat(positions[row_slice], sizes[row_slice]),
            },
            num_buckets,
        )
        yield packed.append_column(
            "block", pa.array(np.full(len(packed), blocks[row_slice.start]))
        )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into bounded slices, each holding either entries or requests for one bucket."""
    is_entry = batch["block"].is_null().to_numpy(zero_copy_only=False)
    cumulative_sizes = np.cumsum(batch["key"].value_lengths().to_numpy())
    offsets = _run_offsets(
        batch["bucket"].to_numpy(), is_entry, cumulative_sizes // _KEYS_AT_ONCE
    )
    return (batch[row_slice] for row_slice in map(slice, offsets, offsets[1:]))


def _resolve_requests(
    chunks: Iterator[pa.RecordBatch], value_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Probe one bucket, yielding the matched row positions and their sums for each request."""
    index, columns = pd.Index([], np.int64), [np.zeros(0)] * len(value_cols)
    for is_request, group in groupby(chunks, lambda chunk: chunk["block"][0].is_valid):
        if not is_request:
            entries = [
                [_flatten_column(chunk, name) for name in ["key", *value_cols]]
                for chunk in group
            ]
            keys, *columns = map(np.concatenate, zip(*entries))
            index = pd.Index(keys, copy=False)
            del entries
            continue
        for chunk in group:
            entry_indices = index.get_indexer(_flatten_column(chunk, "key"))
            hits = np.flatnonzero(entry_indices >= 0)
            entry_indices, positions = (
                entry_indices[hits],
                _flatten_column(chunk, "place")[hits],
            )
            request_ids = np.repeat(
                np.arange(len(chunk)), chunk["key"].value_lengths().to_numpy()
            )[hits]
            starts = _run_offsets(request_ids, positions)[:-1]
            offsets = np.searchsorted(
                request_ids[starts], np.arange(len(chunk) + 1)
            ).astype(np.int32)
            sums = [
                np.add.reduceat(column[entry_indices], starts) for column in columns
            ]
            lists = [
                pa.ListArray.from_arrays(offsets, v) for v in [positions[starts], *sums]
            ]
            yield pa.record_batch(
                [chunk["block"], *lists], ["block", "place", *value_cols]
            )


def _run_offsets(*labels: np.ndarray) -> np.ndarray:
    """Return the start offset of each run where all labels are constant, plus the end offset."""
    is_boundary = np.ones(len(labels[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [label[1:] != label[:-1] for label in labels]
    )
    return np.flatnonzero(is_boundary).astype(np.int32)


def _flatten_column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].flatten().to_numpy()
