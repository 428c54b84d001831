"""Group near-duplicate embeddings, using binary codes to select candidate pairs for exact cosines.

Identical vectors are deduplicated first. A label with many vectors is partitioned into hyperplane
buckets, whose number grows with the vector count, and buckets that are still large are split into
tiles. Links are counted and reduced to a spanning forest within each tile, so pairs are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.llm.binary_codes import BinaryCodes
from tallywright.llm.columns import with_struct_fields
from tallywright.llm.components import (
    connected_components,
    union_pairs_locally,
    with_components,
)
from tallywright.llm.groups import (
    SALTS,
    SaltedGroups,
    assign_block,
    explode_block_pairs,
)
from tallywright.llm.steps import checkpoint_to_parquet
from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate

_VECTOR_SPACE_KEY = ["label", "dimensions"]
_BUCKET_KEY = [*_VECTOR_SPACE_KEY, "table", "bucket"]
_CODE_TYPE = "struct<code: binary, factor: double, buckets: array<bigint>>"
_TILE_RESULT_SCHEMA = "number bigint, node bigint, root bigint, n_links bigint"
_ELEMENTS_PER_CHUNK = 1 << 20


def vector_duplicate_groups(
    embeddings: DataFrame, codes: BinaryCodes = BinaryCodes(), block_size: int = 1024
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity
    of their ``embedding`` meets the threshold. ``n_links`` counts the other directly linked rows,
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that vector.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or has a
    null or non-finite element. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other, and rows that share an id share a component. A row with a null id has no
    component and is kept. Other columns are ignored, and empty input produces empty output.
    """
    df = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding"
    )
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2))
    )
    valid_rows = df.where(_is_valid_embedding()).withColumn("identity", fingerprint)
    duplicate_groups = SaltedGroups(
        valid_rows, ["label", "identity"], spread_by=["vec_id"]
    )
    distinct = checkpoint_to_parquet(
        duplicate_groups.agg(
            node=F.min("vec_id"), copies=F.count("*"), vector=F.first("embedding")
        )
        .withColumn("dimensions", F.size("vector"))
        .withColumn("number", F.monotonically_increasing_id())
    )

    encoded = checkpoint_to_parquet(
        _encode(distinct.drop("identity", SALTS), codes, block_size)
    )
    tiles = _assign_tiles(encoded, block_size).groupBy(*_BUCKET_KEY, "low", "high")
    tile_links = checkpoint_to_parquet(
        tiles.applyInArrow(lambda tile: _link_tile(tile, codes), _TILE_RESULT_SCHEMA)
    )

    link_totals = aggregate(tile_links, ["number"], to_others=F.sum("n_links"))
    n_links = F.col("copies") - 1 + F.zeroifnull("to_others")
    with_totals = duplicate_groups.attach(distinct.join(link_totals, "number", "left"))
    link_counts = checkpoint_to_parquet(
        with_totals.select("vec_id", "node", n_links.alias("n_links"))
    )
    duplicate_links = link_counts.select("vec_id", "node").where("vec_id <> node")
    roots = connected_components(
        duplicate_links.union(tile_links.select("node", "root"))
    )
    invalid_rows = df.where(~_is_valid_embedding()).select("vec_id", F.lit(0))
    return with_components(
        link_counts.drop("node").union(invalid_rows), "vec_id", roots
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    has_id_and_label = F.isnotnull("vec_id") & F.isnotnull("label")
    return F.coalesce(has_id_and_label & is_finite & is_nonzero, F.lit(False))


def _encode(vectors: DataFrame, codes: BinaryCodes, block_size: int) -> DataFrame:
    """Add each vector's binary code, correction factor, bucket keys and key width (``bits``)."""

    @F.arrow_udf(_CODE_TYPE)
    def encode(batch: pa.Array, bucket_bits: pa.Array) -> pa.Array:
        shapes = np.column_stack([pc.list_value_length(batch), bucket_bits])
        row_indices, chunks = [], []
        for shape in np.unique(shapes, axis=0):
            row_indices.append(np.flatnonzero((shapes == shape).all(axis=1)))
            matrix, norms = _scale_and_compute_norms(batch.take(row_indices[-1]))
            unit_vectors = matrix / norms[:, None]
            packed_codes, factors = codes.encode(unit_vectors)
            buckets = codes.bucket_keys(unit_vectors, int(shape[1]))
            fields = [
                pa.array(map(bytes, packed_codes)),
                pa.array(factors),
                pa.array(list(buckets)),
            ]
            chunks.append(
                pa.StructArray.from_arrays(fields, ["code", "factor", "buckets"])
            )
        return pa.concat_arrays(chunks).take(np.argsort(np.concatenate(row_indices)))

    bits = F.greatest(F.floor(F.log2(F.count("*") / block_size)), F.lit(0))
    with_bits = Lookup(
        aggregate(vectors, _VECTOR_SPACE_KEY, bits=bits), _VECTOR_SPACE_KEY
    ).attach_to(vectors)
    return with_struct_fields(with_bits, encode("vector", "bits"))


def _assign_tiles(encoded: DataFrame, block_size: int) -> DataFrame:
    """Explode to one row per vector, hash table and tile, dropping the ``buckets`` array."""
    entries = encoded.select(
        "*", F.posexplode("buckets").alias("table", "bucket")
    ).drop("buckets")
    block_counts = aggregate(
        entries, _BUCKET_KEY, blocks=F.ceil(F.count("*") / block_size)
    )
    with_counts = Lookup(block_counts.where("blocks > 1"), _BUCKET_KEY).attach_to(
        entries
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return explode_block_pairs(
        with_counts.withColumn("block", assign_block("number", num_blocks)), num_blocks
    )


def _link_tile(tile: pa.Table, codes: BinaryCodes) -> pa.Table:
    """Return the link count and smallest connected id of each linked vector in the tile."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _find_linked_pairs(tile, codes):
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_pairs_locally(roots, left, right)
    result = {
        "number": tile["number"],
        "node": nodes,
        "root": nodes[roots],
        "n_links": n_links,
    }
    return pa.table(result).filter(n_links > 0)


def _find_linked_pairs(
    tile: pa.Table, codes: BinaryCodes
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of linked pairs, skipping pairs counted in an earlier hash table."""
    low, high, table_index, bits = (
        tile[name][0].as_py() for name in ("low", "high", "table", "bits")
    )
    build_rows, probe_rows = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    vectors, norms = _scale_and_compute_norms(tile["vector"])
    unit_vectors = vectors / norms[:, None]
    packed_codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    codes_and_factors = packed_codes[build_rows], tile["factor"].to_numpy()[build_rows]

    estimates = codes.estimate(*codes_and_factors, unit_vectors[probe_rows])
    is_candidate = (
        estimates >= (codes.threshold - codes.margin(*codes_and_factors))[:, None]
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low == high else is_candidate
    )
    left_rows = build_rows[rows]
    right_rows = probe_rows[columns]

    # Recompute bucket keys: shuffling them with every entry is quadratic in the number of tables.
    earlier_buckets = np.zeros((len(tile), table_index), np.int64)
    if table_index and len(left_rows):
        candidates = np.union1d(left_rows, right_rows)
        earlier_buckets[candidates] = codes.bucket_keys(unit_vectors[candidates], bits)[
            :, :table_index
        ]

    chunk_size = max(_ELEMENTS_PER_CHUNK // (vectors.shape[1] + table_index), 1)
    for start in range(0, len(left_rows), chunk_size):
        left = left_rows[start : start + chunk_size]
        right = right_rows[start : start + chunk_size]
        cosines = np.einsum("ij,ij->i", vectors[left], vectors[right]) / (
            norms[left] * norms[right]
        )
        is_link = (cosines >= codes.threshold) & (
            earlier_buckets[left] != earlier_buckets[right]
        ).all(axis=1)
        yield left[is_link], right[is_link]


def _scale_and_compute_norms(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms, scaled by powers of two to avoid overflow and underflow."""
    matrix = _to_matrix(vectors).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled, np.linalg.norm(scaled, axis=1)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
