"""Cluster near-duplicate texts using MinHash LSH, Bayesian pruning and exact verification.

Only connected components are needed, so pairs that are already connected are skipped:

1. Texts with identical shingle sets are deduplicated to a single representative.
2. Every bucket member is compared with the bucket's pivot (its smallest id). This takes linear
   time and connects most members of each near-duplicate cluster.
3. Bucket members that are still in different components are compared in tiles of bounded size.
   This makes the result complete regardless of bucket size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.llm.components import connected_components, with_components
from tallywright.llm.groups import (
    SALTS,
    SaltedGroups,
    assign_block,
    filter_by_ids,
    rebatch_by_group,
    explode_block_pairs,
    without_tiny_tasks,
)
from tallywright.llm.minhash import HASH_BYTES, SKETCH_TYPE, MinHash
from tallywright.llm.steps import checkpoint_to_parquet
from tallywright.llm.words import make_text_udf, iter_text_batches
from tallywright.operators.reshape import aggregate

# Candidate pairs are batched so that each text is fetched only once per batch.
_PAIR_BATCH_SCHEMA = "ones array<bigint>, others array<bigint>"
_SHINGLES_PER_PAIR_BATCH = 1 << 18
# A text with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_SLOT = 4096
_PAIRS_PER_CHUNK = 1 << 15
_TILE_KEY = ["bucket", "band", "low", "high"]


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and ``kept``
    flags that document. Every edge is verified on the full shingle sets, and the threshold is
    inclusive. ``block_size`` bounds the work per task and does not affect the result.

    Null or blank texts never match. Rows with a null id never match either; they have no component
    and are kept. Rows that share an id count as one document, which can match on any of its texts.
    Texts are never truncated and other columns are ignored. Empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketch = make_text_udf(minhash.sketch, SKETCH_TYPE)("text")
    sketches = checkpoint_to_parquet(
        texts.withColumn("sketch", sketch).select("doc_id", "sketch.*")
    )
    # No downstream step needs more tasks than the initial text scan.
    compact = partial(without_tiny_tasks, needed=len(sketches.inputFiles()))

    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    by_fingerprint = SaltedGroups(valid_sketches, ["fingerprint"], spread_by=["doc_id"])
    deduplicated = by_fingerprint.agg(
        node=F.min("doc_id"), size=F.min("n_shingles"), hashes=F.first("signature")
    )
    unique_sketches = checkpoint_to_parquet(compact(deduplicated))
    exact_edges = (
        by_fingerprint.attach(unique_sketches)
        .select("doc_id", "node")
        .where("doc_id <> node")
    )

    members = checkpoint_to_parquet(compact(_shared_buckets(unique_sketches, minhash)))
    candidate_ids = checkpoint_to_parquet(compact(members.select("node").distinct()))
    signatures = checkpoint_to_parquet(
        filter_by_ids(
            unique_sketches.select("node", "size", "hashes"), "node", candidate_ids
        )
    )
    candidate_texts = checkpoint_to_parquet(
        compact(filter_by_ids(texts, "doc_id", candidate_ids).distinct())
    )

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        return compact(
            _verify_candidates(compact(candidates), candidate_texts, minhash)
        )

    pivot_edges = verify_pairs(_screen_against_pivots(members, signatures, minhash))
    roots = connected_components(compact(exact_edges).union(pivot_edges))
    cross_component_pairs = _screen_across_groups(
        members, signatures, roots, minhash, block_size
    )
    cross_component_edges = checkpoint_to_parquet(verify_pairs(cross_component_pairs))
    if not cross_component_edges.isEmpty():
        roots = connected_components(roots.union(cross_component_edges))
    return with_components(sketches.select("doc_id", "n_shingles"), "doc_id", roots)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents kept by ``near_duplicate_groups``, with all input columns.

    Rows that share an id are deduplicated, keeping one whose text sorts first.
    """
    groups = near_duplicate_groups(docs, minhash).where("doc_id IS NOT NULL")
    id_counts = aggregate(groups, ["doc_id", "kept"], n_rows=F.count("*"))
    affected = checkpoint_to_parquet(id_counts.where("NOT kept OR n_rows > 1"))
    unaffected_docs = filter_by_ids(docs, "doc_id", affected.select("doc_id"), "anti")
    duplicate_ids = affected.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicates = filter_by_ids(docs, "doc_id", duplicate_ids)
    deduplicated = aggregate(
        duplicates, ["doc_id"], row=F.min_by(F.struct("*"), F.struct("text"))
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _shared_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of multi-member LSH buckets, each with its bucket's smallest id."""
    width = minhash.band_hashes * HASH_BYTES
    bands = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    bucket = F.xxhash64("band", F.substring("hashes", F.col("band") * width + 1, width))
    entries = bands.select(bucket.alias("bucket"), "band", "node", "size")
    buckets = SaltedGroups(entries, ["bucket"], spread_by=["node"])
    id_bounds = buckets.agg(pivot_node=F.min("node"), last_node=F.max("node"))
    return buckets.attach(id_bounds.where("pivot_node < last_node").drop("last_node"))


def _screen_against_pivots(
    members: DataFrame, signatures: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs = members.where("node <> pivot_node").select("pivot_node", "node").distinct()
    by_pivot = SaltedGroups(pairs, ["pivot_node"], spread_by=["node"])
    pivot_signatures = signatures.toDF("pivot_node", "pivot_size", "pivot_hashes")
    pair_signatures = by_pivot.attach(
        by_pivot.agg().join(pivot_signatures, "pivot_node")
    ).join(signatures, "node")
    return pair_signatures.mapInArrow(
        partial(_prune_pairs, minhash), _PAIR_BATCH_SCHEMA
    )


def _prune_pairs(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes, hashes = (
            pa.chunked_array([batch[f"pivot_{name}"], batch[name]]).to_numpy()
            for name in ("node", "size", "hashes")
        )
        pairs = minhash.prune(
            minhash.unpack(hashes), sizes, np.arange(len(nodes)).reshape(2, -1).T
        )
        pairs = pairs[np.argsort(nodes[pairs[:, 0]])]
        yield from _batch_pairs(nodes[pairs], np.cumsum(sizes[pairs].sum(axis=1)))


def _screen_across_groups(
    members: DataFrame,
    signatures: DataFrame,
    roots: DataFrame,
    minhash: MinHash,
    block_size: int,
) -> DataFrame:
    """Generate and prune candidate pairs that share a bucket but are not yet connected.

    Each bucket's largest component gets dedicated blocks, which are never compared with each other.
    """
    non_pivots = members.where("node <> pivot_node").join(roots, "node", "left")
    with_roots = non_pivots.withColumn("root", F.coalesce("root", "node"))
    buckets = SaltedGroups(with_roots, ["bucket"], spread_by=["node"])
    component_loads = buckets.agg(
        "root", load=F.sum(F.ceil(F.col("size") / _SHINGLES_PER_SLOT))
    )
    layouts = aggregate(
        component_loads,
        ["bucket"],
        main_root=F.max(F.struct("load", "root"))["root"],
        main_blocks=F.ceil(F.max("load") / block_size),
        side_blocks=F.ceil((F.sum("load") - F.max("load")) / block_size),
        **{SALTS: F.bit_or(SALTS)},
    )
    main_blocks = F.col("main_blocks")
    side_blocks = F.col("side_blocks")
    is_main = F.col("root") == F.col("main_root")
    block = F.when(is_main, side_blocks + assign_block("node", main_blocks)).otherwise(
        assign_block("node", side_blocks)
    )
    candidates = (
        buckets.attach(layouts.where(side_blocks > 0))
        .drop("size")
        .join(signatures, "node")
    )
    tiles = explode_block_pairs(
        candidates.withColumn("block", block),
        side_blocks + F.when(is_main, 0).otherwise(main_blocks),
    )
    return (
        tiles.select(*_TILE_KEY, "block", "node", "root", "size", "hashes")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(partial(_prune_tiles, minhash), _PAIR_BATCH_SCHEMA)
    )


def _prune_tiles(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table, offsets in rebatch_by_group(batches, _TILE_KEY):
        cols = {name: table[name].to_numpy() for name in table.column_names}
        signatures = minhash.unpack(cols["hashes"])
        retained_pairs = [np.empty((0, 2), np.int64)]
        for candidates in _unconnected_pairs(cols, offsets):
            pairs = minhash.prune(signatures, cols["size"], candidates)
            first_band = minhash.first_shared_band(signatures, pairs)
            retained_pairs.append(pairs[first_band == cols["band"][pairs[:, 0]]])
        pairs = np.concatenate(retained_pairs)
        cumulative_shingles = np.repeat(
            np.cumsum(cols["size"])[offsets[:-1]], np.diff(offsets)
        )
        yield from _batch_pairs(cols["node"][pairs], cumulative_shingles[pairs[:, 0]])


def _unconnected_pairs(
    cols: dict[str, np.ndarray], offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the row indices of each tile's cross-component pairs, in chunks."""
    row_indices = np.arange(offsets[-1])
    remaining_in_tile = np.repeat(offsets[1:], np.diff(offsets)) - row_indices - 1
    chunk_ids = np.cumsum(remaining_in_tile) // _PAIRS_PER_CHUNK
    for chunk in np.split(row_indices, np.flatnonzero(np.diff(chunk_ids)) + 1):
        counts = remaining_in_tile[chunk]
        left = np.repeat(chunk, counts)
        right = (
            left
            + 1
            + np.arange(len(left))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        in_tile = (
            cols["block"][left] + cols["block"][right]
            == (cols["low"] + cols["high"])[left]
        )
        is_candidate = in_tile & (cols["root"][left] != cols["root"][right])
        yield np.column_stack([left, right])[is_candidate]


def _batch_pairs(
    pairs: np.ndarray, cumulative_shingles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    split_indices = (
        np.flatnonzero(np.diff(cumulative_shingles // _SHINGLES_PER_PAIR_BATCH)) + 1
    )
    for batch in np.split(pairs, split_indices):
        if len(batch):
            yield pa.record_batch({"ones": [batch[:, 0]], "others": [batch[:, 1]]})


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify pairs by exact Jaccard similarity and return node-to-root edges for the matches."""

    def verify_batch(batch: pa.Table, batch_texts: pa.Table) -> pa.Table:
        nodes, node_indices = np.unique(
            batch_texts["doc_id"].to_numpy(), return_inverse=True
        )
        node_sets: list[list[np.ndarray]] = [[] for _ in nodes]
        sets = (
            s
            for chunk in iter_text_batches(batch_texts["text"])
            for s in minhash.shingle_sets(chunk)
        )
        for node_index, shingles in zip(node_indices, sets):
            node_sets[node_index].append(shingles)
        roots = nodes.copy()
        endpoints = (
            np.searchsorted(nodes, batch[side][0].values) for side in ("ones", "others")
        )
        for left, right in zip(*endpoints):
            min_root, max_root = sorted((roots[left], roots[right]))
            matches = (
                minhash.are_similar(a, b)
                for a in node_sets[left]
                for b in node_sets[right]
            )
            if min_root != max_root and any(matches):
                roots[roots == max_root] = min_root
        return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

    batches = checkpoint_to_parquet(
        candidates.withColumn("bundle", F.monotonically_increasing_id())
    )
    batch_doc_ids = batches.select("bundle", F.explode(F.array_union("ones", "others")))
    batch_texts = batch_doc_ids.toDF("wanted_by", "doc_id").join(texts, "doc_id")
    pairs = batches.toDF("ones", "others", "number")
    cogrouped = pairs.groupBy("number").cogroup(batch_texts.groupBy("wanted_by"))
    return cogrouped.applyInArrow(verify_batch, "node bigint, root bigint")
