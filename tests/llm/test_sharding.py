import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallywright.llm import jobs
from tallywright.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    read_rows,
    create_df_with_conflicting_columns,
)
from tests.support import LARGE_INPUT_CONF, assert_same_rows, settings


def brute_force_shard_assignments(sorted_rows, n_shards):
    sizes = [len((text or "").encode()) + 1 for _, text in sorted_rows]
    offset, rows_per_shard = 0, Counter()
    for (doc_id, text), size in zip(sorted_rows, sizes):
        shard = (2 * offset + size) * n_shards // (2 * sum(sizes))
        yield doc_id, text, size, shard, rows_per_shard[shard]
        offset += size
        rows_per_shard[shard] += 1


def test_shards_match_sequential_assignment_across_range_partitions(spark, frame):
    rng = random.Random(0)
    texts = ["é" * rng.randrange(40) for _ in range(200)] + EDGE_CASE_TEXTS
    sorted_rows = [(None, "no id")] * 100 + [*enumerate(texts)] + [(900, "again")] * 50
    docs_df = create_df_with_conflicting_columns(
        frame, DOCS_SCHEMA, rng.sample(sorted_rows, len(sorted_rows))
    )
    with settings(spark, LARGE_INPUT_CONF):
        result_rows = assign_shards(docs_df, 7).collect()
    assignments = [
        (row.doc_id, row.text, row["size"], row.shard, row.slot) for row in result_rows
    ]
    assert_same_rows(assignments, brute_force_shard_assignments(sorted_rows, 7))
    assert_conflicting_columns_preserved(result_rows)


def test_job_returns_shard_manifest(spark, small_dir):
    sorted_rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
    )
    expected = [
        (doc_id, size, zlib.crc32(text.encode()), "bytes", shard, slot, None)
        for doc_id, text, size, shard, slot in brute_force_shard_assignments(
            sorted_rows, 16
        )
    ]
    assert_same_rows(jobs.balanced_shards(spark, small_dir), expected)


def test_writes_texts_to_assigned_shard_partition(frame, tmp_path):
    docs_df = frame(
        f"{DOCS_SCHEMA}, shard string", [(n, f"text {n}", "old") for n in range(9)]
    )
    write_shards(assign_shards(docs_df, 3), str(tmp_path / "out"))
    middle_shard = pq.read_table(tmp_path / "out" / "shard=1").sort_by("slot")
    assert middle_shard["text"].to_pylist() == ["text 3", "text 4", "text 5"]


def test_accepts_empty_input_and_rejects_zero_shards(frame):
    assert assign_shards(frame(DOCS_SCHEMA, []), 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(frame(DOCS_SCHEMA, []), 0)
