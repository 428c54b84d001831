import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywright.llm import groups
from tallywright.llm.components import connected_components, union_pairs_locally
from tallywright.llm.groups import SaltedGroups, filter_by_ids, rebatch_by_group
from tallywright.llm.words import Words, iter_text_batches
from tests.llm.corpora import find_connected_components, split_words
from tests.support import LARGE_INPUT_CONF, settings

text_fragments = st.sampled_from(
    [" ", "\n", "\x0b", "a", "A", "\x00", "é", "É", " ", "abcdefgh" * 2]
)


@given(st.lists(st.lists(text_fragments, max_size=12).map("".join), max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    hashed = Words([text.encode() for text in texts]).hashes()
    assert hashed.sizes.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(words))
        == len(set(hashed.values))
        == len(set(zip(words, hashed.values)))
    )


def test_text_batches_never_split_a_text():
    texts = [None, "a" * 700_000, "", "é" * 300_000, "end"]
    batches = list(iter_text_batches(pa.array(texts)))
    assert len(batches) > 1
    assert [text for batch in batches for text in batch] == [
        (text or "").encode() for text in texts
    ]


@given(st.lists(st.integers(0, 9), max_size=40).map(sorted), st.integers(1, 7))
def test_rebatch_by_group_never_splits_a_group(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(max_chunksize=5)
    actual = [
        group.tolist()
        for table, offsets in rebatch_by_group(batches, ["key"], batch_size)
        for group in np.split(table["key"].to_numpy(), offsets[1:-1])
    ]
    assert actual == [[key] * keys.count(key) for key in sorted(set(keys))]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_local_union_find_uses_smallest_node_as_root(edges):
    roots = np.arange(20)
    pairs = np.array(edges, np.int64).reshape(-1, 2)
    for batch in np.array_split(pairs, 2):
        union_pairs_locally(roots, *batch.T)
    assert dict(enumerate(roots)) == find_connected_components(range(20), edges)


def test_connected_components_handles_chain_star_and_self_loops(frame):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 700),
    ] * 2
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(frame("a bigint, b bigint", edges)).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_salting_distributes_hot_key_across_partitions(spark):
    df = spark.range(9000).withColumn("key", F.expr("IF(id % 3 = 0, -1, id)"))
    salted = SaltedGroups(df, ["key"], spread_by=["id"])
    with settings(spark, LARGE_INPUT_CONF):
        counts_df = salted.attach(salted.agg(n=F.count("*"))).withColumn(
            "task", F.spark_partition_id()
        )
        actual = counts_df.toArrow().to_pandas()
    assert sorted(actual.id) == list(range(9000))
    assert (actual.n == np.where(actual.key == -1, 3000, 1)).all()
    assert actual.task.value_counts().max() < 2 * 9000 / 8


def test_filter_by_ids_does_not_broadcast_above_limit(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_IDS", 3)
    unmatched_df = filter_by_ids(spark.range(7), "id", spark.range(5), "anti")
    assert (
        "Broadcast" not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(row.id for row in unmatched_df.collect()) == [5, 6]
