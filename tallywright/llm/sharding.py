"""Split a corpus into contiguous shards of approximately equal byte size.

Rows are shuffled once into sorted range partitions. Partition totals then determine each row's
global byte offset, so only a few values per partition and shard are collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.llm.columns import unique_column_name
from tallywright.llm.steps import checkpoint_to_parquet
from tallywright.operators.windows import running_window
from tallywright.sources.local import create_local_dataframe


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and ``slot``, the consecutive index within the shard.

    A row's size is the UTF-8 length of its text plus one separator byte. Rows are ordered by
    ``doc_id``, the total byte range is split evenly, and each row is assigned to the shard that
    contains its midpoint. A shard thus deviates from its target size by less than the largest row.

    Null or empty texts have size 1. Texts are never split, so one much larger than a shard leaves
    adjacent shards empty. Null ids sort first, ties on id are broken by a hash of the text, and
    duplicate rows get consecutive slots. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    position_col = unique_column_name(docs, "place")
    span_col = unique_column_name(docs, "piece")
    # Use the input partition id as the last sort key so that duplicates can span several ranges.
    sort_keys = ["doc_id", F.xxhash64("text"), position_col]
    range_position = F.struct(
        F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().alias("row"),
    )
    partitioned = checkpoint_to_parquet(
        docs.withColumn(position_col, F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                position_col: range_position,
                "size": F.expr("zeroifnull(octet_length(text)) + 1L"),
            }
        )
    )

    spans = _split_ranges_by_shard(
        partitioned.select(f"{position_col}.*", "size"), n_shards
    ).select(F.struct("*").alias(span_col))
    position = F.col(position_col)
    span = F.col(span_col)
    join_condition = (position["range"] == span["range"]) & position["row"].between(
        span["low"], span["high"]
    )
    shard_cols = {
        "shard": span["shard"],
        "slot": position["row"] - span["low"] + span["first_slot"],
    }
    return (
        partitioned.join(F.broadcast(spans), join_condition)
        .withColumns(shard_cols)
        .drop(position_col, span_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new path as Parquet, partitioned by ``shard``.

    Rows are already ordered, so no shuffle is needed and large shards are written in parallel.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _split_ranges_by_shard(sizes: DataFrame, n_shards: int) -> DataFrame:
    """Return the row span (``low`` to ``high``) that each range contributes to each shard.

    The result has fewer rows than the number of ranges plus the number of shards.
    """
    spark = sizes.sparkSession
    totals = dict(sorted(sizes.groupBy("range").sum("size").collect()))
    *offsets, total_bytes = accumulate(totals.values(), initial=0)
    range_offsets = create_local_dataframe(
        spark, zip(totals, offsets), "range int, offset bigint"
    )

    end_offset = F.col("offset") + F.sum("size").over(
        running_window(["range"], ["row"])
    )
    with_offsets = sizes.join(F.broadcast(range_offsets), "range").withColumn(
        "end", end_offset
    )
    shard = F.expr(
        f"CAST(2 * end - size AS decimal(20)) * {n_shards} DIV {2 * max(total_bytes, 1)}"
    )
    row_bounds = (
        with_offsets.groupBy("range", shard).agg(F.min("row"), F.max("row")).collect()
    )

    rows_per_shard: Counter[int] = Counter()
    spans = []
    for range_id, shard_id, low, high in sorted(row_bounds):
        spans.append((range_id, shard_id, low, high, rows_per_shard[shard_id]))
        rows_per_shard[shard_id] += high - low + 1
    schema = "range int, shard int, low bigint, high bigint, first_slot bigint"
    return create_local_dataframe(spark, spans, schema)
