"""Skew-resistant joins between a fact table and a lookup table."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence, Sized

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallywright.sources.checkpoints import materialize_and_sum, stage

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# A sketch that tracks this many keys detects every key with at least 0.1% of the rows.
_SKETCHED_KEYS = 4 * MAX_HOT_KEYS
_BYTES_PER_FIELD = 8
_SALT = "_salt"


class Lookup:
    """A lookup table with one or a few rows per join key, materialized and sized once.

    It is broadcast if it fits within ``spark.sql.autoBroadcastJoinThreshold``. Larger tables use
    a salted shuffle join that spreads the fact table's hot keys across all partitions.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        row_bytes = F.expr(" + ".join(_field_sizes(df.schema)))
        self.table, size_bytes = materialize_and_sum(df, row_bytes)
        self.keys = list(keys)
        self.fits_broadcast = size_bytes <= broadcast_limit(df.sparkSession)

    def attach_to(
        self, fact_df: DataFrame, how: str = "left", read_once: bool = False
    ) -> DataFrame:
        """Add the lookup columns to ``fact_df`` with a ``left`` or ``inner`` join.

        A shuffle join reads ``fact_df`` twice. Set ``read_once`` to stage it before that join.
        """
        if self.fits_broadcast:
            joined_df = fact_df.join(F.broadcast(self.table), self.keys, how)
        else:
            input_df = stage(fact_df) if read_once else fact_df
            joined_df = salted_join(input_df, self.table, self.keys, how)
        lookup_cols = [name for name in self.table.columns if name not in self.keys]
        return joined_df.selectExpr(
            [f"`{name}`" for name in fact_df.columns + lookup_cols]
        )

    def narrowed_to(self, fact_df: DataFrame) -> Lookup:
        """Filter a large lookup to the keys in a small batch, without shuffling the lookup."""
        if self.fits_broadcast:
            return self
        # Estimate cardinality first to skip the distinct() shuffle when there are too many keys.
        key_count = fact_df.agg(
            F.approx_count_distinct(F.xxhash64(*self.keys))
        ).first()[0]
        if key_count * _fixed_row_bytes(self.keys) > broadcast_limit(
            fact_df.sparkSession
        ):
            return self
        batch_keys = Lookup(fact_df.select(self.keys).distinct(), self.keys)
        if not batch_keys.fits_broadcast:
            return self
        return Lookup(batch_keys.attach_to(self.table, "inner"), self.keys)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for each salt.

    An initial pass over ``fact_df`` finds the hot keys. The salt comes from the input partition
    ID, which also spreads duplicate rows and is deterministic across task retries.
    """
    num_salts = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = has_hot_key(fact_df, keys)

    salted_df = fact_df.withColumn(
        _SALT, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), max_salt))
    )
    # The merge hint stops Spark from broadcasting the lookup table if it underestimates its size.
    return salted_df.join(replicated_df.hint("merge"), [*keys, _SALT], how).drop(_SALT)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching the most frequent keys, at most one per shuffle partition.

    The keys are found in one pass that shuffles only a fixed-size sketch per task. The selection is
    approximate, so it may affect partitioning but must never affect results. Null counts as a key.
    """
    top_k = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_HOT_KEYS
    )
    key_hash = F.xxhash64(*keys)
    sketch = F.call_function(
        "approx_top_k", key_hash, F.lit(top_k), F.lit(_SKETCHED_KEYS)
    )
    return key_hash.isin([entry.item for entry in df.agg(sketch).first()[0]])


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _fixed_row_bytes(fields: Sized) -> int:
    return _BYTES_PER_FIELD * (len(fields) + 1)


def _field_sizes(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield SQL terms estimating the in-memory size of numeric, date, string and struct fields."""
    yield f"{_fixed_row_bytes(schema)}L"
    for field in schema:
        field_path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _field_sizes(field.dataType, f"{field_path}.")
        elif isinstance(field.dataType, StringType):
            yield f"zeroifnull(octet_length({field_path}))"
