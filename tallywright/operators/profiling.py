"""Data profiling: row counts, null counts, value frequencies and numeric summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywright.functions.numbers import total
from tallywright.operators.quantiles import Distribution, quartiles
from tallywright.operators.reshape import aggregate, union_with_label, to_long
from tallywright.operators.windows import Windowed
from tallywright.sources.local import create_local_dataframe

_COLUMN_KEY = ["table_name", "column_name"]


def count_metrics(df: DataFrame, **counts: Column) -> DataFrame:
    """Compute the named counts in one pass, returning a ``metric``, ``row_count`` row for each."""
    return aggregate(df, [], **counts).unpivot([], list(counts), "metric", "row_count")


def dedup_counts() -> dict[str, Column]:
    """Return the ``raw_rows`` and ``duplicates_removed`` log metrics, based on ``copies``."""
    return {
        "raw_rows": total("copies"),
        "duplicates_removed": total("copies") - F.count("*"),
    }


def missing_profile(df: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``missing_count`` and ``missing_share`` for each ``column_name``."""
    null_counts = [f"count(*) - count(`{name}`) AS `{name}`" for name in df.columns]
    return (
        to_long(
            df.selectExpr("count(*) AS _rows", *null_counts),
            df.columns,
            ["_rows"],
            "bigint",
        )
        .selectExpr(
            "variable AS column_name", "_rows AS row_count", "value AS missing_count"
        )
        .withColumn("missing_share", F.try_divide("missing_count", "row_count"))
    )


def value_frequencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count and share of non-null rows for each ``label`` in every table column."""
    counts = Windowed.over(_label_counts(tables), _COLUMN_KEY)
    totals_df = counts.with_group_values(filled=F.sum("row_count")).frame
    return totals_df.withColumn("share", F.expr("row_count / filled")).drop("filled")


def spelling_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find case, whitespace and punctuation variants of the most frequent form, ``usual_label``."""
    normalized_label = F.lower(F.regexp_replace("label", r"[\s\p{Z}\p{P}]", ""))
    counts_df = _label_counts(tables).withColumn("letters", normalized_label)
    variants = Windowed.over(counts_df, [*_COLUMN_KEY, "letters"]).with_group_values(
        usual_label=F.expr("min_by(label, (-row_count, label))")
    )
    return variants.frame.where("label <> usual_label").drop("letters")


def numeric_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, sum, mean, min, max and exact quartiles of every table column."""
    value_sum = F.expr("sum(value * occurrences)")
    stats_df = Distribution.of(
        _unpivot_tables(tables, "double"), "value", _COLUMN_KEY
    ).summarize(
        value_count=F.max("value_count"),
        total=value_sum,
        mean=value_sum / F.max("value_count"),
        minimum=F.min("value"),
        **quartiles(),
        maximum=F.max("value"),
    )
    column_keys = [
        (table, column) for table, df in tables.items() for column in df.columns
    ]
    columns_df = create_local_dataframe(
        stats_df.sparkSession, column_keys, "table_name string, column_name string"
    )
    return columns_df.join(stats_df, _COLUMN_KEY, "left").fillna(
        0, ["value_count", "total"]
    )


def rates_by_label(
    df: DataFrame, variables: Sequence[str], outcome: Column, **extra_sums: Column
) -> DataFrame:
    """Compute the outcome rate for each non-null ``label`` of each ``variable``.

    Returns ``rows``, ``events``, ``rate``, ``overall_rate`` and any extra sums. Rows with a null
    outcome count as non-events.
    """
    events_df = df.withColumns({"events": outcome.cast("int"), **extra_sums})
    counts_df = aggregate(
        to_long(events_df, variables, ["events", *extra_sums], "string"),
        ["variable", F.col("value").alias("label")],
        rows=F.count("*"),
        **{name: total(name) for name in ("events", *extra_sums)},
    )
    # Drop null labels last so that they still count towards the overall rate.
    return (
        Windowed.over(counts_df, ["variable"])
        .with_group_values(all_rows=F.sum("rows"), all_events=F.sum("events"))
        .frame.selectExpr(
            "*", "events / rows AS rate", "all_events / all_rows AS overall_rate"
        )
        .drop("all_rows", "all_events")
        .where("label IS NOT NULL")
    )


def _label_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    labels_df = (
        _unpivot_tables(tables, "string").withColumnRenamed("value", "label").dropna()
    )
    return aggregate(labels_df, [*_COLUMN_KEY, "label"], row_count=F.count("*"))


def _unpivot_tables(tables: Mapping[str, DataFrame], value_type: str) -> DataFrame:
    long_dfs = {
        name: to_long(df, df.columns, value_type=value_type)
        for name, df in tables.items()
    }
    return union_with_label("table_name", long_dfs).withColumnRenamed(
        "variable", "column_name"
    )
