"""Column expressions and naming helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression, returning 0 for null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside an array function's lambda for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, overwriting any columns with the same names."""
    name = unique_column_name(df, "record")
    struct_df = df.withColumn(name, struct)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )
