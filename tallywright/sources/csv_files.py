"""Read and write CSV with a header row, comma delimiters and quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallywright.functions.csv_fields import (
    field_type_flags,
    overflows_bigint,
    parse_field,
    infer_type_from_flags,
)
from tallywright.sources.schemas import SchemaError, TableSpec

_DIALECT = {
    "header": True,
    "escape": '"',
    # With this option's default value, the reader drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, overwriting ``path``. Nulls and empty strings become empty fields."""
    df.write.csv(path, mode="overwrite", emptyValue="", **_DIALECT)


def read_csv(
    spark: SparkSession, path: str, table: TableSpec, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory with the table's schema, matching columns by header name.

    Malformed values and missing required non-string values fail the read instead of becoming
    null. Integers may be formatted like ``2.0``, and ``NaN`` is treated as null.
    Multiline fields must be enabled by the table spec or by ``multi_line``, because multiline
    files are not splittable and are each read by a single task.
    """
    options = _read_options(multi_line or table.multi_line)
    header = spark.read.csv(path, **options).columns
    names = [table.header_aliases.get(raw, raw) for raw in header]
    missing_cols = [
        name for name in table.columns if name not in (*names, *table.defaults)
    ]
    if missing_cols:
        raise SchemaError(
            f"{table.name}: {path} lacks the columns {', '.join(missing_cols)}"
        )

    read_types = {f.name: f.dataType for f in table.schema if f.dataType != LongType()}
    schema = StructType(
        [
            StructField(raw, read_types.get(name, StringType()))
            for raw, name in zip(header, names)
        ]
    )
    raw_df = spark.read.csv(path, schema, **options).toDF(*names)
    defaults = {
        name: F.lit(value)
        for name, value in table.defaults.items()
        if name not in names
    }
    typed_cols = [
        _enforce_nullability(field, _cast_to_declared_type(field)).alias(field.name)
        for field in table.schema
    ]
    return raw_df.withColumns(defaults).select(typed_cols)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    dates: tuple[str, ...] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, inferring the schema from all rows.

    Only columns listed in ``dates`` are cast to date, so date-like IDs remain strings. Columns with
    integers that overflow 64 bits also remain strings to avoid losing precision.
    """
    raw_df = spark.read.csv(path, **_read_options(multi_line))
    columns = {name: F.col(f"`{name.replace('`', '``')}`") for name in raw_df.columns}
    inferred_types = raw_df.agg(*map(_infer_lossless_type, columns.values())).first()
    return raw_df.select(
        [
            column.cast("date" if name in dates else type_name).alias(name)
            for (name, column), type_name in zip(columns.items(), inferred_types)
        ]
    )


def _read_options(multi_line: bool) -> dict[str, object]:
    return {
        **_DIALECT,
        "multiLine": multi_line,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }


def _infer_lossless_type(column: Column) -> Column:
    narrowest_type = infer_type_from_flags(
        F.bit_or(field_type_flags(column, exponents=True))
    )
    return F.when(F.bool_or(overflows_bigint(column)), "string").otherwise(
        narrowest_type
    )


def _enforce_nullability(field: StructField, value: Column) -> Column:
    return (
        value
        if field.nullable
        else F.coalesce(value, F.raise_error(f"{field.name} is empty"))
    )


def _cast_to_declared_type(field: StructField) -> Column:
    """Apply the conversions that Spark's CSV reader options do not support."""
    value = F.col(field.name)
    if field.dataType == StringType() and not field.nullable:
        return F.coalesce(value, F.lit(""))
    if field.dataType == DoubleType():
        return F.nanvl(value, F.lit(None))
    if field.dataType == LongType():
        text = value.cast("string")
        parse_error = F.raise_error(
            F.concat(F.lit(f"{field.name} is not a whole number: "), text)
        )
        return F.when(
            text.isNotNull(), F.coalesce(parse_field(text, LongType()), parse_error)
        )
    return value
