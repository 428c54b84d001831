"""Field splitting and strict type parsing for single-line CSV records.

``from_csv`` needs the number of fields in advance and accepts values such as ``1e3`` or ``5d``.
Auditing landed files requires the actual field count and stricter numeric parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)'

# Accepted format for each type. The first capture group is the value to cast.
_TYPE_PATTERNS = {
    "bigint": r"\A([+-]?\d+)(\.0+)?\z",
    "double": r"\A([+-]?\d+(\.\d+)?)\z",
    "date": r"\A((?!0000)\d{4}-\d\d-\d\d)\z",
    "boolean": r"\A(True|False)\z",
}
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_SCIENTIFIC_PATTERN = r"\A[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"

# Bit flags for a field's detected type, combined across a column with bitwise OR.
_EMPTY = 1
_INTEGER = 2
_DECIMAL = 4
_BOOLEAN = 8
_TEXT = 16


def split_fields(line: Column) -> Column:
    """Split a record into unquoted fields. An unclosed quote extends to the end of the line."""
    unquoted = F.transform(_split_raw_fields(line), _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def field_count(line: Column) -> Column:
    """Return the number of fields in a record."""
    fields = F.when(line.contains('"'), _split_raw_fields(line)).otherwise(
        F.split(line, ",")
    )
    return F.size(fields)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or invalid."""
    type_name = data_type.simpleString()
    if type_name == "string":
        return F.when(text != "", text)
    return F.regexp_extract(text, _TYPE_PATTERNS[type_name], 1).try_cast(type_name)


def field_type_flags(text: Column, exponents: bool = False) -> Column:
    """Return a field's type flag. Aggregate with ``bit_or`` for ``infer_type_from_flags``."""
    decimal_pattern = _SCIENTIFIC_PATTERN if exponents else _TYPE_PATTERNS["double"]
    return (
        F.when(text.isNull() | (text == ""), _EMPTY)
        .when(text.rlike(_INTEGER_PATTERN), _INTEGER)
        .when(text.rlike(decimal_pattern), _DECIMAL)
        .when(text.isin("True", "False"), _BOOLEAN)
        .otherwise(_TEXT)
    )


def overflows_bigint(text: Column) -> Column:
    """Return whether a field is an integer outside the signed 64-bit range."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNull()


def infer_type_from_flags(flags: Column) -> Column:
    """Infer the narrowest type for a column. Integers with missing values become ``double``."""
    numeric_mask = _EMPTY | _INTEGER | _DECIMAL
    return (
        F.when(flags == _INTEGER, "bigint")
        .when(flags.bitwiseOR(numeric_mask) == numeric_mask, "double")
        .when(flags == _BOOLEAN, "boolean")
        .otherwise("string")
    )


def _split_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
