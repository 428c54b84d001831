"""Column expressions for mapping labels to other labels, flags and numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def map_values(column: str, mapping: Mapping) -> Column:
    """Look up a column's values in ``mapping``, returning null for unmapped values."""
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return (
        F.try_element_at(F.create_map(*entries), F.col(column))
        if entries
        else F.lit(None)
    )


def resolve_aliases(column: str, aliases: Mapping[str, str]) -> Column:
    """Replace values that exactly match an alias and leave all others unchanged."""
    return F.coalesce(map_values(column, aliases), column)


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
