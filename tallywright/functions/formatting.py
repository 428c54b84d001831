"""Display formatting for numbers, with half-even rounding and locale-independent separators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cast to decimal so that 2.675 rounds as an exact tie. As a double it is slightly below 2.675.
_DECIMAL_TYPE = "decimal(38, 10)"


def number(value: Column, decimals: int = 0) -> Column:
    """Format a number with thousands separators, e.g. ``1,075``."""
    return F.format_number(value.cast(_DECIMAL_TYPE), decimals)


def format_gbp(amount: Column, decimals: int = 0) -> Column:
    """Format an amount as GBP, e.g. ``£12,480`` or ``£1,204.50``."""
    return F.concat(F.lit("£"), number(amount, decimals))


def format_percent(fraction: Column, decimals: int = 1) -> Column:
    """Format a fraction as a percentage, e.g. 0.31 as ``31.0%``."""
    return F.concat(number(fraction * 100, decimals), F.lit("%"))


def format_title(name: Column) -> Column:
    """Convert snake case to title case, e.g. ``total_revenue`` to ``Total Revenue``."""
    return F.initcap(F.translate(name, "_", " "))


def format_with_p_value(name: Column | str, p_value: Column) -> Column:
    """Append a p-value to a name, e.g. ``plan (p = 0.00312)``."""
    return F.format_string("%s (p = %s)", name, number(p_value, 5))
