"""Lenient numeric casts for text columns.

Text that, trimmed of spaces, reads as a plain decimal or scientific number
becomes a number; anything else ('negotiable', '1,000', '', 'NaN', '12f')
becomes NULL instead of failing the job. The pattern gate keeps the result
independent of the engine's own cast quirks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific number with an optional sign, such as 12, -1.5, .5, 1e3.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?(?![\s\S])"


def _trim_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^ +| +\z", "")


def _lenient(c: Column | str, type_name: str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    text = _trim_spaces(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(type_name))


def lenient_float(c: Column | str) -> Column:
    """Nearest 32-bit float of numeric text, else NULL (16777217 gives 16777216)."""
    return _lenient(c, "float")


def lenient_double(c: Column | str) -> Column:
    """Nearest double of numeric text, else NULL."""
    return _lenient(c, "double")


def lenient_decimal(c: Column | str, type_name: str = "decimal(38, 12)") -> Column:
    """Exact decimal of numeric text, else NULL; for sums of money."""
    return _lenient(c, type_name)
