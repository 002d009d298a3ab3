"""Text repair and cleaning functions for dirty exports.

Line repair (``repair_line``) applies five rules in a fixed order: strip
whitespace, unwrap one pair of outer quotes, drop one ``;;;`` suffix,
collapse doubled quotes and turn every comma into a pipe.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.specs import MISSING_TOKENS

# Characters stripped from both ends of a line or field: every Unicode
# White_Space character plus the separators U+001C to U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (``F.trim`` only removes spaces).

    ``btrim`` with an explicit character set only walks in from the two ends.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def unwrap_line(c: Column | str) -> Column:
    """Drop the first and last character when both are a double quote (a lone quote becomes empty).

    Like the other rules this refers to its input more than once; apply it to
    a column, not to a long expression (``tidemark.operators.clean.repair_lines``
    stages the rules one projection at a time).
    """
    c = _col(c)
    return F.when(c.startswith('"') & c.endswith('"'), c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def drop_suffix(c: Column | str, suffix: str = ";;;") -> Column:
    """Drop one trailing ``;;;`` (four semicolons leave one)."""
    c = _col(c)
    return F.when(c.endswith(suffix), c.substr(F.lit(1), F.length(c) - len(suffix))).otherwise(c)


def collapse_quotes(c: Column | str) -> Column:
    """Replace each ``""`` by ``"``, left to right without overlap."""
    return F.replace(_col(c), F.lit('""'), F.lit('"'))


def swap_delimiter(c: Column | str) -> Column:
    """Turn every comma into a pipe, inside quotes too."""
    return F.replace(_col(c), F.lit(","), F.lit("|"))


def repair_line(c: Column | str) -> Column:
    """The five line-repair rules, in their required order."""
    return swap_delimiter(collapse_quotes(drop_suffix(unwrap_line(strip_whitespace(c)))))


def trim_field_quotes(c: Column | str) -> Column:
    """Remove at most one leading and one trailing double quote, independently.

    A lone quote counts as leading and becomes empty.
    """
    c = _col(c)
    start = F.when(c.startswith('"'), F.lit(2)).otherwise(F.lit(1))
    tail = F.when(c.endswith('"') & (F.length(c) >= start), F.lit(1)).otherwise(F.lit(0))
    return c.substr(start, F.length(c) - (start - 1) - tail)


def blank_to_null(c: Column | str) -> Column:
    """Strip whitespace and turn an empty result into NULL."""
    return F.nullif(strip_whitespace(c), F.lit(""))


def missing_to_null(c: Column | str, tokens: list[str] = MISSING_TOKENS) -> Column:
    """NULL for the empty string and the missing-value tokens (exact match, no trim)."""
    c = _col(c)
    return F.when(~c.isin(["", *tokens]), c)


def fold_case_accents(c: Column | str) -> Column:
    """Canonical decomposition, removal of combining marks, then full lower-casing.

    Spark has no Unicode normalisation expression, so this is an Arrow-batched
    pandas UDF. Callers apply it to distinct values only (after a partial
    aggregation), never per input row. The function is built here so it is
    shipped to executors by value and needs no package installed there.
    """

    def fold(value: str) -> str:
        decomposed = unicodedata.normalize("NFD", value)
        return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M")).lower()

    @F.pandas_udf(StringType())
    def fold_batch(values: pd.Series) -> pd.Series:
        return values.map(fold, na_action="ignore")

    return fold_batch(_col(c))
