"""Column-set cleaning for loaded files: index columns, headers, conforming, rejects."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import (
    blank_to_null,
    collapse_quotes,
    drop_suffix,
    missing_to_null,
    strip_whitespace,
    swap_delimiter,
    trim_field_quotes,
    unwrap_line,
)

_INDEX_COLUMN = re.compile(r"^(Unnamed.*|_c[0-9]+)$")


def index_columns(columns: list[str]) -> list[str]:
    """Names of stale index columns: 'Unnamed…' (case-sensitive) or '_c' plus digits."""
    return [name for name in columns if _INDEX_COLUMN.match(name)]


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop stale index columns, keeping every other column and row as is."""
    return df.drop(*index_columns(df.columns))


def normalize_header(df: DataFrame) -> DataFrame:
    """Remove all trailing ';' from every column name."""
    return df.toDF(*[name.rstrip(";") for name in df.columns])


def conform_columns(df: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Select ``names`` in order; absent ones become NULL text, extra ones are dropped."""
    present = set(df.columns)
    keep = keep or []
    columns = [F.col(n) if n in present else F.lit(None).cast("string").alias(n) for n in names]
    return df.select(*[F.col(k) for k in keep], *columns)


def repair_lines(df: DataFrame, column: str = "line") -> DataFrame:
    """Apply the five line-repair rules to ``column``, one projection per rule.

    Each rule refers to its input more than once; giving every rule its own
    projection (which Catalyst keeps, since collapsing would repeat the
    work) evaluates each step once per line.
    """
    steps = [strip_whitespace, unwrap_line, drop_suffix, lambda c: swap_delimiter(collapse_quotes(c))]
    for step in steps:
        df = df.withColumn(column, step(F.col(column)))
    return df


def clean_fields(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per field: drop one outer quote at each end, strip whitespace, blank to NULL."""
    present = [c for c in columns if c in df.columns]
    unquoted = df.withColumns({c: trim_field_quotes(F.col(c)) for c in present})
    return unquoted.withColumns({c: blank_to_null(F.col(c)) for c in present})


def nullify_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing-value tokens and empty strings become NULL in ``columns``."""
    return df.withColumns({c: missing_to_null(F.col(c)) for c in columns if c in df.columns})


def check_header(columns: list[str], allowed: list[str]) -> None:
    """Refuse a file whose column names are not columns of the target table."""
    unknown = [c for c in columns if c not in set(allowed)]
    if unknown:
        raise ValueError(f"columns not in the target table: {unknown}")


def reject_reason(rules: list[tuple[str, Column]]) -> Column:
    """The first rule whose condition holds names the reason; NULL means accepted."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def split_rejects(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add ``reason`` and ``accepted``; accepted plus rejected rows equal the input."""
    return df.withColumn("reason", reject_reason(rules)).withColumn("accepted", F.col("reason").isNull())
