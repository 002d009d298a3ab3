"""Table-level constraint checks: primary keys and column widths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or repeated, with their row counts.

    A partial count per key runs before the shuffle, so a hot key costs one
    row per task.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1))


def width_violations(df: DataFrame, widths: dict[str, int], id_cols: list[str]) -> DataFrame:
    """One row per row and column whose non-NULL value is longer than its width.

    Length counts characters, not bytes.
    """
    candidates = F.array(*[
        F.when(F.char_length(F.col(c)) > w, F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).alias("length")))
        for c, w in widths.items()
    ])
    found = F.filter(candidates, lambda x: x.isNotNull())
    return df.select(*id_cols, F.explode(found).alias("_v")).select(*id_cols, "_v.column_name", "_v.length")


def too_wide_columns(widths: dict[str, int]) -> Column:
    """Names of the too-wide columns of a row, sorted and joined with ',' (NULL if none)."""
    names = [F.when(F.char_length(F.col(c)) > w, F.lit(c)) for c, w in sorted(widths.items())]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))
