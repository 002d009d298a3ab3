"""Readers for the project's Parquet tables and snapshot selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def snapshot_bound(df: DataFrame, which: str = "latest", column: str = "snapshot_at"):
    """The latest (or earliest) snapshot time, a single scalar."""
    agg = F.max(column) if which == "latest" else F.min(column)
    return df.agg(agg.alias("t")).first()["t"]


def at_snapshot(df: DataFrame, which: str = "latest", column: str = "snapshot_at") -> DataFrame:
    """Rows of one snapshot of a snapshotted table.

    The bound is resolved first as a literal, so the filter reaches the
    Parquet scan (and prunes partitions when the table is partitioned by it).
    """
    bound = snapshot_bound(df, which, column)
    return df.where(F.col(column) == F.lit(bound))
