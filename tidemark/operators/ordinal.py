"""Distributed ordinals: dense 0, 1, 2, ... positions within groups.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` puts each group in
one task, so a hot group (a third of all rows) lands on one executor and a
group-less window on a single task. Instead the rows are range-sorted by
``(g, o)`` across all tasks, each task numbers its own slice, and a small
table of per-slice counts supplies the running offset of every slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import new_run_dir

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1

# A table of slices or file blocks has fixed-width rows; up to this many are broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join, broadcasting ``small`` only when a count proves it is small."""
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder under the shared work folder and read it back.

    This cuts the lineage like ``checkpoint()`` but stores columnar,
    splittable files, which later scans can prune and push filters into.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_index(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    name: str = "index",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group, in order.

    ``order_cols`` should make the order total; ties are broken arbitrarily but
    once, because the numbered rows are written out before the slice counts
    are taken, so a recomputed task cannot renumber them.
    """
    sort_cols = [*group_cols, *order_cols]
    ranged = df.repartitionByRange(num_partitions, *sort_cols) if num_partitions else df.repartitionByRange(*sort_cols)
    stamped = ranged.sortWithinPartitions(*sort_cols).withColumn("_mid", F.monotonically_increasing_id())
    # Materialise the numbered rows as Parquet in the shared work folder: a
    # recomputed task could otherwise number its rows differently.
    stamped = materialize(stamped, "ordinal")
    stamped = stamped.withColumn("_slice", F.shiftrightunsigned("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    )
    slices = stamped.groupBy("_slice", *group_cols).agg(F.min("_local").alias("_start"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    joined = join_small(stamped, slices, ["_slice", *group_cols]) if group_cols else join_small(stamped, slices, ["_slice"])
    position = F.col("_base") + F.col("_local") - F.col("_start")
    return joined.withColumn(name, position).drop("_mid", "_slice", "_local", "_start", "_base")
