"""Keyed selection: first-wins and latest-wins per key.

Both are partial aggregations (``min_by``/``max_by``): every task reduces
its share of a key to one candidate before the shuffle, so a hot key costs
one row per task on the wire instead of all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Joins may broadcast up to this many keyed rows, a few megabytes of text.
BROADCAST_ROWS = 20_000


def joined_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` as the right side of a join: shuffled unless its ``rows``, or a bound of them, are few.

    Left alone, Spark judges by the size of compressed files or cached columns,
    which the rows outgrow many times, and gathers them all in the driver.
    """
    return df if rows <= BROADCAST_ROWS else df.hint("merge")


def _pick(df: DataFrame, key_cols: list[str], order_cols: list[str], value_cols: list[str] | None, largest: bool) -> DataFrame:
    value_cols = value_cols if value_cols is not None else [c for c in df.columns if c not in key_cols]
    chooser = F.max_by if largest else F.min_by
    picked = chooser(F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in order_cols]))
    return df.groupBy(*key_cols).agg(picked.alias("_row")).select(*key_cols, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def first_by(df: DataFrame, key_cols: list[str], order_cols: list[str], value_cols: list[str] | None = None) -> DataFrame:
    """One row per key: the row that comes first in ``order_cols`` order."""
    return _pick(df, key_cols, order_cols, value_cols, largest=False)


def last_by(df: DataFrame, key_cols: list[str], order_cols: list[str], value_cols: list[str] | None = None) -> DataFrame:
    """One row per key: the row that comes last in ``order_cols`` order."""
    return _pick(df, key_cols, order_cols, value_cols, largest=True)


def insert_if_absent(incoming: DataFrame, stored_keys: DataFrame, key: str, order_cols: list[str], value_cols: list[str] | None = None) -> DataFrame:
    """Rows to insert under first-wins: stored rows beat incoming rows, earlier incoming rows beat later ones.

    NULL keys are never inserted. Only the key column of the stored table is
    read, and the anti join runs on it alone.
    """
    incoming = incoming.where(F.col(key).isNotNull())
    candidates = first_by(incoming, [key], order_cols, value_cols)
    # The stored keys are first narrowed to the incoming ones; the incoming
    # key set is a cheap hash aggregate, so the full rows are chosen only once.
    return candidates.join(stored_matching(stored_keys, incoming, key), key, "left_anti")


def stored_matching(stored_keys: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Stored keys that also occur among the keys of ``candidates``."""
    stored = stored_keys.select(key).where(F.col(key).isNotNull())
    return stored.join(candidates.select(key).distinct(), key, "left_semi")
