"""Shared helpers for operators over tables of long texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import prepare
from tidemark.sources.tables import read_table

# Python workers get this many bytes of rows at a time, however long the texts are.
BATCH_BYTES = 16 << 20


def text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table and bound what a Python worker receives at a time."""
    bound_batches(spark)
    return read_table(spark, tables_dir, name)


def bound_batches(spark: SparkSession) -> None:
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to every Arrow batch; it returns the new columns by name, in the schema's order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(fn(batch))

    return df.mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of a string column in UTF-8, null as empty."""
    return [b"" if text is None else text for text in column.cast(pa.binary()).to_pylist()]


def hash_share(id_col: str, share: float) -> Column:
    """Whether a row falls into a share of all rows, by the full range of its id's hash, so that tiny shares work too."""
    return F.xxhash64(id_col) <= F.lit(min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63)))


def without(docs: DataFrame, removed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id isn't in ``removed``; rows with a null id stay.

    The join is the same at every size: ``removed`` grows with ``docs``, so
    broadcasting it would only work for small tables.
    """
    ids = removed.select(F.col(id_col).alias("_removed_id")).distinct()
    return docs.join(ids.hint("merge"), docs[id_col] == ids["_removed_id"], "left_anti")
