"""File sinks: ordered text output, appendable source tables and load offsets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.fs import exists
from tidemark.session import work_root


def write_lines(lines: DataFrame, path: str, order_col: str = "line_no", line_col: str = "line", single_file: bool = True) -> None:
    """Write lines as text in ``order_col`` order to a new folder ``path``.

    An existing ``path`` is an error: the writer never removes data it did
    not make.

    With ``single_file`` the output is one part file: all tasks sort, and one
    writer, as a single file requires, then copies the sorted parts one after
    another, holding a line at a time. Otherwise part files are written in
    parallel and their name order is the line order.
    """
    ordered = lines.repartitionByRange(order_col).sortWithinPartitions(order_col).select(line_col)
    if single_file:
        work_root(lines.sparkSession)  # where the checkpoint goes
        ordered = ordered.checkpoint().coalesce(1)
    ordered.write.option("lineSep", "\n").mode("errorifexists").text(path)


@dataclass
class AppendTable:
    """A keyed table made of a read-only base plus appended load partitions.

    Each load writes under its own ``_load`` value with dynamic partition
    overwrite, so a load retried after a crash (before its offset was
    recorded) replaces its own rows instead of adding them again. Appended
    rows are read with the table's schema, so a load that added nothing
    reads back as empty rather than failing.
    """

    spark: SparkSession
    path: str
    columns: list[str]
    base: DataFrame | None = None
    schema: StructType | None = None

    def __post_init__(self) -> None:
        if self.schema is None and self.base is not None:
            self.schema = self.base.select(*self.columns).schema

    def append(self, rows: DataFrame, load_id: str) -> None:
        rows = rows.select(*self.columns)
        if self.schema is None:
            self.schema = rows.schema
        (
            rows.withColumn("_load", F.lit(load_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_load").parquet(self.path)
        )

    def _stored(self) -> DataFrame:
        """Every appended row with its ``_load``; empty when nothing was appended."""
        schema = StructType([*self.schema.fields, StructField("_load", StringType())])
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def keys_except(self, key: str, load_id: str) -> DataFrame:
        """Stored keys, leaving out the rows of load ``load_id`` itself."""
        others = self._stored().where(F.col("_load") != F.lit(load_id)).select(key)
        return others if self.base is None else self.base.select(key).unionByName(others)

    def load_rows(self, load_id: str) -> DataFrame:
        """The rows written by one load."""
        return self._stored().where(F.col("_load") == F.lit(load_id)).select(*self.columns)

    def appended(self) -> DataFrame | None:
        """All appended rows, or None before the first append."""
        if self.schema is None or not exists(self.spark, self.path):
            return None
        return self._stored().select(*self.columns)

    def rows(self) -> DataFrame:
        added = self.appended()
        if self.base is None:
            if added is None:
                raise ValueError("empty table without a base")
            return added
        base = self.base.select(*self.columns)
        return base if added is None else base.unionByName(added)


@dataclass
class OffsetStore:
    """Next row to load per input file, recorded after each load.

    Starts from a table of ``(file_name, next_row)``; each recorded value is
    written as its own partition, so recording is atomic per file.
    """

    spark: SparkSession
    path: str
    initial: DataFrame | None = None

    def get(self, file_name: str) -> int:
        if exists(self.spark, self.path):
            row = self.spark.read.parquet(self.path).where(F.col("file_name") == F.lit(file_name)).select("next_row").first()
            if row is not None:
                return int(row[0] or 0)
        if self.initial is not None:
            row = self.initial.where(F.col("file_name") == F.lit(file_name)).select("next_row").first()
            if row is not None and row[0] is not None:
                return int(row[0])
        return 0

    def record(self, file_name: str, next_row: int) -> None:
        df = self.spark.createDataFrame([(int(next_row), file_name)], "next_row bigint, file_name string")
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(self.path)

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select("file_name", "next_row")
