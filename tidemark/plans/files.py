"""File-level jobs: exports written as files and read back by the readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.clean import drop_index_columns
from tidemark.plans import job
from tidemark.plans.ingest import repaired_lines
from tidemark.session import new_run_dir
from tidemark.sinks.files import write_lines
from tidemark.sources.changes import CHANGE_LOG_SCHEMA, stream_change_log
from tidemark.sources.lines import scan_csv as read_csv
from tidemark.sources.lines import scan_text as read_text
from tidemark.sources.tables import read_table
from tidemark.specs import POSTING_FILE_COLUMNS
from tidemark.streaming.serving import read_batch_partitions, run_to_end, write_batch_partition, writer_id


# Written for NULL so that NULL and the empty string stay apart in the file.
NULL_MARK = "\u0000"


@job
def scan_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw tracking export as a text file, read back as numbered lines in file order."""
    path = f"{new_run_dir(spark, 'scan_text')}/tracking.csv"
    write_lines(read_table(spark, tables_dir, "tracking_lines"), path, single_file=False)
    return read_text(spark, path)


@job
def sink_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired tracking lines written as ordered text files, read back with their line numbers."""
    path = f"{new_run_dir(spark, 'sink_text')}/tracking_clean.csv"
    write_lines(repaired_lines(read_table(spark, tables_dir, "tracking_lines")), path, single_file=False)
    return read_text(spark, path)


@job
def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings export written as standard quoted CSV with a header and read back as text columns."""
    path = f"{new_run_dir(spark, 'scan_csv')}/search.csv"
    export = read_table(spark, tables_dir, "posting_export")
    (
        export.select("row_no", *[c for c in export.columns if c != "row_no"])
        .write.option("header", True).option("escape", '"').option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_MARK).mode("errorifexists").csv(path)
    )
    table = drop_index_columns(read_csv(spark, path))
    return table.select(F.col("row_no").cast("bigint").alias("row_no"), *POSTING_FILE_COLUMNS)


@job
def scan_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log read as a stream from its earliest record, as delivered to a sink."""
    run = new_run_dir(spark, "scan_change_stream")
    out = f"{run}/records"
    checkpoint = f"{run}/checkpoint"
    writer = writer_id(checkpoint)

    def keep(batch: DataFrame, batch_id: int) -> None:
        # Each batch replaces only its own partition, so a retried batch is not stored twice.
        write_batch_partition(batch, out, writer, batch_id)

    run_to_end(stream_change_log(spark, f"{tables_dir.rstrip('/')}/change_log.parquet"), keep, checkpoint)
    return read_batch_partitions(spark, out, CHANGE_LOG_SCHEMA).drop("_writer", "_batch")
