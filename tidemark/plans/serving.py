"""Serving jobs: change streams into the postings and tracking serving tables."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import lenient_float
from tidemark.functions.times import parse_event_time
from tidemark.operators.decode import accepted_rows, parsed_changes, rejected_rows
from tidemark.operators.keyed import last_by
from tidemark.operators.ordinal import materialize
from tidemark.operators.tracking import event_type
from tidemark.plans import job
from tidemark.session import new_run_dir
from tidemark.sinks.jdbc import Database, embedded_database
from tidemark.sources.changes import read_change_log, stream_change_log
from tidemark.sources.tables import at_snapshot, read_table
from tidemark.specs import POSTINGS, TRACKING, EntitySpec
from tidemark.streaming.activity import ActivityTable
from tidemark.streaming.database import DatabaseTable, database_writer
from tidemark.streaming.serving import (
    InterruptedRun,
    ServingTable,
    batch_writer,
    read_batch_partitions,
    run_to_end,
    write_batch_partition,
    writer_id,
)

# Streams read at most this many files of a log per micro-batch.
FILES_PER_TRIGGER = 8
LATE_DATA_THRESHOLD = "10 minutes"


def _log_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/change_log.parquet"


def serve_stream(spark: SparkSession, log: str | DataFrame, table: ServingTable, checkpoint: str, mode: str = "first_wins",
                 count_column: str | None = None, stop_after_batch: int | None = None, files_per_trigger: int | None = None) -> None:
    """Serve a change stream into ``table`` until everything available now is read.

    ``log`` is a change-log folder or file, read as a file stream from its
    earliest record, or a streaming DataFrame with the broker's record
    columns (for example ``tidemark.sources.changes.stream_kafka``).
    """
    stream = log if isinstance(log, DataFrame) else stream_change_log(spark, log, files_per_trigger)
    writer = batch_writer(table, checkpoint, mode=mode, count_column=count_column, stop_after_batch=stop_after_batch)
    run_to_end(stream, writer, checkpoint)


def serving_table(spark: SparkSession, tables_dir: str, run: str, spec: EntitySpec, with_base: bool) -> ServingTable:
    base = read_table(spark, tables_dir, "served_jobs") if with_base else None
    return ServingTable(spark, f"{run}/{spec.table}", spec, base=base)


@job
def serve_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream posting change events into the serving table (first accepted version wins)."""
    run = new_run_dir(spark, "serve_jobs")
    table = serving_table(spark, tables_dir, run, POSTINGS, with_base=True)
    serve_stream(spark, _log_path(tables_dir), table, f"{run}/checkpoint", count_column="minor_category")
    return table.rows()


@job
def served_jobs_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch of the posting stream, how far its writes lag behind the changes in the source database."""
    run = new_run_dir(spark, "served_jobs_freshness")
    table = serving_table(spark, tables_dir, run, POSTINGS, with_base=True)
    serve_stream(spark, _log_path(tables_dir), table, f"{run}/checkpoint")
    return table.freshness()


@job
def serve_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream tracking change events into an empty tracking serving table."""
    run = new_run_dir(spark, "serve_tracking")
    table = serving_table(spark, tables_dir, run, TRACKING, with_base=False)
    serve_stream(spark, _log_path(tables_dir), table, f"{run}/checkpoint")
    return table.rows()


def serve_with_restart(spark: SparkSession, log: str, table: ServingTable, checkpoint: str, stop_after_batch: int = 0) -> bool:
    """Serve a log, stop right after a batch is written and before it commits, then start again from the checkpoint.

    Returns whether the first run was in fact interrupted.
    """
    interrupted = False
    try:
        serve_stream(spark, log, table, checkpoint, stop_after_batch=stop_after_batch, files_per_trigger=FILES_PER_TRIGGER)
    except Exception as err:
        if InterruptedRun.__name__ not in str(err):
            raise
        interrupted = True
    serve_stream(spark, log, table, checkpoint, files_per_trigger=FILES_PER_TRIGGER)
    return interrupted


@job
def serve_jobs_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the posting stream after a written but uncommitted batch, then restart from its checkpoint."""
    run = new_run_dir(spark, "serve_jobs_restart")
    table = serving_table(spark, tables_dir, run, POSTINGS, with_base=True)
    serve_with_restart(spark, _log_path(tables_dir), table, f"{run}/checkpoint")
    return table.rows()


@job
def serve_changes_db(spark: SparkSession, tables_dir: str, database: Database | None = None) -> DataFrame:
    """Stream posting and tracking changes into the tables of a serving database; the postings read back.

    One pass over the log fills both tables. Without a database an embedded in-process one is used.
    """
    run = new_run_dir(spark, "serve_changes_db")
    with nullcontext(database) if database else embedded_database(spark) as target:
        postings, events = (DatabaseTable(spark, target, spec) for spec in (POSTINGS, TRACKING))
        postings.load(read_table(spark, tables_dir, "served_jobs"))
        checkpoint = f"{run}/checkpoint"
        run_to_end(stream_change_log(spark, _log_path(tables_dir)), database_writer([postings, events], f"{run}/rejects", checkpoint), checkpoint)
        return materialize(postings.rows(), "served-postings")


@job
def resync_serving_db(spark: SparkSession, tables_dir: str, database: Database | None = None) -> DataFrame:
    """Bring the postings table of the serving database in line with the current source table.

    The stream never applies updates or deletes; this does. Source rows too
    wide for the table are quarantined with a reason and leave its row alone.
    """
    run = new_run_dir(spark, "resync_serving_db")
    source = at_snapshot(read_table(spark, tables_dir, "posting_snapshots"), "latest")
    columns = [lenient_float(c).alias(c) if c in POSTINGS.float_columns else F.col(c) for c in POSTINGS.serving_columns]
    typed = source.select(*columns)
    rejected_rows(typed, POSTINGS).select("job_id", "reason").write.mode("errorifexists").parquet(f"{run}/rejects")
    with nullcontext(database) if database else embedded_database(spark) as target:
        postings = DatabaseTable(spark, target, POSTINGS)
        postings.load(read_table(spark, tables_dir, "served_jobs"))
        postings.resync(accepted_rows(typed, POSTINGS), source.select("job_id"))
        return materialize(postings.rows(), "resynced-postings")


@job
def serve_tracking_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the tracking log, then replay it with a fresh checkpoint into the same table."""
    run = new_run_dir(spark, "serve_tracking_replay")
    table = serving_table(spark, tables_dir, run, TRACKING, with_base=False)
    serve_stream(spark, _log_path(tables_dir), table, f"{run}/checkpoint-1")
    serve_stream(spark, _log_path(tables_dir), table, f"{run}/checkpoint-2")
    return table.rows()


@job
def serve_jobs_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the posting stream refused for exceeding serving widths."""
    run = new_run_dir(spark, "serve_jobs_rejects")
    table = serving_table(spark, tables_dir, run, POSTINGS, with_base=True)
    serve_stream(spark, _log_path(tables_dir), table, f"{run}/checkpoint")
    return table.rejects().where(F.col("job_id").isNotNull()).select("partition", "offset", "job_id", "reason")


@job
def serve_jobs_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the posting serving job over the whole change log."""
    run = new_run_dir(spark, "serve_jobs_batch")
    table = serving_table(spark, tables_dir, run, POSTINGS, with_base=True)
    log = read_change_log(spark, _log_path(tables_dir))
    table.write_first_wins(log, writer=writer_id(run), batch=0)
    return table.rows()


@job
def stream_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows seen, written and rejected per non-empty batch of both serving streams."""
    run = new_run_dir(spark, "stream_batch_metrics")
    out = None
    for spec, with_base in ((POSTINGS, True), (TRACKING, False)):
        table = serving_table(spark, tables_dir, run, spec, with_base)
        serve_stream(spark, _log_path(tables_dir), table, f"{run}/checkpoint-{spec.table}", files_per_trigger=FILES_PER_TRIGGER)
        metrics = table.metrics().select(F.lit(spec.table).alias("table_name"), "batch_id", "rows_seen", "rows_written", "rows_rejected", "written_at")
        out = metrics if out is None else out.unionByName(metrics)
    return out


@job
def jobs_dashboard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minor-category counts kept up to date as the posting stream writes each batch."""
    run = new_run_dir(spark, "jobs_dashboard_stream")
    table = serving_table(spark, tables_dir, run, POSTINGS, with_base=True)
    serve_stream(spark, _log_path(tables_dir), table, f"{run}/checkpoint", count_column="minor_category")
    return table.category_counts("minor_category")


@job
def live_posting_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every served posting with its clicks, conversions and applications, kept live from both change streams."""
    run = new_run_dir(spark, "live_posting_activity")
    postings, events = (serving_table(spark, tables_dir, run, spec, with_base=spec is POSTINGS) for spec in (POSTINGS, TRACKING))
    activity, checkpoint = ActivityTable(f"{run}/activity", postings, events), f"{run}/checkpoint"
    run_to_end(stream_change_log(spark, _log_path(tables_dir), FILES_PER_TRIGGER), activity.writer(checkpoint), checkpoint)
    return activity.rows()


@job
def upsert_jobs_latest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming latest-wins merge of posting changes into the serving table."""
    run = new_run_dir(spark, "upsert_jobs_latest_stream")
    table = serving_table(spark, tables_dir, run, POSTINGS, with_base=True)
    serve_stream(spark, _log_path(tables_dir), table, f"{run}/checkpoint", mode="latest", files_per_trigger=FILES_PER_TRIGGER)
    return table.latest_rows()


@job
def events_per_minute_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking events per minute of event time, streamed with a watermark.

    Counts run in update mode: each batch writes the minutes it changed
    (under its own batch partition, so a retried batch replaces itself),
    and the result keeps each minute's latest count. Once the watermark
    (the latest event time seen minus ``LATE_DATA_THRESHOLD``) passes a
    minute, its state is dropped and rows arriving later for it are ignored.
    """
    run = new_run_dir(spark, "events_per_minute_stream")
    stream = stream_change_log(spark, _log_path(tables_dir), FILES_PER_TRIGGER)
    parsed = parsed_changes(stream, TRACKING).where(F.col("after").isNotNull() & F.col("after.uuid").isNotNull())
    timed = parsed.select(
        "partition", "offset",
        parse_event_time(F.col("after.ts")).cast("timestamp").alias("event_time"),
        event_type(F.col("after.custom_track")).alias("event_type"),
    ).where(F.col("event_time").isNotNull())
    # Redelivered copies of a record share its event time, so they are dropped
    # within the same watermark that bounds the counting state.
    unique = timed.withWatermark("event_time", LATE_DATA_THRESHOLD).dropDuplicatesWithinWatermark(["partition", "offset"])
    counts = unique.groupBy(F.window("event_time", "1 minute"), "event_type").agg(
        F.count("*").alias("events")
    )
    updates = counts.select(F.col("window.start").cast("timestamp_ntz").alias("minute"), "event_type", "events")
    out = f"{run}/minutes"
    checkpoint = f"{run}/checkpoint"
    writer = writer_id(checkpoint)

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out, writer, batch_id)

    query = updates.writeStream.outputMode("update").foreachBatch(write_updates).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    written = read_batch_partitions(spark, out, "minute timestamp_ntz, event_type string, events bigint")
    latest = last_by(written, ["minute", "event_type"], ["_batch"], ["events"])
    return latest.select("minute", "event_type", "events")
