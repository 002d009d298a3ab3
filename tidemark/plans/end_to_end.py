"""Whole paths: export file to serving table, for postings and for tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import capture
from tidemark.plans.changes import encoded_records
from tidemark.plans.ingest import load_postings, load_tracking, postings_table, tracking_table
from tidemark.plans.serving import serve_stream, serving_table
from tidemark.plans import job
from tidemark.session import new_run_dir
from tidemark.sinks.files import OffsetStore
from tidemark.sinks.log import publish
from tidemark.sources.tables import read_table
from tidemark.specs import POSTINGS, TRACKING


@job
def jobs_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export into the source table, snapshot capture into a log, then first-wins serving."""
    run = new_run_dir(spark, "jobs_end_to_end")
    offsets = OffsetStore(spark, f"{run}/offsets", initial=read_table(spark, tables_dir, "load_offsets"))
    source = postings_table(spark, tables_dir, run)
    load_postings(spark, read_table(spark, tables_dir, "posting_export"), source, offsets, f"{run}/load_rejects")
    events = capture.snapshot_events(source.rows(), POSTINGS)
    publish(encoded_records(events, POSTINGS).select("topic", "key", "value"), f"{run}/log")
    table = serving_table(spark, tables_dir, run, POSTINGS, with_base=True)
    serve_stream(spark, f"{run}/log", table, f"{run}/checkpoint")
    return table.rows()


@job
def tracking_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair and load the tracking export, capture the source table into a log, then serve it."""
    run = new_run_dir(spark, "tracking_end_to_end")
    offsets = OffsetStore(spark, f"{run}/offsets", initial=read_table(spark, tables_dir, "load_offsets"))
    source = tracking_table(spark, tables_dir, run)
    load_tracking(spark, read_table(spark, tables_dir, "tracking_lines"), source, offsets)
    events = capture.snapshot_events(source.rows(), TRACKING)
    publish(encoded_records(events, TRACKING).select("topic", "key", "value"), f"{run}/log")
    table = serving_table(spark, tables_dir, run, TRACKING, with_base=False)
    serve_stream(spark, f"{run}/log", table, f"{run}/checkpoint")
    return table.rows().where(F.col("uuid").isNotNull())
