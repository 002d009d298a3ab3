"""Capturing, publishing, decoding and maintaining change logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import key_value
from tidemark.operators import capture, changelog, decode, history
from tidemark.operators.keyed import first_by
from tidemark.operators.ordinal import materialize
from tidemark.operators.postings import category_dashboard
from tidemark.operators.tracing import persons_records
from tidemark.plans import job
from tidemark.session import new_run_dir
from tidemark.sinks.log import AppendedLog, publish
from tidemark.sources.tables import at_snapshot, read_table
from tidemark.specs import POSTINGS, SOURCE_SCHEMA, TOPIC_PREFIX, TRACKING, EntitySpec
from tidemark.streaming.serving import ServingTable, writer_id

# The person whose data is erased unless another is named.
ERASED_USER = "1-5f0c1a9e"
# The as-of time of the posting state query.
AS_OF = dt.datetime(2026, 11, 10, 0, 0, 0)


def _snapshots(spark: SparkSession, tables_dir: str, which: str) -> DataFrame:
    return at_snapshot(read_table(spark, tables_dir, "posting_snapshots"), which).select(*POSTINGS.source_columns)


def _change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_log")


def posting_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capture.capture_changes(_snapshots(spark, tables_dir, "earliest"), _snapshots(spark, tables_dir, "latest"), POSTINGS)


def encoded_records(changes: DataFrame, spec: EntitySpec, keep: list[str] | None = None) -> DataFrame:
    """Encoded change rows with their topic."""
    return capture.encode_changes(changes, spec, keep=keep).withColumn("topic", F.lit(spec.topic))


# -- capture and publish -------------------------------------------------------------------


@job
def snapshot_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row of the current postings source table as one 'r' event."""
    return capture.snapshot_events(_snapshots(spark, tables_dir, "latest"), POSTINGS)


@job
def capture_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net inserts, updates and deletes between the two postings snapshots."""
    return posting_changes(spark, tables_dir)


@job
def encode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting changes as message key and JSON change envelope."""
    return capture.encode_changes(posting_changes(spark, tables_dir), POSTINGS)


@job
def route_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot events of both source tables with their topic names."""
    postings = _snapshots(spark, tables_dir, "latest").select(F.col("job_id").alias("row_key"))
    tracking = read_table(spark, tables_dir, "tracking_store").select(F.col("uuid").alias("row_key"))
    include = [f"{SOURCE_SCHEMA}.{TRACKING.table}", f"{SOURCE_SCHEMA}.{POSTINGS.table}"]
    return capture.route_topics({POSTINGS.table: postings, TRACKING.table: tracking}, include, TOPIC_PREFIX, SOURCE_SCHEMA)


@job
def publish_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded posting changes written to an offset-numbered log and read back."""
    records = encoded_records(posting_changes(spark, tables_dir), POSTINGS).select("topic", "key", "value")
    return publish(records, f"{new_run_dir(spark, 'publish_changes')}/log").select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )


@job
def append_to_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New posting changes appended to the existing change log, continuing its offsets; the appended records."""
    log = AppendedLog(spark, f"{new_run_dir(spark, 'append_to_change_log')}/log", _change_log(spark, tables_dir))
    records = encoded_records(posting_changes(spark, tables_dir), POSTINGS).select("topic", "key", "value")
    added = log.append(records, run="postings", key_name=POSTINGS.key)
    return added.select(key_value("key", POSTINGS.key).alias(POSTINGS.key), "key", "value", "topic", "partition", "offset", "timestamp")


@job
def publish_tracking_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tracking source row published as a snapshot event."""
    store = read_table(spark, tables_dir, "tracking_store")
    events = capture.snapshot_events(store.select(*TRACKING.source_columns), TRACKING)
    records = encoded_records(events, TRACKING).select("topic", "key", "value")
    return publish(records, f"{new_run_dir(spark, 'publish_tracking_snapshot')}/log").select(
        "key", "value", "topic", "partition", "offset"
    )


def posting_history_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot events of the old postings, then the net changes to the new ones."""
    old = capture.snapshot_events(_snapshots(spark, tables_dir, "earliest"), POSTINGS).withColumn("_phase", F.lit(0))
    changes = posting_changes(spark, tables_dir).withColumn("_phase", F.lit(1))
    return encoded_records(old.unionByName(changes), POSTINGS, keep=["_phase"]).select("topic", "key", "value", "_phase")


@job
def publish_posting_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings' change history as one log: snapshot events first, then changes."""
    records = posting_history_records(spark, tables_dir)
    return publish(records, f"{new_run_dir(spark, 'publish_posting_changes')}/log", order=["_phase", "key", F.xxhash64("value")]).select(
        "key", "value", "topic", "partition", "offset"
    )


# -- change-log maintenance -------------------------------------------------------------------


@job
def compact_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest record per key, tombstoned keys removed."""
    return changelog.compact(_change_log(spark, tables_dir))


@job
def change_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, redeliveries, tombstones, malformed values and ops per topic partition."""
    return changelog.profile(_change_log(spark, tables_dir))


@job
def change_log_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return changelog.offset_gaps(_change_log(spark, tables_dir))


@job
def quarantine_bad_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that yield no row and are not deletes, with the reason; written as a table."""
    rejects = decode.quarantine_reasons(_change_log(spark, tables_dir), [POSTINGS, TRACKING])
    path = f"{new_run_dir(spark, 'quarantine')}/rejects"
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


@job
def erase_user(spark: SparkSession, tables_dir: str, uid: str = ERASED_USER) -> DataFrame:
    """Erase a person's tracking data from source table, change log and serving table; the log that remains.

    All three are written anew without the person. Other records keep their
    values, offsets and copies.
    """
    run = new_run_dir(spark, "erase_user")
    store, log = read_table(spark, tables_dir, "tracking_store"), _change_log(spark, tables_dir)
    events, places = persons_records(store, log, uid)
    events, places = materialize(events, "erased-events"), materialize(places, "erased-records")
    kept = store.where(~F.col("uid").eqNullSafe(F.lit(uid))).join(events, "uuid", "left_anti")
    kept.select(store.columns).write.mode("errorifexists").parquet(f"{run}/tracking_store")
    log.join(places, ["topic", "partition", "offset"], "left_anti").select(log.columns).write.mode("errorifexists").parquet(f"{run}/change_log")
    remaining = spark.read.schema(log.schema).parquet(f"{run}/change_log")
    served_from_log(remaining, TRACKING).write.mode("errorifexists").parquet(f"{run}/tracking_events")
    return remaining


# -- decoding and derived state ------------------------------------------------------------------


@job
def decode_job_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting change records as typed serving rows."""
    rows = decode.decode_changes(_change_log(spark, tables_dir), POSTINGS)
    return rows.select("partition", "offset", "op", *POSTINGS.serving_columns)


@job
def decode_tracking_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking change records as rows of the ten serving columns, as text."""
    rows = decode.decode_changes(_change_log(spark, tables_dir), TRACKING)
    return rows.select("partition", "offset", "op", *TRACKING.serving_columns)


@job
def job_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting version with its validity interval."""
    return history.job_history(_change_log(spark, tables_dir))


@job
def jobs_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All postings as they stood at the as-of time."""
    return history.state_as_of(_change_log(spark, tables_dir), AS_OF)


@job
def change_events_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events per posting by operation."""
    events = history.change_events(_change_log(spark, tables_dir), POSTINGS)
    count_op = [F.count(F.when(F.col("op") == F.lit(letter), True)).alias(letter) for letter in ("r", "c", "u", "d")]
    return events.groupBy("job_id").agg(F.count("*").alias("events"), *count_op)


@job
def upsert_jobs_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table after a latest-wins merge of all change events, updates and deletes applied.

    The merge is stored in the serving table's merge-on-read form (the
    per-key last events of this run beside the base table), so running it
    again, or streaming the same log, resolves to the same rows.
    """
    run = new_run_dir(spark, "upsert_jobs_latest")
    table = ServingTable(spark, f"{run}/{POSTINGS.table}", POSTINGS,
                         base=read_table(spark, tables_dir, "served_jobs"))
    table.write_latest_events(_change_log(spark, tables_dir), writer=writer_id(run), batch=0)
    return table.latest_rows()


def served_from_log(log: DataFrame, spec: EntitySpec = POSTINGS) -> DataFrame:
    """First accepted decoded row per key in event order (offset, then partition)."""
    decoded = decode.decode_changes(log, spec, unique=False)
    return first_by(decode.accepted_rows(decoded, spec), [spec.key], ["offset", "partition"], spec.serving_columns[1:])


@job
def dashboard_from_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minor-category dashboard computed from posting change events, from an empty serving table."""
    return category_dashboard(served_from_log(_change_log(spark, tables_dir)))
