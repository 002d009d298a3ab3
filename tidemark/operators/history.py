"""Posting state rebuilt from change events: version history, as-of state, latest-wins merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.checks import too_wide_columns
from tidemark.operators.decode import parsed_changes, typed_columns
from tidemark.operators.keyed import last_by
from tidemark.operators.ordinal import group_index
from tidemark.specs import POSTINGS, EntitySpec

EVENT_ORDER = ["offset", "partition"]
VERSION_OPS = ["r", "c", "u"]


def change_events(log: DataFrame, spec: EntitySpec = POSTINGS, accepted_only: bool = False, version_ops: list[str] | None = None) -> DataFrame:
    """Versions (decoded rows) and deletes of an entity, one per record, with ``is_delete``.

    A record is a delete if its op is 'd' and it names a key in ``before``, even
    if it carries an ``after`` too.

    ``version_ops`` restricts versions to those ops; ``accepted_only`` keeps
    only versions that fit the serving widths.
    """
    parsed = parsed_changes(log, spec)
    deletes = F.coalesce((F.col("op") == F.lit("d")) & F.col("before_key").isNotNull(), F.lit(False))
    parsed = parsed.withColumn("is_delete", deletes).where(F.col("is_delete") | F.col(f"after.{spec.key}").isNotNull())
    if version_ops is not None:
        parsed = parsed.where(F.col("is_delete") | F.col("op").isin(version_ops))
    key, *values = typed_columns(spec)
    events = parsed.select(
        "partition", "offset", "ts_ms", "op",
        F.when(F.col("is_delete"), F.col("before_key")).otherwise(key).alias(spec.key),
        *(F.when(~F.col("is_delete"), v).alias(name) for name, v in zip(spec.serving_columns[1:], values)),
        "is_delete",
    )
    if accepted_only:
        events = events.where(F.col("is_delete") | too_wide_columns(spec.widths).isNull())
    return events.dropDuplicates(["partition", "offset"])


def job_history(log: DataFrame, spec: EntitySpec = POSTINGS) -> DataFrame:
    """Type-2 history: every version with its validity interval.

    A version is valid from its event time (payload.ts_ms, UTC) until the
    next event of the same key, version or delete. Positions within a key
    come from a distributed ordinal, so a constantly re-saved key is split
    across tasks instead of sorted in one.
    """
    events = change_events(log, spec, version_ops=VERSION_OPS)
    indexed = group_index(events, [spec.key], EVENT_ORDER, name="_ev")
    versions = group_index(indexed.where(~F.col("is_delete")), [spec.key], EVENT_ORDER, name="_v")
    following = indexed.select(
        F.col(spec.key), (F.col("_ev") - 1).alias("_ev"), F.timestamp_millis(F.col("ts_ms")).alias("valid_to")
    )
    joined = versions.join(following, [spec.key, "_ev"], "left")
    return joined.select(
        F.col(spec.key), (F.col("_v") + 1).cast("int").alias("version"), "partition", "offset", "op",
        F.timestamp_millis(F.col("ts_ms")).alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "title", "minor_category", "pay_from", "pay_to", "pay_type", "work_schedule",
    )


def state_as_of(log: DataFrame, as_of: dt.datetime, spec: EntitySpec = POSTINGS) -> DataFrame:
    """Each key's row after its last event at or before ``as_of`` (UTC); deleted keys are absent."""
    cutoff_ms = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    events = change_events(log, spec, version_ops=VERSION_OPS).where(F.col("ts_ms") <= F.lit(cutoff_ms))
    value_cols = ["is_delete", *[c for c in spec.serving_columns if c != spec.key]]
    last = last_by(events, [spec.key], EVENT_ORDER, value_cols)
    return last.where(~F.col("is_delete")).select(*spec.serving_columns)


def merge_latest(served: DataFrame, log: DataFrame, write_time, spec: EntitySpec = POSTINGS) -> DataFrame:
    """Latest-wins merge of change events into a serving table.

    Per key the last accepted version or delete (offset, then partition)
    decides; a delete removes the row, a version replaces it with
    ``updated_at`` = ``write_time``. Keys without events keep their row.
    Repeated records and replays give the same result.
    """
    events = change_events(log, spec, accepted_only=True)
    value_cols = ["is_delete", *[c for c in spec.serving_columns if c != spec.key]]
    last = last_by(events, [spec.key], EVENT_ORDER, value_cols)
    kept = served.join(last.select(spec.key), spec.key, "left_anti")
    changed = last.where(~F.col("is_delete")).select(*spec.serving_columns, F.lit(write_time).cast("timestamp").alias("updated_at"))
    return kept.select(*spec.serving_columns, "updated_at").unionByName(changed)
