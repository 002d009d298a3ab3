"""Serving tables kept idempotent under retries, restarts and replays.

A serving table is an optional read-only base table plus Parquet rows
written by streaming or batch writers, partitioned by ``_writer`` (derived
from the checkpoint location) and ``_batch`` (the micro-batch id). A batch
always overwrites exactly its own partition, so a batch re-run after a crash
between write and commit replaces its own output instead of adding to it.
Each batch only reads the other partitions to decide what is new, so a
replay with a fresh checkpoint finds everything already served.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.fs import exists
from tidemark.operators.decode import accepted_rows, parsed_changes, rejected_rows, rows_from_parsed
from tidemark.operators.keyed import first_by, joined_side, last_by, stored_matching
from tidemark.operators.history import change_events
from tidemark.specs import EntitySpec

log = logging.getLogger("tidemark.serving")

EVENT_ORDER = ["offset", "partition"]


def write_time() -> dt.datetime:
    """One write time per batch: the current instant, zone-aware so Spark stores it exactly."""
    return dt.datetime.now(dt.timezone.utc)


def writer_id(checkpoint: str) -> str:
    """Stable id of a stream's writer: the same checkpoint gives the same id."""
    return hashlib.md5(checkpoint.encode("utf-8")).hexdigest()[:12]


class InterruptedRun(RuntimeError):
    """Raised on purpose to stop a stream after a batch is written but before it commits."""


def _write_partition(df: DataFrame, path: str, writer: str, batch: int) -> None:
    (
        df.withColumn("_writer", F.lit(writer)).withColumn("_batch", F.lit(batch).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("_writer", "_batch").parquet(path)
    )


def _read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    full_schema = f"{schema}, _writer string, _batch bigint"
    if not exists(spark, path):
        return spark.createDataFrame([], full_schema)
    return spark.read.schema(full_schema).parquet(path)


def write_batch_partition(df: DataFrame, path: str, writer: str, batch: int) -> None:
    """Write ``df`` as the (writer, batch) partition of ``path``, replacing only that partition."""
    _write_partition(df, path, writer, batch)


def read_batch_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything written under ``path`` by ``write_batch_partition``, with ``_writer`` and ``_batch``."""
    return _read_parts(spark, path, schema)


def _others(df: DataFrame, writer: str, batch: int) -> DataFrame:
    return df.where(~((F.col("_writer") == F.lit(writer)) & (F.col("_batch") == F.lit(batch))))


def quarantined(parsed: DataFrame, decoded: DataFrame, spec: EntitySpec) -> DataFrame:
    """Records of a batch that can't be served, with the reason: undecodable ones and too wide rows."""
    too_wide = rejected_rows(decoded, spec).select(F.lit(spec.topic).alias("topic"), "partition", "offset", spec.key, "reason")
    undecodable = parsed.where(F.col("reason").isNotNull()).select(
        F.lit(spec.topic).alias("topic"), "partition", "offset", F.lit(None).cast("string").alias(spec.key), "reason"
    )
    return too_wide.unionByName(undecodable).dropDuplicates(["topic", "partition", "offset"])


@dataclass
class ServingTable:
    """A keyed serving table rooted at ``path`` with an optional base table."""

    spark: SparkSession
    path: str
    spec: EntitySpec
    base: DataFrame | None = None

    @property
    def rows_path(self) -> str:
        return f"{self.path}/rows"

    @property
    def rejects_path(self) -> str:
        return f"{self.path}/rejects"

    @property
    def metrics_path(self) -> str:
        return f"{self.path}/metrics"

    @property
    def counts_path(self) -> str:
        return f"{self.path}/category_counts"

    def row_schema(self) -> str:
        types = {c: ("float" if c in self.spec.float_columns else "string") for c in self.spec.serving_columns}
        return ", ".join(f"`{c}` {t}" for c, t in types.items()) + ", `offset` bigint, `partition` int, source_ms bigint, updated_at timestamp"

    def written(self) -> DataFrame:
        return _read_parts(self.spark, self.rows_path, self.row_schema())

    def rows(self) -> DataFrame:
        """The table as it stands: base rows, and per other key the row of its earliest event.

        Batches may deliver events of several log partitions in any order, so
        a later batch can hold the earlier event of a key.
        """
        cols = [*self.spec.serving_columns, "updated_at"]
        written = self._first_written(cols[1:])
        if self.base is None:
            return written
        return self.base.select(*cols).unionByName(written)

    def _first_written(self, columns: list[str]) -> DataFrame:
        return first_by(self.written(), [self.spec.key], [*EVENT_ORDER, "updated_at"], columns)

    def freshness(self) -> DataFrame:
        """Per batch the rows it added to the table and how far they lag behind their changes in the source database.

        Rows whose change tells no source time count in ``rows`` only.
        """
        added = self._first_written(["_batch", "source_ms", "updated_at"])
        batches = added.groupBy(F.col("_batch").alias("batch_id")).agg(
            F.count("*").alias("rows"), F.min("source_ms").alias("first"), F.max("source_ms").alias("last"), F.max("updated_at").alias("written_at")
        )
        lag = lambda since: F.floor((F.unix_micros("written_at") - since * 1000) / 1000).cast("long")
        return batches.select(
            "batch_id", "rows", F.timestamp_millis("first").alias("first_source_time"), F.timestamp_millis("last").alias("last_source_time"),
            "written_at", lag(F.col("last")).alias("min_lag_ms"), lag(F.col("first")).alias("max_lag_ms"),
        )

    def rejects(self) -> DataFrame:
        """Quarantined records, once per (topic, partition, offset)."""
        schema = f"topic string, `partition` int, `offset` bigint, `{self.spec.key}` string, reason string"
        return _read_parts(self.spark, self.rejects_path, schema).drop("_writer").dropDuplicates(["topic", "partition", "offset"]).drop("_batch")

    def metrics(self) -> DataFrame:
        """Rows seen, written and rejected per non-empty batch."""
        schema = "batch_id bigint, rows_seen bigint, rows_written bigint, rows_rejected bigint, written_at timestamp"
        return _read_parts(self.spark, self.metrics_path, schema).drop("_batch")

    def category_counts(self, column: str = "minor_category") -> DataFrame:
        """Running row count per category: base counts plus every batch's additions."""
        schema = f"`{column}` string, job_count bigint"
        deltas = _read_parts(self.spark, self.counts_path, schema).select(column, "job_count")
        if self.base is not None:
            deltas = self.base.groupBy(column).agg(F.count("*").alias("job_count")).unionByName(deltas)
        return deltas.groupBy(column).agg(F.sum("job_count").cast("long").alias("job_count")).where("job_count > 0")

    # -- writing -----------------------------------------------------------------

    def _write_time(self, path: str, writer: str, batch: int) -> dt.datetime:
        """Now, or the time of the batch's earlier attempt if there was one."""
        part = f"{path}/_writer={writer}/_batch={batch}"
        if exists(self.spark, part):
            micros = self.spark.read.parquet(part).agg(F.min(F.unix_micros("updated_at"))).first()[0]
            if micros is not None:
                return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
        return write_time()

    def _record_batch(self, writer: str, batch: int, seen: int, written: int, rejected: int, written_at) -> None:
        row = [(batch, seen, written, rejected, written_at)]
        metrics = self.spark.createDataFrame(row, "batch_id bigint, rows_seen bigint, rows_written bigint, rows_rejected bigint, written_at timestamp")
        _write_partition(metrics, self.metrics_path, writer, batch)
        log.info("[batch %s] seen=%s written=%s rejected=%s", batch, seen, written, rejected)

    def write_rejects(self, rejects: DataFrame, writer: str, batch: int) -> int:
        """Store a batch's quarantined records; returns how many."""
        counted = Observation(f"rejected_{writer}_{batch}_{self.spec.table}")
        _write_partition(rejects.observe(counted, F.count(F.lit(1)).alias("n")), self.rejects_path, writer, batch)
        return counted.get.get("n", 0)

    def write_first_wins(self, records: DataFrame, writer: str, batch: int, count_column: str | None = None) -> None:
        """Serve the first accepted row of each key found in ``records``.

        Values are parsed once; rows are split into accepted and rejected by
        width, and per key the first accepted row in event order is kept
        unless the key is served from an earlier event. Undecodable records and too-wide
        rows go to the rejects with a reason. Empty batches write nothing.
        """
        spec = self.spec
        parsed = parsed_changes(records, spec).persist()
        cached = None
        try:
            # Counting fills the cache that every later step of the batch reads.
            seen = parsed.count()
            if seen == 0:
                return
            written_at = self._write_time(self.rows_path, writer, batch)
            decoded = rows_from_parsed(parsed, spec)
            candidates = first_by(accepted_rows(decoded, spec), [spec.key], EVENT_ORDER, [*spec.serving_columns[1:], *EVENT_ORDER, "source_ms"])
            candidates = cached = candidates.persist()
            # No side holds more keys than the batch has records.
            if self.base is not None:
                stored = stored_matching(self.base, joined_side(candidates, seen), spec.key)
                candidates = candidates.join(joined_side(stored, seen), spec.key, "left_anti")
            held = _others(self.written(), writer, batch).join(joined_side(candidates.select(spec.key), seen), spec.key, "left_semi")
            held = first_by(held, [spec.key], EVENT_ORDER, [*EVENT_ORDER, *([count_column] if count_column else [])])
            held = held.select(spec.key, F.struct(*EVENT_ORDER).alias("_held"), *([F.col(count_column).alias("_category")] if count_column else []))
            earliest = F.col("_held").isNull() | (F.struct(*EVENT_ORDER) < F.col("_held"))
            new_rows = candidates.join(joined_side(held, seen), spec.key, "left").where(earliest).select(
                *spec.serving_columns, *EVENT_ORDER, "source_ms", F.lit(written_at).cast("timestamp").alias("updated_at")
            )
            written = Observation(f"written_{writer}_{batch}")
            _write_partition(new_rows.observe(written, F.count(F.lit(1)).alias("n")), self.rows_path, writer, batch)
            if count_column:
                mine = self.written().where((F.col("_writer") == F.lit(writer)) & (F.col("_batch") == F.lit(batch)))
                # A row that takes the place of another batch's row also takes it off the count.
                added = mine.select(count_column, F.lit(1).alias("n"))
                replaced = held.join(joined_side(mine.select(spec.key), seen), spec.key, "left_semi").select(F.col("_category").alias(count_column), F.lit(-1).alias("n"))
                counts = added.unionByName(replaced).groupBy(count_column).agg(F.sum("n").alias("job_count"))
                _write_partition(counts, self.counts_path, writer, batch)
            rejected = self.write_rejects(quarantined(parsed, decoded, spec), writer, batch)
            self._record_batch(writer, batch, seen, written.get.get("n", 0), rejected, written_at)
        finally:
            parsed.unpersist()
            if cached is not None:
                cached.unpersist()

    def write_latest_events(self, records: DataFrame, writer: str, batch: int) -> None:
        """Store each key's last accepted version or delete of ``records`` (merge on read)."""
        if records.isEmpty():
            return
        spec = self.spec
        written_at = self._write_time(f"{self.path}/events", writer, batch)
        events = change_events(records, spec, accepted_only=True)
        value_cols = ["offset", "partition", "is_delete", *spec.serving_columns[1:]]
        last = last_by(events, [spec.key], EVENT_ORDER, value_cols).withColumn("updated_at", F.lit(written_at).cast("timestamp"))
        _write_partition(last, f"{self.path}/events", writer, batch)
        self._record_batch(writer, batch, records.count(), last.count(), 0, written_at)

    def latest_rows(self) -> DataFrame:
        """Merge-on-read view of latest-wins events over the base table.

        Base rows count as the earliest events; per key the last event by
        (offset, partition) wins, the earliest write among replayed copies of
        it, and deletes remove the key.
        """
        spec = self.spec
        types = {c: ("float" if c in spec.float_columns else "string") for c in spec.serving_columns}
        schema = "`offset` bigint, `partition` int, is_delete boolean, " + ", ".join(f"`{c}` {t}" for c, t in types.items()) + ", updated_at timestamp"
        events = _read_parts(self.spark, f"{self.path}/events", schema).drop("_writer", "_batch")
        if self.base is not None:
            base = self.base.select(
                F.lit(-1).cast("long").alias("offset"), F.lit(-1).alias("partition"), F.lit(False).alias("is_delete"),
                *spec.serving_columns, "updated_at",
            )
            events = base.unionByName(events)
        events = events.withColumn("_first_write", -F.unix_micros("updated_at"))
        value_cols = ["is_delete", *spec.serving_columns[1:], "updated_at"]
        last = last_by(events, [spec.key], ["offset", "partition", "_first_write"], value_cols)
        return last.where(~F.col("is_delete")).select(*spec.serving_columns, "updated_at")


def batch_writer(
    table: ServingTable,
    checkpoint: str,
    mode: str = "first_wins",
    count_column: str | None = None,
    stop_after_batch: int | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch into ``table``.

    ``stop_after_batch`` makes the run raise ``InterruptedRun`` right after
    that batch is written and before the stream commits it, as a crash
    there would.
    """
    writer = writer_id(checkpoint)

    def write(batch_df: DataFrame, batch_id: int) -> None:
        if mode == "first_wins":
            table.write_first_wins(batch_df, writer, batch_id, count_column=count_column)
        else:
            table.write_latest_events(batch_df, writer, batch_id)
        if stop_after_batch is not None and batch_id >= stop_after_batch:
            raise InterruptedRun(f"stopped after batch {batch_id}")

    return write


def run_to_end(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None) -> None:
    """Run a stream over everything available now, then stop."""
    query = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        query = query.queryName(name)
    query.start().awaitTermination()


def start_stream(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
                 processing_time: str | None = None, name: str | None = None):
    """Start a long-running serving stream and return its handle.

    Without ``processing_time`` the stream uses Spark's default trigger (a
    new micro-batch as soon as the previous one ends). Stop it with
    ``query.stop()``; the checkpoint lets a new start resume where it ended.
    """
    query = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if processing_time:
        query = query.trigger(processingTime=processing_time)
    if name:
        query = query.queryName(name)
    return query.start()
