"""A live table of served postings with what readers did on them.

Postings and tracking events are served into their own tables first, batch by
batch. Each batch then counts anew only for the postings that it touched: those
it served, those its events belong to, and those that lost an event to an
earlier version of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import parse_event_time
from tidemark.operators.keyed import first_by, joined_side, last_by
from tidemark.operators.tracking import event_type
from tidemark.streaming.serving import EVENT_ORDER, ServingTable, read_batch_partitions, write_batch_partition, write_time, writer_id

COUNTED = {"clicks": "click", "conversions": "conversion", "qualified": "qualified", "unqualified": "unqualified"}
SCHEMA = "job_id string, " + ", ".join(f"{name} bigint" for name in COUNTED) + ", last_event timestamp_ntz, counted_at timestamp"


def count_events(events: DataFrame) -> DataFrame:
    """Per posting its events of each counted type and the latest event time."""
    typed = events.where("job_id IS NOT NULL").select("job_id", event_type().alias("kind"), parse_event_time("ts").alias("event_time"))
    counts = [F.count(F.when(F.col("kind") == kind, True)).alias(name) for name, kind in COUNTED.items()]
    return typed.groupBy("job_id").agg(*counts, F.max("event_time").alias("last_event"))


class ActivityTable:
    """Counts per posting under ``path``, kept up to date by ``writer``."""

    def __init__(self, path: str, postings: ServingTable, events: ServingTable):
        self.path, self.postings, self.events = path, postings, events

    def rows(self) -> DataFrame:
        """Every served posting with its activity, zero if it has none."""
        written = read_batch_partitions(self.postings.spark, self.path, SCHEMA)
        counts = last_by(written, ["job_id"], ["counted_at"], [*COUNTED, "last_event"])
        joined = self.postings.rows().select("job_id", "company_name", "title", "minor_category").join(counts.hint("merge"), "job_id", "left")
        return joined.select("job_id", "company_name", "title", "minor_category", *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTED), "last_event")

    def touched(self, writer: str, batch: int) -> DataFrame:
        """Job ids whose events changed with a batch."""
        served = self.events.written().select("uuid", "job_id", "_writer", "_batch")
        new = served.where((F.col("_writer") == F.lit(writer)) & (F.col("_batch") == F.lit(batch))).select("uuid")
        return served.join(joined_side(new, new.count()), "uuid", "left_semi").where("job_id IS NOT NULL").select("job_id").distinct()

    def update(self, writer: str, batch: int) -> None:
        """Count anew for the postings that a batch touched."""
        touched, served = self.touched(writer, batch).persist(), self.events.written()
        near = None
        try:
            postings = touched.count()
            # An event served for a touched posting may have an earlier version for another one.
            near = served.join(joined_side(touched, postings), "job_id", "left_semi").select("uuid").distinct().persist()
            versions = served.join(joined_side(near, near.count()), "uuid", "left_semi")
            events = first_by(versions, ["uuid"], [*EVENT_ORDER, "updated_at"], ["job_id", "custom_track", "ts"])
            counts = touched.join(joined_side(count_events(events), postings), "job_id", "left").na.fill(0, list(COUNTED))
            write_batch_partition(counts.withColumn("counted_at", F.lit(write_time()).cast("timestamp")), self.path, writer, batch)
        finally:
            touched.unpersist()
            if near is not None:
                near.unpersist()

    def writer(self, checkpoint: str) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that serves both kinds of changes, then updates the counts."""
        writer = writer_id(checkpoint)

        def write(batch: DataFrame, batch_id: int) -> None:
            for table in (self.postings, self.events):
                table.write_first_wins(batch, writer, batch_id)
            self.update(writer, batch_id)

        return write
