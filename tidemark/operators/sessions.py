"""Order-dependent tracking analytics without single-task windows.

Sessions (per user) and lateness (over the whole load order) both need
"the previous row" in an order. A plain window would send a heavy user, or
the entire table, to one task. Both are split into buckets first: the
previous row inside a bucket comes from a window over that bucket, and the
previous row across buckets from a window over a small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import parse_event_time

SESSION_GAP_SECONDS = 1800
# Events are cut into per-user buckets of this many seconds of event time.
SESSION_BUCKET_SECONDS = 300
LATE_SECONDS = 3600
# Load-order buckets are prefixes of the ISO load-time text (to the second),
# so even a bulk load stamped within one minute spreads over many buckets.
LOAD_PREFIX_CHARS = 19


def ntz_seconds(c: Column) -> Column:
    """Whole seconds since 1970-01-01 of a time without zone, independent of the session zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def user_sessions(tracking: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Sessions per uid split by more than ``gap_seconds`` of inactivity.

    Rows with NULL uid or unparseable event time are left out. Equal times
    never split a session.
    """
    ev = tracking.select("uid", "job_id", parse_event_time("ts").alias("t")).where(F.col("uid").isNotNull() & F.col("t").isNotNull())
    ev = ev.withColumn("_s", ntz_seconds(F.col("t"))).withColumn("_b", F.floor(F.col("_s") / bucket_seconds))
    in_bucket = Window.partitionBy("uid", "_b").orderBy("_s")
    ev = ev.withColumn("_prev", F.lag("_s").over(in_bucket))

    # Last event time of the previous non-empty bucket of the same user.
    buckets = ev.groupBy("uid", "_b").agg(F.max("_s").alias("_last"))
    by_bucket = Window.partitionBy("uid").orderBy("_b")
    buckets = buckets.withColumn("_prev_bucket_last", F.lag("_last").over(by_bucket))
    ev = ev.join(buckets.select("uid", "_b", "_prev_bucket_last"), ["uid", "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    ev = ev.withColumn("_start", F.when(prev.isNull() | (F.col("_s") - prev > gap_seconds), F.col("_s")))

    # Session start: the latest start at or before the event, within the
    # bucket or carried over from earlier buckets.
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_start_in_bucket", F.max("_start").over(upto))
    starts = ev.groupBy("uid", "_b").agg(F.max("_start").alias("_bucket_start"))
    carried_w = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carried", F.max("_bucket_start").over(carried_w))
    ev = ev.join(starts.select("uid", "_b", "_carried"), ["uid", "_b"])
    ev = ev.withColumn("_session", F.coalesce(F.col("_start_in_bucket"), F.col("_carried")))

    return ev.groupBy("uid", "_session").agg(
        F.min("t").alias("session_start"), F.max("t").alias("session_end"),
        F.count("*").alias("events"), F.countDistinct("job_id").alias("jobs"),
    ).drop("_session")


def late_events(tracking: DataFrame, late_seconds: int = LATE_SECONDS, prefix_chars: int = LOAD_PREFIX_CHARS) -> DataFrame:
    """Rows whose event time is more than ``late_seconds`` behind the greatest
    event time among rows loaded strictly earlier (load order = updated_at text).
    """
    ev = tracking.select("uuid", "updated_at", parse_event_time("ts").alias("event_time")).where(F.col("event_time").isNotNull())
    ev = ev.withColumn("_bucket", F.substring("updated_at", 1, prefix_chars))
    # Greatest event time per distinct load time, then a running maximum over
    # strictly earlier load times inside each bucket.
    per_load = ev.groupBy("_bucket", "updated_at").agg(F.max("event_time").alias("_max"))
    earlier = Window.partitionBy("_bucket").orderBy("updated_at").rowsBetween(Window.unboundedPreceding, -1)
    per_load = per_load.withColumn("_seen_in_bucket", F.max("_max").over(earlier))
    # Greatest event time of all earlier buckets, from a table with one row per bucket.
    per_bucket = ev.groupBy("_bucket").agg(F.max("event_time").alias("_bmax"))
    earlier_buckets = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_seen_before", F.max("_bmax").over(earlier_buckets)).drop("_bmax")
    seen = per_load.join(per_bucket, "_bucket").select(
        "_bucket", "updated_at", F.greatest("_seen_in_bucket", "_seen_before").alias("_seen")
    )
    joined = ev.join(seen, ["_bucket", "updated_at"])
    lateness = ntz_seconds(F.col("_seen")) - ntz_seconds(F.col("event_time"))
    return joined.where(lateness > late_seconds).select("uuid", "event_time", lateness.cast("long").alias("lateness_seconds"))
