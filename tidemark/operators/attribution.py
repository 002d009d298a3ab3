"""Events joined with what was known at their time: the click behind a conversion, the posting as it stood.

Both are as-of joins. Rows are grouped by key and day, so a key that holds a
large share of all events is spread over as many groups as it has days; one
aggregated row per key and day carries earlier days forward.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import parse_event_time
from tidemark.operators.history import EVENT_ORDER, VERSION_OPS, change_events
from tidemark.operators.keyed import first_by
from tidemark.operators.tracking import event_type

POSTING_VALUES = [
    "company_name", "title", "city_name", "state", "major_category", "minor_category", "pay_from", "pay_to", "pay_type",
]


def greatest_until(rows: DataFrame, known: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    """``rows`` with ``value``: the greatest in ``known`` for equal keys and a time no later than the row's own.

    Every row stays. The value is NULL if nothing was known by then, or if a
    key or the time is NULL. ``known`` has the keys, the time and the value.
    """
    complete = reduce(Column.__and__, (F.col(c).isNotNull() for c in [*keys, time]))
    known = known.where(complete)
    asking = rows.where(complete).withColumn("_asks", F.lit(True))
    both = asking.unionByName(known, allowMissingColumns=True).withColumn("_day", F.to_date(time))
    per_day = both.groupBy(*keys, "_day").agg(F.max(value).alias("_best"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(*keys, "_day", F.max("_best").over(earlier).alias("_earlier"))
    same_day = Window.partitionBy(*keys, "_day").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn(value, F.max(value).over(same_day)).where("_asks").join(per_day, [*keys, "_day"], "left")
    found = found.withColumn(value, F.greatest(value, "_earlier")).select(*rows.columns, value)
    return found.unionByName(rows.where(~complete), allowMissingColumns=True)


def attribute_conversions(tracking: DataFrame) -> DataFrame:
    """Every conversion with the latest click of the same user on the same posting before it.

    Clicks at the same time rank by uuid. Events without a valid time are left out.
    """
    events = tracking.withColumns({"event_time": parse_event_time("ts"), "event_type": event_type()}).where(F.col("event_time").isNotNull())
    conversions = events.where("event_type = 'conversion'").select("uuid", "uid", "job_id", "event_time")
    click = F.struct("event_time", F.col("uuid").alias("click_uuid"), "publisher_id", "campaign_id", "utm_source")
    clicks = events.where("event_type = 'click'").select("uid", "job_id", "event_time", click.alias("click"))
    credited = greatest_until(conversions, clicks, ["uid", "job_id"], "event_time", "click")
    seconds = F.unix_seconds(F.col("event_time").cast("timestamp")) - F.unix_seconds(F.col("click.event_time").cast("timestamp"))
    return credited.select(
        "uuid", "uid", "job_id", "event_time", "click.click_uuid", "click.publisher_id", "click.campaign_id", "click.utm_source",
        seconds.alias("seconds"),
    )


def enrich_events(tracking: DataFrame, log: DataFrame) -> DataFrame:
    """Every tracking event with the posting's version at that time.

    Of the versions valid by then the last in event order counts. Postings
    are older than their capture, so earlier events get the first version.
    """
    events = tracking.select(
        "uuid", "job_id", event_type().alias("event_type"), parse_event_time("ts").alias("event_time"), "bid", "campaign_id", "publisher_id"
    )
    versions = change_events(log, version_ops=VERSION_OPS).where("NOT is_delete AND ts_ms IS NOT NULL")
    # Ordered by offset, then partition; the values after them never decide.
    version = F.struct(*EVENT_ORDER, *POSTING_VALUES).alias("version")
    versions = versions.select("job_id", F.timestamp_millis("ts_ms").cast("timestamp_ntz").alias("event_time"), version)
    # The first version is the smallest, so it counts from the start of time without displacing another.
    first = first_by(versions, ["job_id"], ["version"], ["version"])
    first = first.select("job_id", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz").alias("event_time"), "version")
    found = greatest_until(events, versions.unionByName(first), ["job_id"], "event_time", "version")
    return found.select(*events.columns, "version.partition", "version.offset", *(f"version.{c}" for c in POSTING_VALUES))
