"""Tracking-event analytics over the tracking source table.

The posting ``1000000007`` draws about a tenth of all events and one user is
very heavy; every aggregate below is a partial (map-side) aggregation, and
joins with postings happen after the events are reduced to one row per job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import lenient_double
from tidemark.functions.text import strip_whitespace
from tidemark.functions.times import parse_event_time

# Relative standard deviation of the HyperLogLog++ sketches behind the
# approximate distinct counts: at 0.5% a 2% error is four deviations.
DISTINCT_RSD = 0.005
# Rank accuracy of percentile_approx: error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def event_type(c: Column | str = "custom_track") -> Column:
    """custom_track stripped of whitespace and lower-cased ('CLICK ' is 'click')."""
    return F.lower(strip_whitespace(F.col(c) if isinstance(c, str) else c))


def is_click() -> Column:
    return F.coalesce(event_type() == F.lit("click"), F.lit(False))


def event_times(tracking: DataFrame) -> DataFrame:
    return tracking.select("uuid", parse_event_time("ts").alias("event_time"))


def clicks_per_job(tracking: DataFrame) -> DataFrame:
    clicks = tracking.where(is_click() & F.col("job_id").isNotNull())
    return clicks.groupBy("job_id").agg(F.count("*").alias("clicks"))


def top_jobs_by_clicks(tracking: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most clicked postings; a per-task top-n, then a rank over at most n rows."""
    top = clicks_per_job(tracking).orderBy(F.desc("clicks"), F.asc("job_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("clicks"), F.asc("job_id")))
    return top.select(rank.cast("int").alias("rank"), "job_id", "clicks")


def clicks_per_category(tracking: DataFrame, served: DataFrame) -> DataFrame:
    """Clicks per minor category of the served posting clicked.

    Clicks are first reduced to one row per job (partial aggregation absorbs
    the hot posting), then joined to the serving table.
    """
    per_job = clicks_per_job(tracking)
    joined = per_job.join(served.select("job_id", "minor_category"), "job_id")
    # One row per clicked job after the pre-aggregation, so counting rows counts jobs.
    return joined.groupBy("minor_category").agg(F.sum("clicks").cast("long").alias("clicks"), F.count("*").alias("jobs"))


def conversion_rate_per_job(tracking: DataFrame) -> DataFrame:
    kind = event_type()
    counted = tracking.where(F.col("job_id").isNotNull() & kind.isin("click", "conversion")).groupBy("job_id").agg(
        F.count(F.when(kind == "click", True)).alias("clicks"),
        F.count(F.when(kind == "conversion", True)).alias("conversions"),
    )
    rate = F.when(F.col("clicks") > 0, F.col("conversions").cast("double") / F.col("clicks"))
    return counted.withColumn("rate", rate)


def events_per_minute(tracking: DataFrame) -> DataFrame:
    timed = tracking.select(parse_event_time("ts").alias("event_time"), event_type().alias("event_type"))
    timed = timed.where(F.col("event_time").isNotNull())
    return timed.groupBy(F.date_trunc("minute", "event_time").cast("timestamp_ntz").alias("minute"), "event_type").agg(F.count("*").alias("events"))


def campaign_spend_daily(tracking: DataFrame) -> DataFrame:
    clicks = tracking.where(is_click()).select(
        "campaign_id", parse_event_time("ts").alias("event_time"), lenient_double(F.col("bid")).alias("bid")
    ).where(F.col("event_time").isNotNull())
    return clicks.groupBy("campaign_id", F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("clicks"), F.coalesce(F.sum("bid"), F.lit(0.0)).alias("spend")
    )


def publisher_daily_stats(tracking: DataFrame) -> DataFrame:
    kind = event_type()
    timed = tracking.select("publisher_id", "uid", kind.alias("_kind"), parse_event_time("ts").alias("event_time"))
    timed = timed.where(F.col("event_time").isNotNull())
    return timed.groupBy("publisher_id", F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("events"),
        F.countDistinct("uid").alias("users"),
        F.count(F.when(F.col("_kind") == "click", True)).alias("clicks"),
        F.count(F.when(F.col("_kind") == "conversion", True)).alias("conversions"),
    )


def utm_source_breakdown(tracking: DataFrame) -> DataFrame:
    return tracking.groupBy("utm_source", "utm_medium").agg(
        F.count("*").alias("events"),
        F.countDistinct("uid").alias("users"),
        F.count(F.when(is_click(), True)).alias("clicks"),
    )


def distinct_users_per_job_approx(tracking: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = tracking.where(F.col("job_id").isNotNull())
    return rows.groupBy("job_id").agg(F.approx_count_distinct("uid", rsd).alias("users"))


def daily_active_users_approx(tracking: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    timed = tracking.select("uid", parse_event_time("ts").alias("event_time"))
    timed = timed.where(F.col("uid").isNotNull() & F.col("event_time").isNotNull())
    return timed.groupBy(F.to_date("event_time").alias("day")).agg(F.approx_count_distinct("uid", rsd).alias("users"))


def bid_quantiles_approx(tracking: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    bids = tracking.where(is_click() & F.col("campaign_id").isNotNull()).select("campaign_id", lenient_double(F.col("bid")).alias("bid"))
    bids = bids.where(F.col("bid").isNotNull())
    q = F.percentile_approx("bid", [0.5, 0.9, 0.99], accuracy)
    return bids.groupBy("campaign_id").agg(q.alias("_q")).select(
        "campaign_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def orphan_jobs(tracking: DataFrame, postings: DataFrame) -> DataFrame:
    """Tracking job ids unknown to the postings table, with their event counts."""
    per_job = tracking.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.count("*").alias("events"))
    return per_job.join(postings.select("job_id").where(F.col("job_id").isNotNull()).distinct(), "job_id", "left_anti")


def jobs_without_tracking(served: DataFrame, tracking: DataFrame) -> DataFrame:
    tracked = tracking.select("job_id").where(F.col("job_id").isNotNull()).distinct()
    return served.select("job_id", "minor_category").join(tracked, "job_id", "left_anti")


def dedupe_events(tracking: DataFrame, fields: list[str]) -> DataFrame:
    """One row per group of identical events: the earliest load (updated_at, then uuid).

    NULL equals NULL in grouping. The choice is a partial ``min_by``, so a
    group repeated many times is reduced per task before the shuffle.
    """
    first = tracking.groupBy(*fields).agg(F.min(F.struct("updated_at", "uuid")).alias("_w"))
    return first.select(F.col("_w.uuid").alias("uuid"), *fields, F.col("_w.updated_at").alias("updated_at"))
