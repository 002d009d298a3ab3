"""Dashboard and tracking analytics queries."""

from __future__ import annotations

import logging
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import WHITESPACE_CHARS, strip_whitespace
from tidemark.operators import attribution, budgets, postings, sessions, tracing, tracking
from tidemark.operators.classify import predict_category
from tidemark.operators.components import linked_groups
from tidemark.operators.ordinal import materialize
from tidemark.plans import job
from tidemark.sinks.jdbc import Database, embedded_database
from tidemark.sources.tables import at_snapshot, read_table
from tidemark.specs import POSTING_SERVING_COLUMNS, POSTINGS, TRACKING_FIELDS

log = logging.getLogger("tidemark.analytics")

# Descriptions shorter than this many words never link postings.
MIN_DESCRIPTION_WORDS = 20


def _served(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "served_jobs")


def _tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracking_store")


# -- postings dashboards ------------------------------------------------------------------


@job
def jobs_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served postings per minor category, largest first."""
    return postings.category_dashboard(_served(spark, tables_dir))


@job
def jobs_dashboard_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served postings per minor category, ignoring case and accents."""
    return postings.category_dashboard_folded(_served(spark, tables_dir))


@job
def jobs_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served postings per state and city."""
    return postings.count_by(_served(spark, tables_dir), ["state", "city_name"])


@job
def pay_stats_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay statistics per minor category and pay type."""
    return postings.pay_stats(_served(spark, tables_dir))


@job
def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest minor categories."""
    return postings.top_categories(_served(spark, tables_dir), 10)


@job
def reconcile_served_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs where the serving table and the current source table disagree."""
    source = at_snapshot(read_table(spark, tables_dir, "posting_snapshots"))
    return postings.reconcile(_served(spark, tables_dir), source, POSTING_SERVING_COLUMNS)


@job
def duplicate_posting_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reposted jobs grouped through shared company and title, or description."""
    current = at_snapshot(read_table(spark, tables_dir, "posting_snapshots"))
    company = F.lower(strip_whitespace(F.col("company_name")))
    title = F.lower(strip_whitespace(F.col("title")))
    words = F.size(F.split(strip_whitespace(F.col("description")), f"[{WHITESPACE_CHARS}]+"))
    long_description = F.when(words >= MIN_DESCRIPTION_WORDS, F.sha2(F.col("description"), 256))
    return linked_groups(current, "job_id", [[company, title], [long_description]])


@job
def predict_minor_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted minor category for unlabelled and held-out current postings."""
    current = at_snapshot(read_table(spark, tables_dir, "posting_snapshots"))
    predictions, accuracy = predict_category(current)
    log.info("predict_minor_category holdout accuracy: %s", accuracy)
    return predictions


@job
def export_served_jobs_db(spark: SparkSession, tables_dir: str, database: Database | None = None, table: str = "SEARCH_BY_JOBID") -> DataFrame:
    """Append served postings to a database table over JDBC and read the table back over several connections.

    Without a database an embedded in-process one is used.
    """
    served = _served(spark, tables_dir).select(*POSTING_SERVING_COLUMNS, "updated_at")
    with nullcontext(database) if database else embedded_database(spark) as target:
        target.append(served, table, column_types=f"job_id VARCHAR({2 * POSTINGS.widths['job_id']})")
        back = target.read(spark, table, key='"job_id"')
        return materialize(back.toDF(*[c.lower() for c in back.columns]), "exported")


# -- tracking analytics --------------------------------------------------------------------


@job
def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every tracking row, unparseable text as NULL."""
    return tracking.event_times(_tracking(spark, tables_dir))


@job
def events_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking events per minute of event time and event type (type stripped and lower-cased)."""
    return tracking.events_per_minute(_tracking(spark, tables_dir))


@job
def clicks_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click events per posting."""
    return tracking.clicks_per_job(_tracking(spark, tables_dir))


@job
def clicks_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and clicked postings per minor category of the served posting clicked."""
    return tracking.clicks_per_category(_tracking(spark, tables_dir), _served(spark, tables_dir))


@job
def top_jobs_by_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most clicked postings, ranked."""
    return tracking.top_jobs_by_clicks(_tracking(spark, tables_dir), 20)


@job
def conversion_rate_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, conversions and conversion rate per posting."""
    return tracking.conversion_rate_per_job(_tracking(spark, tables_dir))


@job
def campaign_spend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks and spend (sum of click bids) per campaign."""
    return tracking.campaign_spend_daily(_tracking(spark, tables_dir))


@job
def publisher_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily events, distinct users, clicks and conversions per publisher."""
    return tracking.publisher_daily_stats(_tracking(spark, tables_dir))


@job
def utm_source_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct users and clicks per marketing source and medium."""
    return tracking.utm_source_breakdown(_tracking(spark, tables_dir))


@job
def distinct_users_per_job_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per posting (HyperLogLog++)."""
    return tracking.distinct_users_per_job_approx(_tracking(spark, tables_dir))


@job
def daily_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per day of event time."""
    return tracking.daily_active_users_approx(_tracking(spark, tables_dir))


@job
def bid_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of click bids per campaign."""
    return tracking.bid_quantiles_approx(_tracking(spark, tables_dir))


@job
def dedupe_tracking_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking rows loaded twice removed, keeping the earliest load."""
    return tracking.dedupe_events(_tracking(spark, tables_dir), TRACKING_FIELDS)


@job
def tracking_orphan_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking job ids unknown to the postings source table, with their event counts."""
    return tracking.orphan_jobs(_tracking(spark, tables_dir), read_table(spark, tables_dir, "posting_snapshots"))


@job
def jobs_without_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served postings that no tracking event refers to."""
    return tracking.jobs_without_tracking(_served(spark, tables_dir), _tracking(spark, tables_dir))


@job
def late_tracking_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events more than an hour behind the event time already seen in load order."""
    return sessions.late_events(_tracking(spark, tables_dir))


@job
def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per user, split by more than thirty minutes of inactivity."""
    return sessions.user_sessions(_tracking(spark, tables_dir))


@job
def attribute_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversion credited to the click that led to it."""
    return attribution.attribute_conversions(_tracking(spark, tables_dir))


@job
def enrich_tracking_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tracking event with the posting as it stood at that time."""
    return attribution.enrich_events(_tracking(spark, tables_dir), read_table(spark, tables_dir, "change_log"))


@job
def campaign_budget_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each campaign spent, when its budget ran out, and how many clicks came after that."""
    current = at_snapshot(read_table(spark, tables_dir, "posting_snapshots"), "latest")
    return budgets.budget_use(_tracking(spark, tables_dir), current)


@job
def trace_tracking_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking events that don't arrive unchanged in the serving table, and where each got lost."""
    return tracing.trace_events(_tracking(spark, tables_dir), read_table(spark, tables_dir, "change_log"))
