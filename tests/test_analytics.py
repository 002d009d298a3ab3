"""Analytics without reference SQL: brute-force and tolerance checks."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.functions.text import strip_whitespace
from tidemark.functions.times import parse_event_time
from tidemark.plans import analytics, ingest, serving
from tidemark.sources.tables import at_snapshot, read_table


def test_distinct_users_approx_within_bounds(spark, small_dir):
    tracking = read_table(spark, small_dir, "tracking_store").where(F.col("job_id").isNotNull())
    exact = {r.job_id: r.n for r in tracking.groupBy("job_id").agg(F.countDistinct("uid").alias("n")).collect()}
    approx = {r.job_id: r.users for r in analytics.distinct_users_per_job_approx(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    within = sum(1 for k, v in exact.items() if abs(approx[k] - v) <= 0.05 * v)
    assert within >= 0.95 * len(exact)
    assert all(abs(approx[k] - v) <= 0.15 * v for k, v in exact.items())


def test_daily_active_users_within_two_percent(spark, small_dir):
    tracking = read_table(spark, small_dir, "tracking_store").select("uid", parse_event_time("ts").alias("t"))
    tracking = tracking.where(F.col("uid").isNotNull() & F.col("t").isNotNull())
    exact = {r.day: r.n for r in tracking.groupBy(F.to_date("t").alias("day")).agg(F.countDistinct("uid").alias("n")).collect()}
    approx = {r.day: r.users for r in analytics.daily_active_users_approx(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - n) <= 0.02 * n for d, n in exact.items())


def test_bid_quantiles_within_rank_bound(spark, small_dir):
    from tidemark.functions.numbers import lenient_double
    from tidemark.operators.tracking import is_click

    bids = read_table(spark, small_dir, "tracking_store").where(is_click() & F.col("campaign_id").isNotNull())
    bids = bids.select("campaign_id", lenient_double("bid").alias("bid")).where(F.col("bid").isNotNull())
    groups = defaultdict(list)
    for r in bids.collect():
        groups[r.campaign_id].append(r.bid)
    result = {r.campaign_id: r for r in analytics.bid_quantiles_approx(spark, small_dir).collect()}
    assert set(result) == set(groups)
    for cid, values in groups.items():
        values.sort()
        n = len(values)
        for q, got in ((0.5, result[cid].p50), (0.9, result[cid].p90), (0.99, result[cid].p99)):
            assert got in values
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - q * n) <= max(1, 0.01 * n) + 1 for rank in ranks)


def test_duplicate_groups_match_union_find(spark, odd_dir):
    rows = at_snapshot(read_table(spark, odd_dir, "posting_snapshots")).select(
        "job_id", F.lower(strip_whitespace("company_name")).alias("c"), F.lower(strip_whitespace("title")).alias("t"), "description"
    ).collect()
    parent = {r.job_id: r.job_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(list)
    for r in rows:
        if r.c is not None and r.t is not None:
            by_key[("ct", r.c, r.t)].append(r.job_id)
        if r.description is not None and len(r.description.split()) >= 20:
            by_key[("d", r.description)].append(r.job_id)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    groups = defaultdict(list)
    for j in parent:
        groups[find(j)].append(j)
    expected = sorted((j, min(g), len(g)) for g in groups.values() if len(g) > 1 for j in g)
    got = sorted(tuple(r) for r in analytics.duplicate_posting_groups(spark, odd_dir).collect())
    assert got == expected


def test_predict_category_holdout_accuracy(spark):
    import os

    from tests.conftest import data_root
    from tidemark.operators.classify import predict_category

    # Enough labelled rows that every held-out category also occurs in training.
    current = at_snapshot(read_table(spark, os.path.join(data_root(), "sf0.1"), "posting_snapshots"))
    predictions, accuracy = predict_category(current)
    assert accuracy >= 0.9
    labels = {r[0] for r in current.select(F.lower(strip_whitespace("minor_category"))).where("minor_category IS NOT NULL").collect()}
    assert predictions.where(~F.col("predicted").isin(list(labels))).count() == 0


def test_export_to_embedded_database_round_trip(spark, odd_dir):
    back = analytics.export_served_jobs_db(spark, odd_dir)
    served = read_table(spark, odd_dir, "served_jobs")
    cols = [c for c in served.columns if c != "updated_at"]
    assert sorted(tuple(r) for r in back.select(*cols).collect()) == sorted(tuple(r) for r in served.select(*cols).collect())


def test_events_per_minute_stream_only_drops_late_rows(spark, small_dir):
    from tidemark.plans import changes
    from tidemark.functions.text import strip_whitespace

    streamed = {(r.minute, r.event_type): r.events for r in serving.events_per_minute_stream(spark, small_dir).collect()}
    decoded = changes.decode_tracking_changes(spark, small_dir).select(
        parse_event_time("ts").alias("t"), F.lower(strip_whitespace("custom_track")).alias("k")
    ).where("t IS NOT NULL")
    exact = {(r.m, r.k): r.n for r in decoded.groupBy(F.date_trunc("minute", "t").alias("m"), "k").agg(F.count("*").alias("n")).collect()}
    assert streamed
    assert all(key in exact and 0 < n <= exact[key] for key, n in streamed.items())
    assert sum(streamed.values()) >= 0.5 * sum(exact.values())


def test_pending_counts_match_resume_selection(spark, odd_dir):
    pending = {r.file_name: r.pending_rows for r in ingest.pending_row_counts(spark, odd_dir).collect()}
    selected = {r.file_name: r["count"] for r in ingest.resume_from_offset(spark, odd_dir).groupBy("file_name").count().collect()}
    assert {k: v for k, v in pending.items() if v} == selected
