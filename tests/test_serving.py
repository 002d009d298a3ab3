"""Serving jobs: streams equal batch results, restarts and replays change nothing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tidemark.functions.times import parse_event_time
from tidemark.operators.tracking import event_type
from tidemark.plans import changes, serving
from tests.segments import land_segments
from tests.test_bad_records import change, log
from tidemark.session import new_run_dir
from tidemark.sources.changes import stream_change_log
from tidemark.sources.tables import read_table
from tidemark.specs import POSTINGS, TRACKING
from tidemark.streaming.activity import ActivityTable
from tidemark.streaming.serving import ServingTable, run_to_end, writer_id

COLUMNS = POSTINGS.serving_columns


def _rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def _expected_serving(spark, tables_dir):
    """First accepted decoded row per job id not already served, computed in pandas."""
    decoded = changes.decode_job_changes(spark, tables_dir).toPandas()
    widths = POSTINGS.widths
    ok = pd.Series(True, index=decoded.index)
    for col, width in widths.items():
        ok &= ~(decoded[col].fillna("").str.len() > width)
    accepted = decoded[ok].sort_values(["offset", "partition"])
    first = accepted.drop_duplicates("job_id", keep="first")
    served = read_table(spark, tables_dir, "served_jobs").toPandas()
    new = first[~first["job_id"].isin(served["job_id"])]
    both = pd.concat([served[COLUMNS], new[COLUMNS]])
    return sorted(tuple(None if pd.isna(v) else v for v in row) for row in both.itertuples(index=False))


def test_serve_jobs_stream_equals_brute_force(spark, odd_dir):
    got = serving.serve_jobs(spark, odd_dir)
    assert _rows(got, COLUMNS) == _expected_serving(spark, odd_dir)
    assert got.groupBy("job_id").count().where("count > 1").count() == 0


def test_batch_equals_stream(spark, small_dir):
    assert _rows(serving.serve_jobs_batch(spark, small_dir), COLUMNS) == _rows(serving.serve_jobs(spark, small_dir), COLUMNS)


def _segmented(spark, tables_dir):
    """The folder's change log in segment files, and a serving table over its base rows."""
    run = new_run_dir(spark, "segmented")
    land_segments(read_table(spark, tables_dir, "change_log"), f"{run}/log")
    return f"{run}/log", ServingTable(spark, f"{run}/table", POSTINGS, base=read_table(spark, tables_dir, "served_jobs")), f"{run}/checkpoint"


def test_restart_equals_uninterrupted(spark, small_dir):
    log, table, checkpoint = _segmented(spark, small_dir)
    assert serving.serve_with_restart(spark, log, table, checkpoint, stop_after_batch=1)
    assert table.metrics().count() > 2
    assert _rows(table.rows(), COLUMNS) == _expected_serving(spark, small_dir)
    assert _rows(serving.serve_jobs_restart(spark, small_dir), COLUMNS) == _expected_serving(spark, small_dir)


def test_tracking_replay_changes_nothing(spark, small_dir):
    replayed = serving.serve_tracking_replay(spark, small_dir)
    once = serving.serve_tracking(spark, small_dir)
    assert _rows(replayed, TRACKING.serving_columns) == _rows(once, TRACKING.serving_columns)
    assert replayed.select("updated_at").distinct().count() == 1


def test_upsert_stream_equals_batch_merge(spark, odd_dir):
    log, table, checkpoint = _segmented(spark, odd_dir)
    serving.serve_stream(spark, log, table, checkpoint, mode="latest", files_per_trigger=8)
    merged = _rows(changes.upsert_jobs_latest(spark, odd_dir), COLUMNS)
    assert _rows(table.latest_rows(), COLUMNS) == merged
    assert _rows(serving.upsert_jobs_latest_stream(spark, odd_dir), COLUMNS) == merged


def test_dashboard_stream_equals_dashboard_of_served(spark, small_dir):
    live = {r.minor_category: r.job_count for r in serving.jobs_dashboard_stream(spark, small_dir).collect()}
    final = serving.serve_jobs(spark, small_dir)
    counted = {r.minor_category: r["count"] for r in final.groupBy("minor_category").count().collect()}
    assert live == counted


def test_rejects_and_metrics(spark, odd_dir):
    metrics = serving.stream_batch_metrics(spark, odd_dir)
    assert metrics.where(F.col("rows_seen") == 0).count() == 0
    assert metrics.count() > 1
    rejects = serving.serve_jobs_rejects(spark, odd_dir)
    assert rejects.groupBy("partition", "offset").count().where("count > 1").count() == 0


def test_end_to_end_jobs_serves_source_rows(spark, small_dir):
    from tidemark.functions.numbers import lenient_float
    from tidemark.operators.checks import too_wide_columns
    from tidemark.plans import end_to_end, ingest

    final = end_to_end.jobs_end_to_end(spark, small_dir)
    served = read_table(spark, small_dir, "served_jobs")
    source = ingest.postings_table(spark, small_dir, "unused").base.unionByName(
        ingest.ingest_jobs(spark, small_dir).select(*ingest.postings_table(spark, small_dir, "unused").columns)
    )
    fits = source.where(too_wide_columns(POSTINGS.widths).isNull()).join(served.select("job_id"), "job_id", "left_anti")
    expected = served.select(*COLUMNS).unionByName(
        fits.select(*[lenient_float(c).alias(c) if c in ("pay_from", "pay_to") else F.col(c) for c in COLUMNS])
    )
    assert _rows(final, COLUMNS) == _rows(expected, COLUMNS)


def test_end_to_end_tracking_serves_every_fitting_row(spark, small_dir):
    from tidemark.operators.checks import too_wide_columns
    from tidemark.plans import end_to_end, ingest

    final = end_to_end.tracking_end_to_end(spark, small_dir)
    store = read_table(spark, small_dir, "tracking_store").select(*TRACKING.serving_columns)
    loaded = ingest.ingest_tracking(spark, small_dir).select(*TRACKING.serving_columns)
    source = store.unionByName(loaded)
    expected = source.where(too_wide_columns(TRACKING.widths).isNull())
    cols = TRACKING.serving_columns[1:]
    assert _rows(final, cols) == _rows(expected, cols)


def test_batch_serving_twice_adds_nothing(spark, small_dir):
    import uuid

    from tidemark.session import work_root
    from tidemark.sources.changes import read_change_log

    table = ServingTable(spark, f"{work_root(spark)}/twice-{uuid.uuid4().hex[:8]}", POSTINGS, base=read_table(spark, small_dir, "served_jobs"))
    log = read_change_log(spark, f"{small_dir}/change_log.parquet")
    table.write_first_wins(log, writer="first", batch=0)
    once = _rows(table.rows(), [*COLUMNS, "updated_at"])
    table.write_first_wins(log, writer="second", batch=0)
    assert _rows(table.rows(), [*COLUMNS, "updated_at"]) == once


def test_in_memory_merge_equals_stored_merge(spark, odd_dir):
    import datetime as dt

    from tidemark.operators.history import merge_latest
    from tidemark.sources.changes import read_change_log

    served = read_table(spark, odd_dir, "served_jobs")
    merged = merge_latest(served, read_change_log(spark, f"{odd_dir}/change_log.parquet"), dt.datetime(2027, 1, 1))
    assert _rows(merged, COLUMNS) == _rows(changes.upsert_jobs_latest(spark, odd_dir), COLUMNS)


def test_long_running_stream_resumes_from_checkpoint(spark, small_dir):
    import uuid

    from tidemark.session import work_root
    from tidemark.streaming.serving import batch_writer, start_stream

    root = f"{work_root(spark)}/service-{uuid.uuid4().hex[:8]}"
    table = ServingTable(spark, f"{root}/table", POSTINGS, base=read_table(spark, small_dir, "served_jobs"))
    checkpoint = f"{root}/checkpoint"
    for _ in range(2):
        query = start_stream(stream_change_log(spark, f"{small_dir}/change_log.parquet"), batch_writer(table, checkpoint), checkpoint)
        query.processAllAvailable()
        query.stop()
    assert table.metrics().count() == 1
    assert _rows(table.rows(), COLUMNS) == _expected_serving(spark, small_dir)


def test_serve_tracking_equals_brute_force(spark, odd_dir):
    decoded = changes.decode_tracking_changes(spark, odd_dir).toPandas()
    ok = pd.Series(True, index=decoded.index)
    for col, width in TRACKING.widths.items():
        ok &= ~(decoded[col].fillna("").str.len() > width)
    first = decoded[ok].sort_values(["offset", "partition"]).drop_duplicates("uuid", keep="first")
    expected = sorted(tuple(None if pd.isna(v) else v for v in row) for row in first[TRACKING.serving_columns].itertuples(index=False))
    assert _rows(serving.serve_tracking(spark, odd_dir), TRACKING.serving_columns) == expected


def test_upsert_equals_brute_force(spark, odd_dir):
    import json
    import re

    from tidemark.functions.numbers import NUMBER_PATTERN

    number = re.compile(NUMBER_PATTERN)
    log = read_table(spark, odd_dir, "change_log").where(F.col("topic") == POSTINGS.topic).collect()
    records = {}
    for r in log:
        records[(r.partition, r.offset)] = r.value
    state = {r.job_id: tuple(r[c] for c in COLUMNS) for r in read_table(spark, odd_dir, "served_jobs").collect()}

    def as_float(v):
        if v is None:
            return None
        text = v.strip(" ")
        if not number.match(text):
            return None
        import numpy as np

        return float(np.float32(float(text)))

    def text(v):
        if v is None or isinstance(v, str):
            return v
        if isinstance(v, (dict, list)):
            return json.dumps(v, separators=(",", ":"))
        return json.dumps(v)

    for (partition, offset), value in sorted(records.items(), key=lambda kv: (kv[0][1], kv[0][0])):
        if value is None:
            continue
        try:
            env = json.loads(bytes(value).decode("utf-8", errors="replace"))
        except ValueError:
            continue
        payload = env.get("payload") if isinstance(env, dict) else None
        if not isinstance(payload, dict):
            continue
        after, before = payload.get("after"), payload.get("before")
        if isinstance(after, dict) and after.get("job_id") is not None:
            row = tuple(as_float(text(after.get(c))) if c in ("pay_from", "pay_to") else text(after.get(c)) for c in COLUMNS)
            if all(row[i] is None or len(row[i]) <= POSTINGS.widths[c] for i, c in enumerate(COLUMNS) if c in POSTINGS.widths):
                state[row[0]] = row
        elif payload.get("op") == "d" and isinstance(before, dict) and before.get("job_id") is not None:
            state.pop(before["job_id"], None)
    from collections import Counter

    got = [tuple(r) for r in changes.upsert_jobs_latest(spark, odd_dir).select(*COLUMNS).collect()]
    assert Counter(got) == Counter(state.values())


def test_activity_follows_both_streams(spark, odd_dir):
    """Several batches, a retried one and a replay give the counts of the final tables."""
    log, postings, checkpoint = _segmented(spark, odd_dir)
    events = ServingTable(spark, f"{checkpoint}-events", TRACKING)
    activity = ActivityTable(f"{checkpoint}-activity", postings, events)
    stream = lambda: stream_change_log(spark, log, 12)
    run_to_end(stream(), activity.writer(checkpoint), checkpoint)
    served = {r.job_id: r for r in serving.serve_jobs(spark, odd_dir).collect()}
    want = {job: [r.company_name, r.title, r.minor_category, 0, 0, 0, 0, None] for job, r in served.items()}
    for row in serving.serve_tracking(spark, odd_dir).withColumns({"kind": event_type(), "at": parse_event_time("ts")}).collect():
        if row.job_id in want:
            counts = want[row.job_id]
            if row.kind in (kinds := ["click", "conversion", "qualified", "unqualified"]):
                counts[3 + kinds.index(row.kind)] += 1
            counts[7] = max(filter(None, (counts[7], row["at"])), default=None)
    found = lambda df: {r[0]: list(r)[1:] for r in df.collect()}
    assert found(activity.rows()) == want
    activity.update(writer_id(checkpoint), 1)
    run_to_end(stream(), activity.writer(f"{checkpoint}-2"), f"{checkpoint}-2")
    assert found(activity.rows()) == want
    assert found(serving.live_posting_activity(spark, odd_dir)) == want


def test_large_batches_are_never_broadcast(spark, monkeypatch, written_plans):
    """Every batch counts as large here; the postings and events are made up for the test."""
    monkeypatch.setattr("tidemark.operators.keyed.BROADCAST_ROWS", 0, raising=False)
    run = new_run_dir(spark, "large-batches")
    served = log(spark, [(0, 0, change("1", title="held"))])
    ServingTable(spark, f"{run}/base", POSTINGS).write_first_wins(served, "base", 0)
    postings = ServingTable(spark, f"{run}/postings", POSTINGS, ServingTable(spark, f"{run}/base", POSTINGS).rows())
    activity = ActivityTable(f"{run}/activity", postings, ServingTable(spark, f"{run}/events", TRACKING))
    events = [change(job, uuid=f"u{n}", custom_track="click") for n, job in enumerate(["1", "2", "2", "9"])]
    clicks = log(spark, [(0, n, event) for n, event in enumerate(events)]).withColumn("topic", F.lit(TRACKING.topic))
    activity.writer("checkpoint")(clicks.unionByName(log(spark, [(0, 1, change("1", title="late")), (0, 2, change("2", title="new"))])), 0)
    found = activity.rows()
    found.write.format("noop").mode("overwrite").save()
    assert {r.job_id: (r.title, r.clicks) for r in found.collect()} == {"1": ("held", 1), "2": ("new", 2)}
    assert sum("SortMergeJoin" in plan for plan in written_plans) >= 4
    assert not [plan for plan in written_plans if "BroadcastHashJoin" in plan]
