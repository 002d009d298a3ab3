"""Appending to an existing change log, and how far served rows lag behind their source."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from tests.test_bad_records import change, log, new_table
from tidemark.functions.envelope import key_value
from tidemark.plans import changes, serving
from tidemark.session import new_run_dir
from tidemark.sinks.log import AppendedLog
from tidemark.sources.tables import read_table
from tidemark.specs import POSTINGS


def check_appended(held, added, key="job_id"):
    """Offsets continue without gap or repeat, and a job stays in the partition that has all its records."""
    heads, homes = defaultdict(lambda: -1), defaultdict(set)
    for row in held:
        heads[row["partition"]] = max(heads[row["partition"]], row["offset"])
        if row["key"]:
            parsed = json.loads(bytes(row["key"]))
            homes[parsed.get("payload", parsed)[key]].add(row["partition"])
    offsets = defaultdict(list)
    for row in added:
        offsets[row["partition"]].append(row["offset"])
        assert not heads or row["partition"] in heads
        assert len(homes[row["job_id"]]) != 1 or homes[row["job_id"]] == {row["partition"]}
    for partition, found in offsets.items():
        assert sorted(found) == list(range(heads[partition] + 1, heads[partition] + 1 + len(found)))


def test_appended_changes_continue_the_log(spark, odd_dir):
    held = read_table(spark, odd_dir, "change_log").where(F.col("topic") == POSTINGS.topic).collect()
    added = changes.append_to_change_log(spark, odd_dir).collect()
    want = {r.job_id: json.loads(bytes(r.value))["payload"]["after"] for r in changes.encode_envelope(spark, odd_dir).collect()}
    assert {r.job_id: json.loads(bytes(r.value))["payload"]["after"] for r in added} == want and len(added) == len(want)
    check_appended(held, added)


def records(spark, jobs):
    rows = [(POSTINGS.topic, json.dumps({"payload": {"job_id": job}}).encode(), change(job).encode()) for job in jobs]
    return spark.createDataFrame(rows, "topic string, key binary, value binary")


def test_runs_follow_each_other_and_retries_replace_themselves(spark):
    none = log(spark, [(0, 1, "x")]).where("false")
    store = AppendedLog(spark, f"{new_run_dir(spark, 'appended')}/log", none)
    named = lambda df: [r.asDict() for r in df.withColumn("job_id", key_value("key", "job_id")).collect()]
    first = named(store.append(records(spark, map(str, range(50))), "monday", "job_id"))
    check_appended([], first)
    assert {r["partition"] for r in first} <= {0, 1, 2, 3} and min(r["offset"] for r in first) == 0
    for _ in range(2):
        second = named(store.append(records(spark, map(str, range(25, 90))), "tuesday", "job_id"))
        check_appended(first, second)
    assert store.records().count() == 50 + 65
    assert store.append(records(spark, ["1"]).where("false"), "wednesday", "job_id").count() == 0


def test_freshness_adds_up_to_the_served_rows(spark, small_dir):
    found = serving.served_jobs_freshness(spark, small_dir).collect()
    served, base = serving.serve_jobs(spark, small_dir), read_table(spark, small_dir, "served_jobs")
    assert sum(r["rows"] for r in found) == served.count() - base.count()


def test_lag_per_batch(spark):
    timed = lambda job, source: json.dumps({"payload": {"op": "c", "source": source, "after": {"job_id": job}}})
    table = new_table(spark)
    table.write_first_wins(log(spark, [(0, 5, timed("1", {"ts_ms": 5000})), (0, 6, timed("2", {"ts_ms": 2000})), (0, 7, timed("3", {"ts_ms": "soon"}))]), "w", 0)
    table.write_first_wins(log(spark, [(0, 1, timed("1", {"ts_ms": 1000})), (0, 8, timed("4", None)), (0, 9, timed("2", {"ts_ms": 1}))]), "w", 1)
    found = {r.batch_id: r for r in table.freshness().collect()}
    assert {b: r["rows"] for b, r in found.items()} == {0: 2, 1: 2}  # the earlier event of job 1 came with the later batch
    for batch, least in ((0, 2), (1, 1)):
        row, since = found[batch], dt.datetime(1970, 1, 1, 0, 0, least)
        with_zone = row.written_at.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert row.max_lag_ms == row.min_lag_ms == (with_zone - since) // dt.timedelta(milliseconds=1)
