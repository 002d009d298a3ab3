"""As-of joins of events against brute force, recovered export lines, and rejects of the tracking load."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.functions.times import parse_event_time
from tidemark.operators.attribution import attribute_conversions
from tidemark.operators.tracking import event_type
from tidemark.plans import analytics, changes, ingest
from tidemark.sinks.files import AppendTable, OffsetStore
from tidemark.sources.lines import parse_quoted_lines
from tidemark.sources.tables import read_table

TRACKING = "uuid string, uid string, job_id string, custom_track string, ts string, publisher_id string, campaign_id string, utm_source string"


def test_conversions_credit_the_latest_click(spark):
    # Events made up for the test.
    at = lambda day, time: f"2026-03-{day:02d} {time}"
    rows = [
        ("k1", "u", "j", "click", at(1, "10:00:00"), "p1", "c1", "s1"),
        ("k2", "u", "j", " CLICK", at(1, "10:05:00"), "p2", None, "s2"),
        ("k3", "u", "j", "click", at(1, "10:05:00"), "p3", "c3", None),
        ("k4", "u", "other", "click", at(4, "09:00:00"), "p4", "c4", "s4"),
        ("k5", None, "j", "click", at(1, "10:00:00"), "p5", "c5", "s5"),
        ("same-day", "u", "j", "conversion", at(1, "10:04:59"), None, None, None),
        ("same-time", "u", "j", "conversion", at(1, "10:05:00"), None, None, None),
        ("days-later", "u", "j", "Conversion ", at(5, "00:00:00"), None, None, None),
        ("too-early", "u", "j", "conversion", at(1, "09:59:59"), None, None, None),
        ("no-user", None, "j", "conversion", at(2, "10:00:00"), None, None, None),
        ("no-time", "u", "j", "conversion", "soon", None, None, None),
    ]
    found = attribute_conversions(spark.createDataFrame(rows, TRACKING)).collect()
    assert {r.uuid: (r.click_uuid, r.publisher_id, r.seconds) for r in found} == {
        "same-day": ("k1", "p1", 299),
        "same-time": ("k3", "p3", 0),
        "days-later": ("k3", "p3", 3 * 86400 + 13 * 3600 + 55 * 60),
        "too-early": (None, None, None),
        "no-user": (None, None, None),
    }
    assert len(found) == 5


def test_conversions_match_brute_force(spark, small_dir):
    tracking = read_table(spark, small_dir, "tracking_store")
    events = tracking.select("uuid", "uid", "job_id", event_type().alias("kind"), parse_event_time("ts").alias("t")).where("t IS NOT NULL").collect()
    clicks = defaultdict(list)
    for e in events:
        if e.kind == "click" and None not in (e.uid, e.job_id):
            clicks[e.uid, e.job_id].append((e.t, e.uuid))
    expected = sorted(
        (e.uuid, max((c for c in clicks[e.uid, e.job_id] if c[0] <= e.t), default=(None, None))[1] or "") for e in events if e.kind == "conversion"
    )
    assert sorted((r.uuid, r.click_uuid or "") for r in analytics.attribute_conversions(spark, small_dir).collect()) == expected


def test_events_get_the_posting_of_their_time(spark, small_dir):
    versions = defaultdict(list)
    for v in changes.job_history(spark, small_dir).where("valid_from IS NOT NULL").withColumn("since", F.col("valid_from").cast("timestamp_ntz")).collect():
        versions[v.job_id].append((v.offset, v.partition, v.since, v.minor_category))
    found = analytics.enrich_tracking_events(spark, small_dir).collect()
    assert len(found) == read_table(spark, small_dir, "tracking_store").count()
    for e in found:
        known = versions[e.job_id] if e.event_time else []
        valid = [v for v in known if v[2] <= e.event_time]
        best = max(valid, key=lambda v: v[:2]) if valid else min(known, key=lambda v: v[:2], default=(None,) * 4)
        assert (e.offset, e.partition, e.minor_category) == (best[0], best[1], best[3])
    assert any(e.offset is not None for e in found)


def test_quoted_lines_keep_commas_inside_values(spark):
    lines = [
        "a,agent,z",
        ' "1,""x, y"",3";;; ',
        '1,"say ""hi"", you",3;',
        "1,Mozilla, like Gecko, Safari,3",
        "1,2",
        " , ,\t",
        '"",b,""',
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    found = {r[0]: tuple(r)[1:] for r in parse_quoted_lines(rows, ["a", "agent", "z"], joined="agent").collect()}
    assert found == {
        1: ("1", "x, y", "3"),
        2: ("1", 'say "hi", you', "3"),
        3: ("1", "Mozilla, like Gecko, Safari", "3"),
        5: (None, None, None),
        6: (None, "b", None),
    }


def test_tracking_rejects_are_kept_once(spark, tmp_path):
    lines = ["create_time,bid,job_id", "t1,1,j", "t2,1", "t3,1,j,more", '" ",1,j', " ,1", "t4,2,j"]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    saved = spark.createDataFrame([("tracking_clean.csv", 1)], "file_name string, next_row long")
    columns = ["uuid", *ingest.TRACKING_FIELDS, "updated_at"]
    table = AppendTable(spark, f"{tmp_path}/table", columns)
    for attempt in range(2):  # the second run repeats a load whose offset was never recorded
        offsets = OffsetStore(spark, f"{tmp_path}/offsets-{attempt}", initial=saved)
        assert ingest.load_tracking(spark, rows, table, offsets, rejects_path=f"{tmp_path}/rejects").count() == 5
    found = spark.read.parquet(f"{tmp_path}/rejects").collect()
    assert sorted((r.line_no, r.reason, r.line) for r in found) == [
        (2, "short", "t2,1"), (3, "long", "t3,1,j,more"), (4, "null_key", '" ",1,j'), (5, "short", " ,1"),
    ]
