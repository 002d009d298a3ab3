"""Order-dependent operators on built inputs: hot groups, bucket edges, ties."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators.changelog import offset_gaps
from tidemark.operators.ordinal import group_index
from tidemark.operators.sessions import late_events, user_sessions


def test_group_index_dense_with_a_hot_group(spark):
    # One group holds most rows, so it spans many range partitions.
    rows = [("hot", i) for i in range(5000)] + [(f"g{i % 7}", i) for i in range(700)]
    df = spark.createDataFrame(rows, "g string, o long")
    indexed = group_index(df, ["g"], ["o"], name="pos", num_partitions=16)
    got = {}
    for r in indexed.collect():
        got.setdefault(r.g, []).append((r.o, r.pos))
    for pairs in got.values():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(len(pairs)))


def test_group_index_without_groups(spark):
    df = spark.range(3000).select((F.col("id") * 7 % 3001).alias("o"))
    indexed = group_index(df, [], ["o"], name="pos", num_partitions=8)
    pairs = sorted((r.o, r.pos) for r in indexed.collect())
    assert [p for _, p in pairs] == list(range(3000))


def _tracking(spark, rows):
    return spark.createDataFrame(rows, "uuid string, uid string, job_id string, ts string, updated_at string")


def _brute_sessions(events, gap):
    out = []
    by_user = {}
    for uid, job, t in events:
        by_user.setdefault(uid, []).append((t, job))
    for uid, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        start = prev = None
        jobs, n = set(), 0
        for t, job in evs:
            if prev is not None and (t - prev).total_seconds() > gap:
                out.append((uid, start, prev, n, len(jobs)))
                start, jobs, n = None, set(), 0
            if start is None:
                start = t
            n += 1
            if job is not None:
                jobs.add(job)
            prev = t
        out.append((uid, start, prev, n, len(jobs)))
    return sorted(out)


def test_sessions_match_brute_force_across_bucket_edges(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 11, 1)
    events, rows = [], []
    for i in range(1500):
        uid = "heavy" if i % 3 else f"u{i % 11}"
        # Gaps cluster around the 1800-second limit and the 300-second buckets; some times repeat.
        t = base + dt.timedelta(seconds=rnd.choice([0, 299, 300, 1799, 1800, 1801, 3600, 17]) + rnd.randint(0, 40000))
        job = None if i % 13 == 0 else f"j{i % 5}"
        events.append((uid, job, t))
        rows.append((f"id{i}", uid, job, t.strftime("%Y-%m-%d %H:%M:%S"), f"2026-11-02T00:00:{i % 60:02d}"))
    rows.append(("bad", "heavy", "j1", "not a time", "2026-11-02T00:00:00"))
    got = sorted(tuple(r) for r in user_sessions(_tracking(spark, rows)).collect())
    assert got == _brute_sessions(events, 1800)


def test_late_events_match_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 11, 1)
    rows, parsed = [], []
    for i in range(800):
        t = base + dt.timedelta(seconds=rnd.randint(0, 20000))
        loaded = f"2026-11-03T{rnd.randint(0, 2):02d}:{rnd.randint(0, 59):02d}:{rnd.randint(0, 59):02d}"
        rows.append((f"id{i}", "u", "j", t.strftime("%Y-%m-%d %H:%M:%S"), loaded))
        parsed.append((f"id{i}", t, loaded))
    expected = []
    for uuid, t, loaded in parsed:
        earlier = [e for _, e, l in parsed if l < loaded]
        if earlier and (max(earlier) - t).total_seconds() > 3600:
            expected.append((uuid, t, int((max(earlier) - t).total_seconds())))
    got = sorted(tuple(r) for r in late_events(_tracking(spark, rows)).collect())
    assert got == sorted(expected)


def test_offset_gaps_across_blocks(spark):
    present = [0, 1, 2, 5, 6, 20, 21, 22, 40]
    log = spark.createDataFrame([("t", 0, o) for o in present] + [("t", 0, 5)], "topic string, `partition` int, `offset` long")
    got = sorted(tuple(r) for r in offset_gaps(log, block=8).collect())
    assert got == [("t", 0, 3, 4, 2), ("t", 0, 7, 19, 13), ("t", 0, 23, 39, 17)]


def test_linked_groups_follow_long_chains(spark):
    from tidemark.operators.components import linked_groups

    # Rows made up for the test: row i shares a key with row i+1 alternately through
    # column a and column b, so the whole chain is one group reachable only transitively.
    n = 64
    rows = [(f"r{i:03d}", f"a{i // 2}", f"b{(i + 1) // 2}") for i in range(n)] + [("solo", "x", "y")]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    got = sorted(tuple(r) for r in linked_groups(df, "id", [[F.col("a")], [F.col("b")]]).collect())
    assert got == sorted((f"r{i:03d}", "r000", n) for i in range(n))


def test_group_index_and_publish_on_empty_input(spark):
    import uuid

    from tidemark.session import work_root
    from tidemark.sinks.log import publish

    empty = spark.createDataFrame([], "g string, o long")
    assert group_index(empty, ["g"], ["o"]).count() == 0
    records = spark.createDataFrame([], "topic string, key binary, value binary")
    assert publish(records, f"{work_root(spark)}/empty-log-{uuid.uuid4().hex[:8]}").count() == 0
