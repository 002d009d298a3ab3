"""Capture, encoding and publishing: exact round trips and log laws."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tidemark.operators.decode import decode_changes
from tidemark.plans import changes
from tidemark.sources.tables import at_snapshot, read_table
from tidemark.specs import POSTINGS, TRACKING


def test_encode_envelope_round_trip(spark, small_dir):
    captured = {r.job_id: r.asDict() for r in changes.capture_changes(spark, small_dir).collect()}
    encoded = changes.encode_envelope(spark, small_dir).collect()
    assert len(encoded) == len(captured)
    for row in encoded:
        key = json.loads(bytes(row.key).decode("utf-8"))
        value = json.loads(bytes(row.value).decode("utf-8"))["payload"]
        source = captured[row.job_id]
        assert key["payload"]["job_id"] == row.job_id
        assert value["op"] == source["op"]
        if source["op"] == "d":
            assert value["after"] is None
            assert value["before"]["job_id"] == row.job_id
            assert all(v is None for k, v in value["before"].items() if k != "job_id")
        else:
            assert value["before"] is None
            after = value["after"]
            assert set(after) == set(POSTINGS.source_columns)
            for name in POSTINGS.source_columns[:-1]:
                assert after[name] == source[name]
            if source["updated_at"] is not None:
                import datetime as dt

                micros = (source["updated_at"] - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
                assert after["updated_at"] == micros


def test_capture_swap_turns_inserts_into_deletes(spark, small_dir):
    from tidemark.operators.capture import capture_changes

    snaps = read_table(spark, small_dir, "posting_snapshots")
    old = at_snapshot(snaps, "earliest").select(*POSTINGS.source_columns)
    new = at_snapshot(snaps, "latest").select(*POSTINGS.source_columns)
    forward = {r.job_id: r.op for r in capture_changes(old, new, POSTINGS).collect()}
    backward = {r.job_id: r.op for r in capture_changes(new, old, POSTINGS).collect()}
    swap = {"c": "d", "d": "c", "u": "u"}
    assert backward == {k: swap[v] for k, v in forward.items()}


def _assert_dense(log):
    per_partition = {}
    for r in log.select("topic", "partition", "offset").collect():
        per_partition.setdefault((r.topic, r.partition), []).append(r.offset)
    for offsets in per_partition.values():
        assert sorted(offsets) == list(range(len(offsets)))


def test_publish_changes_log_laws(spark, small_dir):
    log = changes.publish_changes(spark, small_dir)
    encoded = changes.encode_envelope(spark, small_dir)
    def content(rows):
        out = []
        for r in rows:
            payload = json.loads(bytes(r.value).decode("utf-8"))["payload"]
            out.append((bytes(r.key), payload["op"], json.dumps(payload["before"], sort_keys=True), json.dumps(payload["after"], sort_keys=True)))
        return sorted(out)

    assert content(log.collect()) == content(encoded.collect())
    _assert_dense(log)
    partitions_per_key = log.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count()
    assert partitions_per_key == 0


def test_publish_tracking_snapshot_decodes_back(spark, odd_dir):
    log = changes.publish_tracking_snapshot(spark, odd_dir)
    store = read_table(spark, odd_dir, "tracking_store")
    assert log.count() == store.count()
    _assert_dense(log)
    first = json.loads(bytes(log.first().value).decode("utf-8"))["payload"]
    stored = {r.uuid: r.asDict() for r in store.collect()}
    assert first["op"] == "r" and first["before"] is None
    assert first["after"] == stored[first["after"]["uuid"]]
    decoded = decode_changes(log.withColumn("timestamp", F.current_timestamp()), TRACKING)
    got = sorted(tuple(r) for r in decoded.select(*TRACKING.serving_columns).collect())
    want = sorted(tuple(r) for r in store.select(*TRACKING.serving_columns).collect())
    assert got == want


def test_publish_posting_changes_replays_to_latest(spark, small_dir):
    log = changes.publish_posting_changes(spark, small_dir)
    _assert_dense(log)
    rows = []
    for r in log.collect():
        payload = json.loads(bytes(r.value).decode("utf-8"))["payload"]
        rows.append((r.partition, r.offset, payload))
    state = {}
    for _, _, payload in sorted(rows, key=lambda x: (x[1], x[0])):
        if payload["op"] == "d":
            state.pop(payload["before"]["job_id"], None)
        else:
            state[payload["after"]["job_id"]] = payload["after"]
    latest = at_snapshot(read_table(spark, small_dir, "posting_snapshots")).collect()
    assert set(state) == {r.job_id for r in latest}
    for r in latest:
        assert state[r.job_id]["title"] == r.title and state[r.job_id]["pay_from"] == r.pay_from


def test_only_rows_near_a_change_are_compared(spark):
    from tidemark.operators.capture import capture_changes, in_changed_buckets
    from tidemark.specs import POSTINGS

    values = {c: F.lit(None).cast("string") for c in POSTINGS.source_columns if c not in ("job_id", "updated_at")}
    old = spark.range(3000).select(F.col("id").cast("string").alias("job_id"), *(v.alias(c) for c, v in values.items()), F.lit(None).cast("timestamp_ntz").alias("updated_at"))
    changed = F.col("job_id") == "7"
    new = old.withColumns({"title": F.when(changed, "x").when(F.col("job_id") == "9", "y"), "state": F.when(F.col("job_id") == "11", "x")}).where("job_id != '8'")
    new = new.unionByName(old.limit(1).withColumn("job_id", F.lit("new")))
    swapped = new.withColumns({"title": F.col("state"), "state": F.col("title")})
    assert {(r.job_id, r.op) for r in capture_changes(old, new, POSTINGS).collect()} == {("7", "u"), ("8", "d"), ("9", "u"), ("11", "u"), ("new", "c")}
    assert {r.job_id for r in capture_changes(new, swapped, POSTINGS).collect()} == {"7", "9", "11"}  # the same value in another column
    assert sum(df.count() for df in in_changed_buckets(old, new, POSTINGS)) < 30
