"""Serving and history on made-up change records: bad values, any delivery order, retries."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from tidemark.functions.numbers import lenient_float
from tidemark.functions.text import fold_case_accents
from tidemark.functions.times import parse_event_time
from tidemark.operators.changelog import profile
from tidemark.operators.decode import quarantine_reasons
from tidemark.operators.history import job_history
from tidemark.session import work_root
from tidemark.specs import POSTINGS
from tidemark.streaming.serving import ServingTable


def change(job, op="c", ts_ms=1_700_000_000_000, before=None, **after):
    return json.dumps({"payload": {"op": op, "ts_ms": ts_ms, "before": before, "after": {"job_id": job, **after}}})


def log(spark, records):
    rows = [(b"k", value.encode(), POSTINGS.topic, p, o, dt.datetime(2026, 11, 1), 0) for p, o, value in records]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, `partition` int, `offset` long, `timestamp` timestamp, timestampType int")


def new_table(spark):
    return ServingTable(spark, f"{work_root(spark)}/made-{uuid.uuid4().hex[:8]}", POSTINGS)


def served(table):
    return {r.job_id: r.title for r in table.rows().collect()}


def test_bad_records_stop_nothing(spark):
    good = change("1", title="good")
    records = log(spark, [
        (0, 1, change("1", ts_ms="soon", title="no time")),
        (0, 2, good.replace('"1"', '"2"') + " trailing"),
        (0, 3, "{'payload': {'op': 'c', 'after': {'job_id': '3'}}}"),
        (0, 4, good.replace('"good"', "NaN").replace('"1"', '"4"')),
        (0, 5, change("5", title="kept")),
        (0, 6, change("5", op="d", before={"job_id": "5"}, title="gone")),
    ])
    table = new_table(spark)
    table.write_first_wins(records, "w", 0)
    assert served(table) == {"1": "no time", "5": "kept"}
    assert {r.offset: r.reason for r in quarantine_reasons(records, [POSTINGS]).collect()} == {2: "malformed", 3: "malformed", 4: "malformed"}
    history = {r.job_id: (r.version, r.is_current) for r in job_history(records).collect()}
    assert history == {"1": (1, True), "5": (1, False)}


def test_values_that_close_their_own_object_are_malformed(spark):
    good = change("1", title="good")
    endings = ["", "  \n", ',"x":{}', "} trailing", "] trailing", ",{}", "}{", ',"x":[{}', '],"x":[{}', " x"]
    records = log(spark, [(0, n, good + end) for n, end in enumerate(endings)] + [(0, 90, "[" + good + "]"), (0, 91, "null"), (0, 92, "")])
    bad = {r.offset: r.reason for r in quarantine_reasons(records, [POSTINGS]).collect()}
    assert bad == dict.fromkeys([*range(2, len(endings)), 90, 91, 92], "malformed")
    counts = profile(records).first()
    assert (counts.malformed, counts.c) == (len(endings) + 1, 2)


def test_the_earliest_event_is_served_however_it_arrives(spark):
    records = [(0, 400, change("1", title="late", minor_category="a")), (1, 350, change("1", title="early", minor_category="b"))]
    for batches in ([records], [records[:1], records[1:]], [records[1:], records[:1]]):
        table = new_table(spark)
        for number, batch in enumerate(batches):
            table.write_first_wins(log(spark, batch), "w", number, count_column="minor_category")
        table.write_first_wins(log(spark, batches[-1]), "w", len(batches) - 1, count_column="minor_category")  # a retry
        assert served(table) == {"1": "early"}
        assert [tuple(r) for r in table.category_counts().collect()] == [("b", 1)]


def test_a_retry_keeps_the_write_time(spark):
    table, records = new_table(spark), log(spark, [(0, 1, change("1"))])
    table.write_first_wins(records, "w", 0)
    before = table.rows().collect()
    table.write_first_wins(records, "w", 0)
    assert table.rows().collect() == before


def test_line_ends_and_marks(spark):
    row = spark.createDataFrame([("12\n", "2026-11-01 00:00:00\n", "Café⃝")], "n string, t string, c string")
    found = row.select(lenient_float("n").alias("n"), parse_event_time("t").alias("t"), fold_case_accents("c").alias("c")).first()
    assert tuple(found) == (None, None, "cafe")
