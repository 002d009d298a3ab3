"""Decoding and quarantine on hand-written change records (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tidemark.operators.changelog import profile
from tidemark.operators.decode import decode_changes, quarantine_reasons
from tidemark.operators.history import change_events
from tidemark.specs import EntitySpec

SPEC = EntitySpec(table="items", key="id", source_columns=["id", "p"], serving_columns=["id", "p"], widths={"id": 50, "p": 50})

CASES = [
    ('{"payload":{"op":"c","after":{"id":"1","p":"5","x":"y"}}}', ("1", "5"), None),
    ('{"payload":{"after":{"id":3,"p":1.50}}}', ("3", "1.5"), None),
    ('{"payload":{"after":{"id":"4","p":{"a":1}}}}', ("4", '{"a":1}'), None),
    ('{"payload":{"after":{"id":""}}}', ("", None), None),
    ('{"payload":{"op":"d","before":{"id":"1"},"after":null}}', None, None),
    (None, None, "tombstone"),
    ('{"op":"c","after":{"id":"2"}}', None, "no_payload"),
    ('{"payload":{"after":{"ID":"6"}}}', None, "null_key"),
    ("not json", None, "malformed"),
    ('{"payload":{"after":{"id":"5"},"op":', None, "malformed"),
    ('{"payload":{"op":"u","after":"text"}}', None, "no_after"),
    ('{"payload":"x"}', None, "no_payload"),
]


def _log(spark):
    rows = [
        (b'{"id":"k"}', None if v is None else v.encode("utf-8"), SPEC.topic, 0, i, dt.datetime(2026, 11, 1), 0)
        for i, (v, _, _) in enumerate(CASES)
    ]
    rows.append((b"k", b'\xff\xfe{"payload":{"after":{"id":"9"}}}', SPEC.topic, 0, len(CASES), dt.datetime(2026, 11, 1), 0))
    return spark.createDataFrame(rows, "key binary, value binary, topic string, `partition` int, `offset` long, `timestamp` timestamp, timestampType int")


def test_decoded_rows(spark):
    got = {r.offset: (r.id, r.p) for r in decode_changes(_log(spark), SPEC).collect()}
    expected = {i: row for i, (_, row, _) in enumerate(CASES) if row is not None}
    assert got == expected


def test_quarantine_reasons(spark):
    got = {r.offset: r.reason for r in quarantine_reasons(_log(spark), [SPEC]).collect()}
    expected = {i: reason for i, (_, _, reason) in enumerate(CASES) if reason is not None}
    expected[len(CASES)] = "malformed"
    assert got == expected


def test_deletes(spark):
    assert [(r.offset, r.id) for r in change_events(_log(spark), SPEC).where("is_delete").collect()] == [(4, "1")]


def test_profile_counts(spark):
    row = profile(_log(spark).unionByName(_log(spark).limit(2))).first()
    assert row.records == len(CASES) + 1
    assert row.redelivered == 2
    assert row.tombstones == 1
    # Well formed means an object payload with a text op; records without an op count as malformed here.
    assert (row.c, row.u, row.d, row.r) == (1, 1, 1, 0)
    assert row.malformed == 9
