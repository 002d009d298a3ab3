"""Budgets, lost events and erased people, each against a plain loop over the rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal

from tidemark.functions.text import WHITESPACE_CHARS
from tidemark.operators.budgets import budget_use
from tidemark.plans import analytics, changes, serving
from tidemark.sources.tables import at_snapshot, read_table
from tidemark.specs import TRACKING

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(text):
    text = (text or "").strip(" ")
    return Decimal(text) if NUMBER.fullmatch(text) else None


def click_time(row):
    if (row["custom_track"] or "").strip(WHITESPACE_CHARS).lower() != "click" or not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row["ts"] or ""):
        return None
    try:
        return dt.datetime.strptime(row["ts"], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def expected_use(tracking, postings):
    budgets, clicks, out = {}, defaultdict(list), {}
    for row in postings:
        budget = number(row["campaign_budget"])
        if row["campaign_id"] is not None and budget is not None:
            budgets[row["campaign_id"]] = min(budget, budgets.get(row["campaign_id"], budget))
    for row in tracking:
        if time := click_time(row):
            clicks[row["campaign_id"]].append((time, row["uuid"].encode(), number(row["bid"]) or Decimal(0)))
    for campaign, budget in budgets.items():
        spent, over, after = Decimal(0), None, 0
        for time, _, bid in sorted(clicks[campaign]):
            spent, after = spent + bid, after + (over is not None)
            over = over or (time if spent >= budget else None)
        out[campaign] = (float(budget), len(clicks[campaign]), float(spent), over, after)
    return out


def test_budget_use(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        postings = at_snapshot(read_table(spark, folder, "posting_snapshots"), "latest").collect()
        found = {r[0]: tuple(r)[1:] for r in analytics.campaign_budget_use(spark, folder).collect()}
        assert found == expected_use(read_table(spark, folder, "tracking_store").collect(), postings)


def test_budgets_that_run_out_within_a_second(spark):
    bids = [("0.1", 0), ("0.2", 0), ("-0.2", 0), ("0.05", 0), ("x", 1), (None, 1), ("0.15", 1), ("1e-1", 2), ("5", 3)]
    rows = [(f"{n:02}", c, "Click ", f"2026-11-01 00:00:0{s}", bid) for c in ("a", "b", "c", "d", None) for n, (bid, s) in enumerate(bids)]
    tracking = spark.createDataFrame(rows, "uuid string, campaign_id string, custom_track string, ts string, bid string")
    budgets = [("a", "0.3"), ("a", "9"), ("a", "none"), ("b", "0.31"), ("c", "100"), ("d", "0"), ("e", "1"), (None, "1"), ("f", None)]
    postings = spark.createDataFrame(budgets, "campaign_id string, campaign_budget string")
    found = {r[0]: tuple(r)[1:] for r in budget_use(tracking, postings).collect()}
    assert found == expected_use(tracking.collect(), postings.collect())
    assert found["a"][3:] == (dt.datetime(2026, 11, 1), 7)


def parsed(value):
    try:
        found = json.loads(bytes(value or b"").decode("utf-8", "replace"))
    except ValueError:
        return {}
    payload = found.get("payload") if isinstance(found, dict) else None
    return payload if isinstance(payload, dict) else {}


def test_lost_events_are_traced(spark, odd_dir):
    store = {r.uuid: r for r in read_table(spark, odd_dir, "tracking_store").collect()}
    log = read_table(spark, odd_dir, "change_log").where(f"topic = '{TRACKING.topic}'").collect()
    decoded = sorted(changes.decode_tracking_changes(spark, odd_dir).collect(), key=lambda r: (r.offset, r.partition))
    served, first, named = {}, {}, {}
    for row in decoded:
        first.setdefault(row.uuid, row)
        if all(len(row[c] or "") <= 50 for c in TRACKING.serving_columns):
            served.setdefault(row.uuid, row)
    for row in sorted(log, key=lambda r: (r.offset, r.partition)):
        if row.key and (uuid := parsed(row.key).get("uuid")):
            named.setdefault(uuid, row)
    assert served.keys() == {r.uuid for r in serving.serve_tracking(spark, odd_dir).collect()}
    want = set()
    for uuid, row in store.items():
        if uuid in served:
            if any(served[uuid][c] != row[c] for c in TRACKING.serving_columns):
                want.add((uuid, "different", served[uuid].partition, served[uuid].offset))
        elif uuid in first:
            want.add((uuid, "rejected", first[uuid].partition, first[uuid].offset))
        elif uuid in named:
            want.add((uuid, "lost_in_decoding", named[uuid].partition, named[uuid].offset))
        else:
            want.add((uuid, "not_captured", None, None))
    want |= {(uuid, "unknown", row.partition, row.offset) for uuid, row in served.items() if uuid not in store}
    found = [tuple(r) for r in analytics.trace_tracking_events(spark, odd_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_a_person_is_erased_everywhere(spark, odd_dir):
    store = read_table(spark, odd_dir, "tracking_store").collect()
    log = read_table(spark, odd_dir, "change_log").collect()
    busiest = max({r.uid for r in store if r.uid}, key=lambda uid: sum(r.uid == uid for r in store))
    for uid in (changes.ERASED_USER, busiest, "nobody"):
        sides = lambda r: [s for s in (parsed(r.value).get("before"), parsed(r.value).get("after")) if isinstance(s, dict)] if r.topic == TRACKING.topic else []
        theirs = {r.uuid for r in store if r.uid == uid}
        theirs |= {s.get("uuid") for r in log if any(s.get("uid") == uid for s in sides(r)) for s in sides(r)}
        theirs -= {None, ""}
        about = lambda r: any(s.get("uid") == uid or s.get("uuid") in theirs for s in sides(r)) or (
            r.topic == TRACKING.topic and r.key is not None and parsed(r.key).get("uuid") in theirs
        )
        want = [r for r in log if not about(r)]
        found = changes.erase_user(spark, odd_dir, uid).collect()
        order = lambda r: (r.topic, r.partition, r.offset)
        assert sorted(found, key=order) == sorted(want, key=order)
        assert (len(found) == len(log)) == (uid == "nobody" or not any(map(about, log)))
