"""Column functions on hand-written edge cases (inputs made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import (
    blank_to_null,
    fold_case_accents,
    lenient_float,
    missing_to_null,
    parse_event_time,
    repair_line,
    strip_whitespace,
    surrogate_key,
    trim_field_quotes,
)
from tidemark.sources.lines import parse_pipe_lines


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {type_name}")


REPAIR_CASES = [
    ('"a,b,c"', "a|b|c"),
    ("a,b;;;", "a|b"),
    ('"a,b;;;"', "a|b"),
    ('"a,b";;;', '"a|b"'),
    ("a,b;;;;", "a|b;"),
    ('a,"x,y",b', 'a|"x|y"|b'),
    ('"a,""x"",b"', 'a|"x"|b'),
    ('a,"",b', 'a|"|b'),
    ('"a","b"', 'a"|"b'),
    ('"', ""),
    ("  \t a,b \r　", "a|b"),
    ("\u001c a \u001f", "a"),
    ("", ""),
]


def test_repair_line_cases(spark):
    df = one_column(spark, [i for i, _ in REPAIR_CASES])
    got = [r[0] for r in df.select(repair_line("c")).collect()]
    assert got == [o for _, o in REPAIR_CASES]


def test_strip_matches_python_strip(spark):
    # Every character Python's str.strip removes, plus a few it keeps.
    chars = [chr(i) for i in range(0x3001) if chr(i).isspace()] + ["​", "x"]
    values = [f"{ch}a{ch}" for ch in chars]
    got = [r[0] for r in one_column(spark, values).select(strip_whitespace("c")).collect()]
    assert got == [v.strip() for v in values]


FIELD_CASES = [('"a"', "a", "a"), ('""a""', '"a"', '"a"'), ('"a', "a", "a"), ('"', "", None), ('" a "', " a ", "a"),
               (' "a" ', ' "a" ', '"a"'), (None, None, None)]


def test_field_cleaning(spark):
    df = one_column(spark, [c[0] for c in FIELD_CASES])
    rows = df.select(trim_field_quotes("c").alias("q"), blank_to_null(trim_field_quotes("c")).alias("b")).collect()
    assert [(r.q, r.b) for r in rows] == [(c[1], c[2]) for c in FIELD_CASES]


def test_missing_tokens_are_exact(spark):
    values = ["NaN", " NaN ", "", "n/a", "N/a", "007", "5.0", None, "#N/A N/A", "null", "Null"]
    got = [r[0] for r in one_column(spark, values).select(missing_to_null("c")).collect()]
    assert got == [None, " NaN ", None, None, "N/a", "007", "5.0", None, None, None, "Null"]


def test_lenient_float(spark):
    values = ["1500.0", " 12 ", "1e3", "16777217", "", "n/a", "1,000", None, "negotiable", "2.53e+01", "12f", "NaN", ".5", "-3"]
    got = [r[0] for r in one_column(spark, values).select(lenient_float("c")).collect()]
    assert got == [1500.0, 12.0, 1000.0, 16777216.0, None, None, None, None, None, pytest.approx(25.3), None, None, 0.5, -3.0]


def test_parse_event_time(spark):
    values = ["2026-11-01 00:14:54", "0000-00-00 00:00:00", "2026-02-30 00:00:00", "2026-11-01T00:14:54Z", " 2026-11-01 00:14:54",
              "1793830055458", "", None, "2026-11-01 24:00:00", "2026-11-01 00:14:54.5"]
    got = [r[0] for r in one_column(spark, values).select(parse_event_time("c")).collect()]
    assert got == [dt.datetime(2026, 11, 1, 0, 14, 54)] + [None] * 9


def test_surrogate_key_layout(spark):
    df = spark.range(1000).select(surrogate_key(F.lit("file.csv"), F.col("id")).alias("k"))
    keys = [r.k for r in df.collect()]
    assert len(set(keys)) == 1000
    assert all(len(k) == 36 and k.count("-") == 4 and k == k.lower() for k in keys)
    again = [r.k for r in spark.range(1000).select(surrogate_key(F.lit("file.csv"), F.col("id")).alias("k")).collect()]
    assert keys == again


def test_fold_case_accents(spark):
    values = ["Café Service", "cafe service", "CAFE SERVICE", None, "Ｃafé", "İstanbul"]
    got = [r[0] for r in one_column(spark, values).select(fold_case_accents("c")).collect()]
    assert got[:4] == ["cafe service", "cafe service", "cafe service", None]
    assert got[5] == "istanbul"


def test_pipe_parsing(spark):
    lines = spark.createDataFrame([(0, "a|b|vp;;"), (1, '1|"x|y"|3'), (2, "1"), (3, "1||3")], "line_no long, line string")
    parsed = parse_pipe_lines(lines, ["a", "b", "vp"])
    rows = [tuple(r) for r in parsed.orderBy("line_no").collect()]
    assert rows == [(1, "1", '"x', 'y"'), (2, "1", None, None), (3, "1", None, "3")]


def test_random_key_layout(spark):
    from tidemark.functions import random_key

    keys = [r.k for r in spark.range(200).select(random_key().alias("k")).collect()]
    assert len(set(keys)) == 200 and all(len(k) == 36 for k in keys)
