"""Quoted CSV read by many tasks, against Python's own reader."""

from __future__ import annotations

import csv
import random

from tidemark.sources.lines import csv_records, scan_csv


def in_small_splits(spark, split_bytes, read):
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return read()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_one_file_with_line_breaks_in_values_is_read_by_many_tasks(spark, tmp_path):
    random.seed(6)
    value = lambda: "".join(random.choice(["a", "é漢", ",", '"', "\n", " ", "x" * 40, "\n\n"]) for _ in range(random.randint(0, 9)))
    rows = [[str(i), value(), value()] for i in range(400)] + [["400", "\n" * 3000, '"'], ["401", "", " pad "]]
    for part in range(2):
        with open(tmp_path / f"part-{part}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\n")
            writer.writerows([["id", "first, name", 'the "second"'], *rows[part::2]])
    for split_bytes in (700, 1 << 27):
        found = in_small_splits(spark, split_bytes, lambda: scan_csv(spark, str(tmp_path)).collect())
        assert found[0].asDict().keys() == {"id", "first, name", 'the "second"'}
        assert sorted(map(list, found)) == sorted(rows), split_bytes
    assert in_small_splits(spark, 700, lambda: csv_records(spark, str(tmp_path)).count()) == len(rows) + 2


def test_unquoted_and_windows_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,,note\r\n1,x,\r\n2,"","y\r\nz"\r\n\r\n3,"q""",last')
    rows = [tuple(r) for r in scan_csv(spark, str(tmp_path / "a.csv")).collect()]
    assert sorted(rows) == [("1", "x", None), ("2", "", "y\r\nz"), ("3", 'q"', "last")]
    (tmp_path / "empty.csv").write_text("")
    assert scan_csv(spark, str(tmp_path / "empty.csv")).count() == 0
