"""File round trips: what is written and read back equals the table it came from."""

from __future__ import annotations

from tidemark.plans import files, ingest
from tidemark.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_scan_text_numbers_lines_in_file_order(spark, odd_dir):
    lines = read_table(spark, odd_dir, "tracking_lines").select("line_no", "line")
    assert _rows(files.scan_text(spark, odd_dir)) == _rows(lines)


def test_sink_text_writes_repaired_lines_in_order(spark, odd_dir):
    assert _rows(files.sink_text(spark, odd_dir)) == _rows(ingest.repair_csv(spark, odd_dir))


def test_scan_csv_round_trip(spark, odd_dir):
    export = read_table(spark, odd_dir, "posting_export")
    expected = export.select("row_no", *[c for c in export.columns if c not in ("row_no", "_c0")])
    assert _rows(files.scan_csv(spark, odd_dir)) == _rows(expected)


def test_scan_change_stream_delivers_every_record(spark, odd_dir):
    log = read_table(spark, odd_dir, "change_log")
    cols = ["key", "value", "topic", "partition", "offset"]
    got = sorted((bytes(r.key or b""), bytes(r.value or b""), r.topic, r.partition, r.offset) for r in files.scan_change_stream(spark, odd_dir).select(*cols).collect())
    want = sorted((bytes(r.key or b""), bytes(r.value or b""), r.topic, r.partition, r.offset) for r in log.select(*cols).collect())
    assert got == want


def test_scan_text_numbers_across_many_splits(spark, tmp_path):
    from pyspark.sql import functions as F

    from tidemark.sinks.files import write_lines
    from tidemark.sources.lines import scan_text as read_text

    lines = spark.range(20000).select(F.col("id").alias("line_no"), F.format_string("line %d", "id").alias("line"))
    path = str(tmp_path / "numbers.txt")
    write_lines(lines, path)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        numbered = read_text(spark, path)
        assert numbered.rdd.getNumPartitions() > 4
        assert numbered.where(F.col("line") != F.format_string("line %d", "line_no")).count() == 0
        assert numbered.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_scan_pipe_file_reads_repaired_file(spark, odd_dir, tmp_path):
    from tidemark.sinks.files import write_lines
    from tidemark.sources.lines import scan_pipe_file

    path = str(tmp_path / "tracking_clean.csv")
    write_lines(ingest.repair_csv(spark, odd_dir), path)
    from_file = scan_pipe_file(spark, path)
    parsed = ingest.scan_pipe_csv(spark, odd_dir)
    names = [c for c in parsed.columns if c != "line_no"]
    assert from_file.columns == names
    assert _rows(from_file) == _rows(parsed.select(*names))


def test_the_writer_of_a_single_file_sorts_nothing(spark, tmp_path, written_plans):
    from pyspark.sql import functions as F

    from tidemark.sinks.files import write_lines

    lines = spark.range(50_000, numPartitions=7).select((49_999 - F.col("id")).alias("line_no"), F.format_string("line %d", 49_999 - F.col("id")).alias("line"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_lines(lines, str(tmp_path / "lines.txt"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    (part,) = (tmp_path / "lines.txt").glob("part-*")
    assert part.read_text().splitlines() == [f"line {n}" for n in range(50_000)]
    assert len(written_plans) == 1 and "Sort" not in written_plans[0]
