"""Loading the exports: offsets, first-wins inserts, resumable tracking loads."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tidemark.plans import ingest
from tidemark.session import work_root
from tidemark.sinks.files import OffsetStore
from tidemark.sources.tables import read_table
from tidemark.specs import POSTINGS_FILE, TRACKING_FIELDS, TRACKING_FILE


def _run(spark, name):
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def test_ingest_jobs_rerun_adds_nothing(spark, odd_dir):
    run = _run(spark, "jobs")
    offsets = OffsetStore(spark, f"{run}/offsets", initial=read_table(spark, odd_dir, "load_offsets"))
    table = ingest.postings_table(spark, odd_dir, run)
    export = read_table(spark, odd_dir, "posting_export")
    first = ingest.load_postings(spark, export, table, offsets, f"{run}/rejects")
    inserted = first.count()
    expected = ingest.insert_if_absent(spark, odd_dir)
    start = offsets.get(POSTINGS_FILE)
    assert start == export.agg(F.max("row_no")).first()[0] + 1
    pending = export.where(F.col("row_no") >= read_table(spark, odd_dir, "load_offsets").where(F.col("file_name") == POSTINGS_FILE).first().next_row)
    assert first.select("job_id").distinct().count() == inserted
    assert inserted <= expected.count() and inserted > 0 or pending.count() == 0
    again = ingest.load_postings(spark, export, table, offsets, f"{run}/rejects")
    assert again.count() == 0


def test_ingest_jobs_split_load_equals_single_load(spark, small_dir):
    export = read_table(spark, small_dir, "posting_export")
    offsets_table = spark.createDataFrame([(POSTINGS_FILE, 0)], "file_name string, next_row bigint")
    single_run = _run(spark, "single")
    single = ingest.load_postings(spark, export, ingest.postings_table(spark, small_dir, single_run),
                                  OffsetStore(spark, f"{single_run}/o", initial=offsets_table), f"{single_run}/r")
    split_run = _run(spark, "split")
    table = ingest.postings_table(spark, small_dir, split_run)
    offsets = OffsetStore(spark, f"{split_run}/o", initial=offsets_table)
    half = export.count() // 2
    ingest.load_postings(spark, export.where(F.col("row_no") < half), table, offsets, f"{split_run}/r")
    ingest.load_postings(spark, export, table, offsets, f"{split_run}/r")
    cols = [c for c in single.columns if c != "updated_at"]
    assert sorted(tuple(r) for r in table.appended().select(*cols).collect()) == sorted(tuple(r) for r in single.select(*cols).collect())


def test_ingest_tracking_matches_cleaned_lines(spark, odd_dir):
    loaded = ingest.ingest_tracking(spark, odd_dir)
    n = {r.file_name: r.next_row for r in read_table(spark, odd_dir, "load_offsets").collect()}.get(TRACKING_FILE) or 0
    cleaned = ingest.clean_tracking_fields(spark, odd_dir).where(F.col("line_no") - 1 >= n)
    assert sorted(tuple(r) for r in loaded.select(*TRACKING_FIELDS).collect()) == sorted(tuple(r) for r in cleaned.select(*TRACKING_FIELDS).collect())
    assert loaded.select("uuid").distinct().count() == loaded.count()
    store_keys = read_table(spark, odd_dir, "tracking_store").select("uuid")
    assert loaded.join(store_keys, "uuid").count() == 0


def test_ingest_tracking_resume_equals_one_load(spark, small_dir):
    resumed = ingest.ingest_tracking_resume(spark, small_dir)
    once = ingest.ingest_tracking(spark, small_dir)
    assert sorted(tuple(r) for r in resumed.collect()) == sorted(tuple(r) for r in once.select(*TRACKING_FIELDS).collect())


def test_surrogate_keys_unique_and_stable(spark, odd_dir):
    a = ingest.surrogate_key(spark, odd_dir)
    b = ingest.surrogate_key(spark, odd_dir)
    assert a.select("uuid").distinct().count() == a.count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.where(~F.col("uuid").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")).count() == 0


def test_split_rejects_accounts_for_every_row(spark, odd_dir):
    split = ingest.split_rejects_jobs(spark, odd_dir)
    assert split.count() == read_table(spark, odd_dir, "posting_export").count()
    assert split.where(F.col("accepted") == F.col("reason").isNotNull()).count() == 0


def test_repair_csv_writes_one_ordered_file(spark, small_dir):
    import glob

    repaired = ingest.repair_csv(spark, small_dir)
    root = work_root(spark).removeprefix("file:")
    files = sorted(glob.glob(f"{root}/repair_csv-*/tracking_clean.csv/part-*"), key=lambda p: __import__("os").path.getmtime(p))
    newest = files[-1]
    with open(newest, encoding="utf-8") as fh:
        written = fh.read().split("\n")[:-1]
    assert written == [r.line for r in repaired.orderBy("line_no").collect()]


def test_show_preview_prints_schema_and_rows(spark, small_dir, capsys):
    ingest.show_preview(ingest.preview(spark, small_dir))
    out = capsys.readouterr().out
    assert "row_no" in out and "|" in out


def test_offset_cases(spark, small_dir):
    export = read_table(spark, small_dir, "posting_export")
    total = export.count()
    for saved, expected_rows, expected_next in ((None, total, total), (3, total - 3, total), (total + 5, 0, total + 5)):
        run = _run(spark, "offsets")
        initial = spark.createDataFrame([(POSTINGS_FILE, saved)], "file_name string, next_row bigint")
        offsets = OffsetStore(spark, f"{run}/o", initial=initial)
        table = ingest.postings_table(spark, small_dir, run)
        pending = export.where(F.col("row_no") >= (saved or 0))
        ingest.load_postings(spark, export, table, offsets, f"{run}/r")
        assert pending.count() == expected_rows
        assert offsets.get(POSTINGS_FILE) == expected_next


def test_missing_offset_row_means_zero(spark):
    run = _run(spark, "no-offsets")
    empty = spark.createDataFrame([], "file_name string, next_row bigint")
    assert OffsetStore(spark, f"{run}/o", initial=empty).get(TRACKING_FILE) == 0
    assert OffsetStore(spark, f"{run}/o").get(POSTINGS_FILE) == 0


def test_a_late_load_reads_the_new_lines_only(spark, small_dir):
    lines = read_table(spark, small_dir, "tracking_lines")
    last = lines.agg({"line_no": "max"}).first()[0]
    run = _run(spark, "late-load")
    offsets = OffsetStore(spark, f"{run}/offsets")
    offsets.record(TRACKING_FILE, last - 5)
    table = ingest.tracking_table(spark, small_dir, run)
    read = []

    class Watched:
        """Notes which lines the load asks for."""

        def where(self, condition):
            found = lines.where(condition)
            read.append(found.count())
            return found

    assert ingest.load_tracking(spark, Watched(), table, offsets).count() == 5
    assert sorted(read) == [1, 5] and offsets.get(TRACKING_FILE) == last
