"""Loading the two export files into the source tables.

Postings (``search.csv``): drop index columns, missing tokens to NULL,
reject NULL ids, first-wins insert against stored ids, resume from the
saved offset. Tracking (``tracking.csv``): repair lines, parse the
pipe-separated text, clean fields, conform to the 29 columns, derive keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import surrogate_key as line_key
from tidemark.functions.numbers import lenient_float
from tidemark.functions.text import missing_to_null as missing_value
from tidemark.operators import checks, clean
from tidemark.operators.keyed import insert_if_absent as first_wins_insert
from tidemark.plans import job
from tidemark.operators.ordinal import materialize
from tidemark.session import new_run_dir
from tidemark.sinks.files import AppendTable, OffsetStore, write_lines
from tidemark.sources.lines import header_names, parse_pipe_lines, parse_quoted_lines
from tidemark.sources.tables import at_snapshot, read_table
from tidemark.specs import (
    POSTING_FILE_COLUMNS,
    POSTING_SOURCE_COLUMNS,
    POSTING_TEXT_COLUMNS,
    POSTING_WIDTHS,
    POSTINGS_FILE,
    TRACKING_FIELDS,
    TRACKING_FILE,
    TRACKING_SOURCE_COLUMNS,
)

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


# -- building blocks -----------------------------------------------------------------


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Raw export lines repaired in place, same line numbers."""
    return clean.repair_lines(lines.select("line_no", "line"))


def parsed_tracking(lines: DataFrame) -> DataFrame:
    """Repaired tracking lines parsed by the header of line 0."""
    repaired = repaired_lines(lines)
    return parse_pipe_lines(repaired, header_names(repaired))


def cleaned_tracking(lines: DataFrame) -> DataFrame:
    """Parsed tracking fields cleaned and conformed to the 29 source fields."""
    parsed = parsed_tracking(lines)
    names = [c for c in parsed.columns if c != "line_no"]
    return clean.conform_columns(clean.clean_fields(parsed, names), TRACKING_FIELDS, keep=["line_no"])


def export_positions(export: DataFrame, lines: DataFrame) -> DataFrame:
    """Data-row positions of both export files, from 0."""
    postings = export.select(F.lit(POSTINGS_FILE).alias("file_name"), F.col("row_no").alias("position"))
    tracking = lines.where(F.col("line_no") >= 1).select(F.lit(TRACKING_FILE).alias("file_name"), (F.col("line_no") - 1).alias("position"))
    return postings.unionByName(tracking)


def saved_offsets(offsets: DataFrame) -> dict[str, int]:
    """Next row per file from the offsets table (a fixed-size table); missing or NULL means 0."""
    found = {r["file_name"]: int(r["next_row"] or 0) for r in offsets.where(F.col("file_name").isin(POSTINGS_FILE, TRACKING_FILE)).collect()}
    return {name: found.get(name, 0) for name in (POSTINGS_FILE, TRACKING_FILE)}


def pending_positions(export: DataFrame, lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Rows not yet loaded: position >= the file's saved next row."""
    saved = saved_offsets(offsets)
    positions = export_positions(export, lines)
    cond = None
    for name, n in saved.items():
        part = (F.col("file_name") == F.lit(name)) & (F.col("position") >= F.lit(n))
        cond = part if cond is None else cond | part
    return positions.where(cond)


def next_offset(pending: DataFrame, position_col: str, current: int) -> int:
    """1 + the largest loaded position, or ``current`` when nothing was pending."""
    top = pending.agg(F.max(position_col).alias("m")).first()["m"]
    return current if top is None else int(top) + 1


def load_postings(spark: SparkSession, export: DataFrame, table: AppendTable, offsets: OffsetStore, rejects_path: str) -> DataFrame:
    """Load pending export rows into the postings source table; return the inserted rows.

    Header names are checked against the source table, rows with a NULL id
    go to the rejects, and per new id the earliest pending row is inserted
    (stored rows win). The offset is recorded after the append; a load
    re-run before that replaces its own rows.
    """
    n = offsets.get(POSTINGS_FILE)
    load_id = f"{POSTINGS_FILE}@{n}"
    pending = clean.drop_index_columns(export.where(F.col("row_no") >= F.lit(n)))
    clean.check_header([c for c in pending.columns if c != "row_no"], POSTING_TEXT_COLUMNS)
    file_cols = [c for c in pending.columns if c != "row_no"]
    cleaned = clean.nullify_missing(pending, file_cols)
    split = clean.split_rejects(cleaned, [("null_job_id", F.col("job_id").isNull())])
    split.where(~F.col("accepted")).select("row_no", "job_id", "reason").withColumn("_load", F.lit(load_id)).write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("_load").parquet(rejects_path)
    values = [c for c in file_cols if c != "job_id"]
    inserts = first_wins_insert(split.where(F.col("accepted")), table.keys_except("job_id", load_id), "job_id", ["row_no"], values)
    columns = [F.col(c) if c in file_cols else F.lit(None).cast("string").alias(c) for c in POSTING_TEXT_COLUMNS]
    inserts = inserts.select(*columns, F.localtimestamp().alias("updated_at"))
    table.append(inserts, load_id)
    offsets.record(POSTINGS_FILE, next_offset(pending, "row_no", n))
    return table.load_rows(load_id)


def load_tracking(spark: SparkSession, lines: DataFrame, table: AppendTable, offsets: OffsetStore,
                  max_rows: int | None = None, rejects_path: str | None = None) -> DataFrame:
    """Repair, parse and load pending tracking lines; return the appended rows.

    Lines are picked by their number before anything is done to them, so a
    load near the end of a long export reads and repairs little more than the
    new lines.

    Lines that can't be loaded faithfully are padded or cut; with
    ``rejects_path`` they are kept there too, raw and with a reason. A retried
    load replaces its own rejects.

    Every loaded line gets a key derived from the file name and its position,
    so a retried load reproduces its keys. ``max_rows`` bounds one load (the
    rest waits for the next run, which resumes from the recorded offset).
    """
    n = offsets.get(TRACKING_FILE)
    load_id = f"{TRACKING_FILE}@{n}"
    names = header_names(repaired_lines(lines.where("line_no = 0")))
    position = F.col("line_no") - 1
    new_lines = lines.where(F.col("line_no") > F.lit(n))
    if max_rows is not None:
        new_lines = new_lines.where(F.col("line_no") <= F.lit(n + max_rows))
    pending = repaired_lines(new_lines)
    parsed = parse_pipe_lines(pending, names)
    fields = [c for c in parsed.columns if c != "line_no"]
    rows = clean.conform_columns(clean.clean_fields(parsed, fields), TRACKING_FIELDS, keep=["line_no"])
    rows = rows.select(
        line_key(F.lit(TRACKING_FILE), F.col("line_no") - 1).alias("uuid"), *TRACKING_FIELDS,
        F.date_format(F.localtimestamp(), ISO_FORMAT).alias("updated_at"),
    )
    if rejects_path:
        rejects = faulty_lines(new_lines, names)
        rejects.withColumn("_load", F.lit(load_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "_load"
        ).parquet(rejects_path)
    table.append(rows, load_id)
    offsets.record(TRACKING_FILE, next_offset(new_lines.select(position.alias("p")), "p", n))
    return table.load_rows(load_id)


def faulty_lines(lines: DataFrame, names: list[str]) -> DataFrame:
    """Raw tracking lines that don't load faithfully, with the reason."""
    pending = lines.select("line_no", "line", F.col("line").alias("repaired"))
    fields = clean.repair_lines(pending, "repaired").withColumn("fields", F.split("repaired", r"\|", -1))
    key = F.get("fields", F.lit(names.index("create_time"))) if "create_time" in names else F.lit(None).cast("string")
    count = F.coalesce(F.size("fields"), F.lit(0))
    rules = [("short", count < len(names)), ("long", count > len(names)), ("null_key", F.col("create_time").isNull())]
    judged = clean.split_rejects(clean.clean_fields(fields.withColumn("create_time", key), ["create_time"]), rules)
    return judged.where(~F.col("accepted")).select("line_no", "reason", "line")


def postings_table(spark: SparkSession, tables_dir: str, run: str) -> AppendTable:
    source = at_snapshot(read_table(spark, tables_dir, "posting_snapshots")).select(*POSTING_SOURCE_COLUMNS)
    return AppendTable(spark, f"{run}/search_by_jobid", POSTING_SOURCE_COLUMNS, base=source)


def tracking_table(spark: SparkSession, tables_dir: str, run: str) -> AppendTable:
    base = read_table(spark, tables_dir, "tracking_store").select(*TRACKING_SOURCE_COLUMNS)
    return AppendTable(spark, f"{run}/tracking_events", TRACKING_SOURCE_COLUMNS, base=base)


# -- queries ---------------------------------------------------------------------------


@job
def scan_pipe_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired tracking export read as pipe-separated text (quotes ordinary)."""
    return parsed_tracking(read_table(spark, tables_dir, "tracking_lines"))


@job
def clean_tracking_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed tracking fields with outer quotes, whitespace and blanks cleaned, 29 columns."""
    return cleaned_tracking(read_table(spark, tables_dir, "tracking_lines"))


@job
def tracking_field_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired tracking lines whose field count differs from the header's."""
    repaired = repaired_lines(read_table(spark, tables_dir, "tracking_lines"))
    header = len(header_names(repaired))
    fields = F.size(F.split(F.col("line"), r"\|", -1))
    data = repaired.where(F.col("line_no") >= 1).select("line_no", fields.cast("int").alias("fields"))
    flagged = data.where(F.col("fields") != F.lit(header))
    status = F.when(F.col("fields") < F.lit(header), F.lit("short")).otherwise(F.lit("long"))
    return flagged.select("line_no", "fields", F.lit(header).cast("int").alias("header_fields"), status.alias("status"))


@job
def repair_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the raw tracking export line by line and write it as one text file."""
    repaired = repaired_lines(read_table(spark, tables_dir, "tracking_lines"))
    write_lines(repaired, f"{new_run_dir(spark, 'repair_csv')}/{TRACKING_FILE}")
    return repaired


@job
def drop_index_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings export without stale index columns."""
    return clean.drop_index_columns(read_table(spark, tables_dir, "posting_export"))


@job
def missing_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings export with missing-value tokens as NULL, other text untouched."""
    export = read_table(spark, tables_dir, "posting_export")
    return export.select("row_no", *[missing_value(F.col(c)).alias(c) for c in POSTING_FILE_COLUMNS])


def record_next_offsets(pending: DataFrame, offsets: DataFrame, store: OffsetStore) -> None:
    """Record one past the last selected position per file; a file without new rows keeps its offset."""
    last = {r["file_name"]: r["last"] for r in pending.groupBy("file_name").agg(F.max("position").alias("last")).collect()}
    for name, saved in saved_offsets(offsets).items():
        store.record(name, last[name] + 1 if name in last else saved)


@job
def resume_from_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows not yet loaded, per file, from the saved offsets; the next offsets are recorded."""
    offsets = read_table(spark, tables_dir, "load_offsets")
    pending = pending_positions(
        read_table(spark, tables_dir, "posting_export"), read_table(spark, tables_dir, "tracking_lines"), offsets
    )
    pending = materialize(pending, "resume_from_offset")
    record_next_offsets(pending, offsets, OffsetStore(spark, new_run_dir(spark, "offsets")))
    return pending


@job
def pending_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows and rows still waiting to load, per export file."""
    offsets = read_table(spark, tables_dir, "load_offsets")
    saved = saved_offsets(offsets)
    positions = export_positions(read_table(spark, tables_dir, "posting_export"), read_table(spark, tables_dir, "tracking_lines"))
    next_row = F.when(F.col("file_name") == F.lit(POSTINGS_FILE), F.lit(saved[POSTINGS_FILE])).otherwise(F.lit(saved[TRACKING_FILE]))
    counted = positions.withColumn("_next", next_row).groupBy("file_name").agg(
        F.count("*").alias("total_rows"),
        F.count(F.when(F.col("position") >= F.col("_next"), True)).alias("pending_rows"),
        F.first("_next").cast("long").alias("next_row"),
    )
    files = spark.createDataFrame([(POSTINGS_FILE,), (TRACKING_FILE,)], "file_name string")
    out = files.join(counted, "file_name", "left").select(
        "file_name", F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
        F.coalesce("pending_rows", F.lit(0)).alias("pending_rows"),
    )
    nexts = spark.createDataFrame([(k, v) for k, v in saved.items()], "file_name string, next_row bigint")
    return out.join(nexts, "file_name")


@job
def split_rejects_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row marked accepted or rejected ('null_job_id'); the rejects are written as a table."""
    export = read_table(spark, tables_dir, "posting_export").select("row_no", missing_value(F.col("job_id")).alias("job_id"))
    split = clean.split_rejects(export, [("null_job_id", F.col("job_id").isNull())]).select("row_no", "job_id", "accepted", "reason")
    split.where(~F.col("accepted")).write.mode("errorifexists").parquet(f"{new_run_dir(spark, 'split_rejects_jobs')}/rejects")
    return split


@job
def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per new job id of the export, the earliest row to insert (stored rows win)."""
    export = read_table(spark, tables_dir, "posting_export").select("row_no", missing_value(F.col("job_id")).alias("job_id"))
    stored = at_snapshot(read_table(spark, tables_dir, "posting_snapshots")).select("job_id")
    return first_wins_insert(export, stored, "job_id", ["row_no"], ["row_no"])


@job
def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable UUID-shaped key per tracking data line, from file name and position."""
    lines = read_table(spark, tables_dir, "tracking_lines").where(F.col("line_no") >= 1)
    return lines.select("line_no", line_key(F.lit(TRACKING_FILE), F.col("line_no") - 1).alias("uuid"))


@job
def ingest_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new export rows into the postings source table; the inserted rows."""
    run = new_run_dir(spark, "ingest_jobs")
    offsets = OffsetStore(spark, f"{run}/offsets", initial=read_table(spark, tables_dir, "load_offsets"))
    return load_postings(spark, read_table(spark, tables_dir, "posting_export"), postings_table(spark, tables_dir, run), offsets, f"{run}/rejects")


@job
def ingest_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair, parse and load the tracking export from the saved offset; the appended rows."""
    run = new_run_dir(spark, "ingest_tracking")
    offsets = OffsetStore(spark, f"{run}/offsets", initial=read_table(spark, tables_dir, "load_offsets"))
    table = tracking_table(spark, tables_dir, run)
    return load_tracking(spark, read_table(spark, tables_dir, "tracking_lines"), table, offsets)


@job
def tracking_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the tracking export and return the lines that could not be loaded faithfully."""
    run = new_run_dir(spark, "tracking_load_rejects")
    offsets = OffsetStore(spark, f"{run}/offsets", initial=read_table(spark, tables_dir, "load_offsets"))
    table = tracking_table(spark, tables_dir, run)
    load_tracking(spark, read_table(spark, tables_dir, "tracking_lines"), table, offsets, rejects_path=f"{run}/rejects")
    return spark.read.schema("line_no bigint, reason string, line string").parquet(f"{run}/rejects").drop("_load")


@job
def recover_tracking_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw tracking export with every value in its own column, commas inside values kept."""
    return parse_quoted_lines(read_table(spark, tables_dir, "tracking_lines"), TRACKING_FIELDS, joined="ua")


@job
def ingest_tracking_resume(spark: SparkSession, tables_dir: str, chunks: int = 3) -> DataFrame:
    """Load the tracking export in bounded runs, one of which stops between its
    append and its offset update; the rerun resumes from the recorded offset.
    The rows appended over all runs equal one uninterrupted load.
    """
    run = new_run_dir(spark, "ingest_tracking_resume")
    lines = read_table(spark, tables_dir, "tracking_lines")
    offsets = OffsetStore(spark, f"{run}/offsets", initial=read_table(spark, tables_dir, "load_offsets"))
    table = tracking_table(spark, tables_dir, run)
    total = lines.where(F.col("line_no") >= 1).count()
    start = offsets.get(TRACKING_FILE)
    step = max(1, -(-max(total - start, 0) // chunks))
    stopped_once = False
    while offsets.get(TRACKING_FILE) < total:
        before = offsets.get(TRACKING_FILE)
        if not stopped_once and before > start:
            # Append this chunk but stop before its offset is recorded.
            stopped_once = True
            stub = OffsetStore(spark, f"{run}/offsets_unrecorded", initial=offsets.table())
            load_tracking(spark, lines, table, stub, max_rows=step)
            continue
        load_tracking(spark, lines, table, offsets, max_rows=step)
    appended = table.appended()
    return appended.select(*TRACKING_FIELDS) if appended is not None else spark.createDataFrame([], ", ".join(f"{c} string" for c in TRACKING_FIELDS))


@job
def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` export rows by row_no, all columns untruncated; they and the schema are printed too."""
    rows = read_table(spark, tables_dir, "posting_export").orderBy("row_no").limit(n)
    show_preview(rows, n)
    return rows


def show_preview(df: DataFrame, n: int = 5) -> None:
    """Print the schema and the first rows untruncated."""
    df.printSchema()
    df.show(n, truncate=False)


@job
def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated job ids of the export (after missing-value cleaning)."""
    export = read_table(spark, tables_dir, "posting_export").select(missing_value(F.col("job_id")).alias("job_id"))
    return checks.check_primary_key(export, "job_id")


@job
def check_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source postings values longer than the serving widths."""
    snapshots = read_table(spark, tables_dir, "posting_snapshots")
    return checks.width_violations(snapshots, POSTING_WIDTHS, ["job_id", "snapshot_at"])


@job
def lenient_pay_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay text of every source posting as 32-bit floats, bad text as NULL."""
    snapshots = read_table(spark, tables_dir, "posting_snapshots")
    return snapshots.select("job_id", "snapshot_at", lenient_float("pay_from").alias("pay_from"), lenient_float("pay_to").alias("pay_to"))
