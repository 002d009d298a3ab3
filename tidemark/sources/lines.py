"""Text exports: raw lines with their file order, and pipe-separated parsing."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import strip_whitespace


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file (or folder of files) as ``(line_no, line)`` in file order, from 0.

    Lines end at '\\n' only, so a carriage return stays part of its line.
    Numbering needs no shuffle of the lines: each file split is counted, a
    running total over the small table of split counts gives every split's
    first line number, and each line adds its position within the split
    (the scan's row id, which is sequential inside a split).
    """
    from tidemark.operators.ordinal import join_small

    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_file", "_block").agg(F.min("_seq").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    numbered = join_small(raw, splits, ["_file", "_block"])
    return numbered.select((F.col("_base") + F.col("_seq") - F.col("_first")).alias("line_no"), "line")


def header_names(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> list[str]:
    """Column names from line 0 of repaired pipe-separated lines, trailing ';' removed."""
    first = lines.where(F.col(line_no_col) == 0).select(line_col).first()
    if first is None or first[0] is None:
        return []
    return [name.rstrip(";") for name in first[0].split("|")]


def parse_pipe_lines(lines: DataFrame, names: list[str], line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Split data lines (line_no >= 1) on every '|', quotes being ordinary characters.

    Field i goes to ``names[i]``; extra fields are dropped, missing ones are
    NULL and empty ones NULL. Text is otherwise kept verbatim.
    """
    split = lines.where(F.col(line_no_col) >= 1).select(F.col(line_no_col), F.split(F.col(line_col), r"\|", -1).alias("_fields"))
    columns = [F.nullif(F.get(F.col("_fields"), i), F.lit("")).alias(name) for i, name in enumerate(names)]
    return split.select(F.col(line_no_col), *columns)


def scan_pipe_csv(raw_lines: DataFrame) -> DataFrame:
    """Repair raw lines, take the header from line 0 and parse the data lines."""
    from tidemark.operators.clean import repair_lines

    repaired = repair_lines(raw_lines.select("line_no", "line"))
    return parse_pipe_lines(repaired, header_names(repaired))


CSV_OPTIONS = {
    # A quoted empty field stays an empty string; an unquoted empty field is NULL.
    "escape": '"', "nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read standard quoted CSV with a header in every file, every column as text.

    Values may hold line breaks, and still many tasks share a large file. A
    split can't tell by itself whether it starts inside quotes, but the number
    of quotes in all earlier splits of the file can: one pass counts them per
    split, and a second cuts every split into records. What a split boundary
    cuts apart is put together again.
    """
    records = csv_records(spark, path)
    head = records.where("is_header").select("record").first()
    if head is None:
        return spark.createDataFrame([], "`_c0` string").limit(0)
    width = re.sub('"[^"]*"', "", head["record"]).count(",") + 1
    listed = spark.createDataFrame([(head["record"],)], "record string")
    found = listed.select(F.from_csv("record", ", ".join(f"c{i} string" for i in range(width)), CSV_OPTIONS).alias("c")).first()["c"]
    names = [name or f"_c{i}" for i, name in enumerate(found)]
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    ended = F.concat("record", F.lit(","))  # without it the parser takes a last field of one NUL for the end of its input
    return records.where("NOT is_header").select(F.from_csv(ended, schema, CSV_OPTIONS).alias("row")).select("row.*")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of quoted CSV files as text: ``record`` and ``is_header``, for the first of each file. Blank ones are left out."""
    from tidemark.operators.ordinal import BROADCAST_ROW_LIMIT

    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row a split
    splits = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    inside = (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside")
    splits = splits.select("file", "block", inside)
    if splits.count() <= BROADCAST_ROW_LIMIT:
        placed = lines.join(F.broadcast(splits), ["file", "block"])  # keeps the lines of a split in order
    else:
        placed = lines.join(splits, ["file", "block"]).repartition("file", "block").sortWithinPartitions("file", "block", "at")
    cut = placed.mapInArrow(cut_records, "file string, block long, part int, is_header boolean, record string")
    # Part 0 ends a record of an earlier split, 1 is whole, 2 begins a record that a later split ends.
    begun = Window.partitionBy("file").orderBy("block", "part")  # at most two pieces a split
    pieces = cut.where("part != 1").withColumn("number", F.count(F.when(F.col("part") == 2, True)).over(begun))
    ordered = F.array_sort(F.collect_list(F.struct("block", "part", "record")))
    joined = pieces.groupBy("file", "number").agg(F.array_join(ordered["record"], "\n").alias("record"), F.max("is_header").alias("is_header"))
    whole = cut.where("part = 1").select("record", "is_header").unionByName(joined.select("record", "is_header"))
    return whole.withColumn("record", F.regexp_replace("record", "\r$", "")).where("record != ''")


def cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each split to records: those with an odd number of quotes open or close a value with line breaks."""
    names = ["file", "block", "part", "is_header", "record"]
    split, inside, waiting, part, first = None, False, [], 1, False

    def piece(kind: int, header: bool) -> pa.RecordBatch:
        columns = [pa.array([split[0]]), pa.array([split[1]], pa.int64()), pa.array([kind], pa.int32()), pa.array([header]), pa.array(["\n".join(waiting)])]
        return pa.RecordBatch.from_arrays(columns, names)

    for batch in batches:
        files, blocks = batch.column("file").to_pylist(), batch.column("block").to_pylist()
        starts = [i for i in range(len(files)) if i == 0 or (files[i], blocks[i]) != (files[i - 1], blocks[i - 1])]
        for start, end in zip(starts, [*starts[1:], len(files)]):
            if (files[start], blocks[start]) != split:
                if waiting:
                    yield piece(2 if part == 1 else 0, first)
                split = files[start], blocks[start]
                inside = batch.column("inside")[start].as_py()
                waiting, part, first = [], 0 if inside else 1, blocks[start] == 0
            lines = batch.column("line").slice(start, end - start)
            odd = pc.bit_wise_and(pc.count_substring(lines, '"'), 1).to_numpy(zero_copy_only=False).astype(bool)
            open_after = np.logical_xor.accumulate(np.concatenate([[inside], odd]))[1:]
            texts, records, kinds = lines.to_pylist(), [], []
            for text, still_open in zip(texts, open_after.tolist()):
                if waiting or still_open or part == 0:
                    waiting.append(text)
                    if still_open:
                        continue
                    text = "\n".join(waiting)
                    waiting = []
                records.append(text)
                kinds.append(part)
                part = 1
            inside = bool(open_after[-1])
            if records:
                headers = np.zeros(len(records), bool)
                headers[0], first = first, False
                columns = [pa.array([split[0]] * len(records)), pa.array([split[1]] * len(records), pa.int64()), pa.array(kinds, pa.int32()), pa.array(headers), pa.array(records)]
                yield pa.RecordBatch.from_arrays(columns, names)
    if waiting:
        yield piece(2 if part == 1 else 0, first)


def scan_pipe_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a repaired pipe-separated file with a header; quotes are ordinary characters.

    Every column is text; header names lose their trailing ';', short rows
    are padded with NULL and long rows cut to the header's width.
    """
    from tidemark.operators.clean import normalize_header

    df = (
        spark.read.option("header", True).option("sep", "|").option("quote", "\u0000").option("escape", "\u0000")
        .option("inferSchema", False).option("mode", "PERMISSIVE").option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    return normalize_header(df)


def parse_quoted_lines(lines: DataFrame, names: list[str], joined: str) -> DataFrame:
    """Split raw data lines (line_no >= 1) at the commas outside quotes, every value in its own column.

    A line may be quoted as a whole, and end in ';'. The column ``joined`` may
    hold unquoted commas: it takes all surplus fields. Lines with too few
    fields are cut off and left out. Values are stripped, empty ones NULL.
    """
    line, inner = F.col("line"), F.col("line").substr(F.lit(2), F.length("line") - 2)
    ends = lambda c: F.rtrim(c, F.lit(";"))
    whole = line.startswith('"') & line.endswith('"') & (F.length(line) >= 2) & ~F.replace(inner, F.lit('""'), F.lit("")).contains('"')
    rows = lines.where("line_no >= 1").select("line_no", ends(strip_whitespace("line")).alias("line"))
    rows = rows.withColumn("line", F.when(whole, ends(F.replace(inner, F.lit('""'), F.lit('"')))).otherwise(line))

    # Between quotes at even places lies what is outside of them. A line holds no line break, so that marks the splits.
    outside = F.transform(F.split("line", '"', -1), lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit("\n"))).otherwise(part))
    quoted = lambda f: f.startswith('"') & f.endswith('"')
    fields = F.transform(
        F.split(F.array_join(outside, '"'), "\n", -1),
        lambda f: F.when(quoted(f), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    rows = rows.select("line_no", fields.alias("fields")).where(F.size("fields") >= len(names))
    at, surplus = names.index(joined), F.size("fields") - len(names)
    value = {name: F.get("fields", F.lit(i) if i < at else surplus + i) for i, name in enumerate(names)}
    value[joined] = F.array_join(F.slice("fields", F.lit(at + 1), surplus + 1), ",")
    return rows.select("line_no", *(F.nullif(strip_whitespace(v), F.lit("")).alias(name) for name, v in value.items()))
