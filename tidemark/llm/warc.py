"""WARC archives of web pages: writing with repeated payloads stored once, and parallel reading.

Archives are read in blocks, split wherever a record could begin. A payload
can hold the same bytes, so a possible record counts only if the chain of
record lengths leads to it from the start of its file. Each task follows the
chains inside its block and emits, for every possible record, the offset at
which its chain leaves the block. Pointer jumping over these links from offset
0 finds the first true record of every block; from there on the lengths tell
true records from payload.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import BATCH_BYTES, bound_batches
from tidemark.operators.ordinal import materialize
from tidemark.session import work_root

MARK = b"WARC/1."
END = b"\r\n\r\n"  # ends a header, and every record
RECORD_SCHEMA = (
    "file string, offset long, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record a row to WARC files in ``path``, as HTTP responses of UTF-8 text.

    Of the rows with equal payloads of at least ``min_revisit_bytes`` bytes,
    the one with the largest id holds the payload (``response``) and the
    others refer to it (``revisit``). A null payload counts as empty. Rows with
    a null id, and rows that share both id and payload with the response,
    are responses themselves.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    size = F.octet_length(payload)
    rows = pages.select(
        F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("key"), F.col(url_col).alias("url"),
        payload.alias("payload"), size.alias("size"), F.sha1(payload.cast("binary")).alias("digest"),
    )
    long = rows.where(F.col("size") >= min_revisit_bytes).select("key", "digest")
    firsts = long.groupBy("digest").agg(F.max("key").alias("first"), F.count("key").alias("n")).where("n > 1")
    revisits = long.join(firsts, "digest").where(F.col("key") < F.col("first")).select("key", "digest", "first").distinct()
    revisits = materialize(revisits, "revisits")  # written, so that Spark knows its size and picks the join
    rows = rows.join(revisits, ["key", "digest"], "left")

    first = F.col("first").cast("string")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("size").cast("string")), F.lit("\r\n")
    )
    block = F.concat(http, F.when(first.isNull(), F.col("payload")).otherwise(""))
    urn = lambda value: F.concat(F.lit("<urn:page:"), value, F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(first.isNull(), "response").otherwise("revisit")),
        line("WARC-Record-ID", urn(F.coalesce("id", F.lit("")))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.coalesce(line("WARC-Refers-To", urn(first)), F.lit("")),
        F.when(first.isNotNull(), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n").otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )
    # The text writer puts every string into the file as it is and ends it as a record ends.
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", END.decode()).text(path)


@dataclass
class Piece:
    """What lies between two places where a record could begin; ``start`` counts from the block's first piece."""

    block: tuple[str, int]
    start: int
    data: bytes  # from the record's first byte on

    @property
    def end(self) -> int:
        return self.start + len(self.data)

    def record_end(self) -> int | None:
        """Where the record ends that begins here, if its header is sound."""
        head = self.data.find(END)
        if not self.data.startswith(MARK) or head < 0:
            return None
        length = fields(self.data[:head]).get("content-length", "")
        return self.start + head + len(END) + int(length) if length.isascii() and length.isdigit() else None


def fields(header: bytes) -> dict[str, str]:
    """Named fields of a header, names in lower case; its first line has none."""
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
    """The pieces of each block in order."""
    block, at = None, 0
    for batch in batches:
        for data, file, start in zip(*(batch.column(c) for c in ("value", "file", "block"))):
            data, here = data.as_py(), (file.as_py(), start.as_py())
            if here != block:
                block, at = here, 0
                if not here[1]:  # nothing was cut off before a file's first piece
                    at = len(data)
                    yield Piece(here, 0, data)
                    continue
            piece = Piece(here, at + len(END), MARK + data)
            at = piece.end
            yield piece


def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every possible record: where its chain leaves its block (null if it breaks off), and the block's size."""

    def rows(block: tuple[str, int], ends: list[tuple[int, int | None]], size: int) -> pa.RecordBatch:
        leaves: dict[int, int | None] = {}
        for start, end in reversed(ends):
            after = None if end is None else end + len(END)
            leaves[start] = after if after is None or after > ends[-1][0] else leaves.get(after)
        n = len(leaves)
        return pa.RecordBatch.from_arrays(
            [pa.array([block[0]] * n), pa.array([block[1]] * n, pa.int64()), pa.array(leaves, pa.int64()), pa.array(leaves.values(), pa.int64()), pa.array([size] * n, pa.int64())],
            ["file", "block", "start", "leaves", "size"],
        )

    block, ends, size = None, [], 0
    for piece in pieces(batches):
        if piece.block != block:
            if ends:
                yield rows(block, ends, size)
            block, ends = piece.block, []
        ends.append((piece.start, piece.record_end()))
        size = piece.end
    if ends:
        yield rows(block, ends, size)


def reachable(found: DataFrame) -> DataFrame:
    """``file`` and ``start`` of the possible records that jumps from offset 0 of their file lead to."""
    jumps = found.where("leaves IS NOT NULL").select("file", "start", "leaves")
    reached = found.where("start = 0").select("file", "start")
    before, known = 0, reached.count()
    while known > before:
        ahead = reached.join(jumps, ["file", "start"]).select("file", F.col("leaves").alias("start"))
        reached = reached.unionByName(ahead).distinct().checkpoint()
        before, known = known, reached.count()
        onward = jumps.select("file", F.col("start").alias("leaves"), F.col("leaves").alias("further"))
        jumps = jumps.join(onward, ["file", "leaves"]).select("file", "start", F.col("further").alias("leaves")).checkpoint()
    return found.join(reached, ["file", "start"], "left_semi")


def parse(file: str, offset: int, data: bytes) -> dict:
    """A whole record's columns."""
    header, _, block = data.partition(END)
    named = fields(header)
    http: dict[str, str] = {}
    if named.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(END)
        http = fields(head)
    revisit = named.get("warc-type") == "revisit"
    return {
        "file": file, "offset": offset, "record_id": named.get("warc-record-id"), "record_type": named.get("warc-type"),
        "target_uri": named.get("warc-target-uri"), "refers_to": named.get("warc-refers-to"),
        "payload_digest": named.get("warc-payload-digest"),
        "payload_bytes": int(http.get("content-length") or 0) if revisit else len(block),
        "payload": None if revisit else block,
    }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in ``path``, with the columns of ``RECORD_SCHEMA``.

    ``offset`` is the record's place in its file. A revisit has no payload;
    its ``payload_bytes`` are those of the page it repeats. A record cut off
    by the end of its file is left out.
    """
    bound_batches(spark)
    work_root(spark)
    # Both readings below need the same blocks, also if executors come or go in between.
    least = "spark.sql.files.minPartitionNum"
    spark.conf.set(least, spark.conf.get(least, None) or str(spark.sparkContext.defaultParallelism))
    rows = spark.read.option("lineSep", (END + MARK).decode()).text(path).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    )
    found = materialize(rows.mapInArrow(links, "file string, block long, start long, leaves long, size long"), "record-links")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.groupBy("file", "block").agg(F.max("size").alias("size"), F.min("start").alias("opens"))
    blocks = sizes.withColumn("base", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    placed = found.join(blocks.select("file", "block", "base"), ["file", "block"]).select(
        "file", "block", (F.col("start") + F.col("base")).alias("start"), (F.col("leaves") + F.col("base")).alias("leaves")
    )
    true = reachable(placed).groupBy("file", "block").agg(F.min("start").alias("first"))
    # One row a block: where it lies, and its first true record.
    plan = {(r["file"], r["block"]): (r["base"], r["first"]) for r in blocks.join(true, ["file", "block"], "left").toLocalIterator()}
    cut = any(first is None or first != base + (len(END) if block else 0) for (_, block), (base, first) in plan.items())
    shared = spark.sparkContext.broadcast(plan)

    def records(batches: Iterator[pa.RecordBatch], parts: bool) -> Iterator[tuple[str, int, int, bytes]]:
        """Whole records, or the parts of those that go on in another block: file, record's or part's offset, length, data."""
        data, begun, left, block = [], 0, 0, None
        for piece in pieces(batches):
            base, first = shared.value[piece.block]
            at = base + piece.start
            if piece.block != block:
                if parts and left > 0:
                    yield block[0], begun, left, b"".join(data)
                block, data, left = piece.block, [], 0
            if first is None or at < first:  # goes on from an earlier block
                if parts:
                    yield piece.block[0], at, -1, END + piece.data
                continue
            if left > 0:
                data.append(END + piece.data)
                left -= len(END) + len(piece.data)
            else:
                end = piece.record_end()
                if end is None:
                    continue
                data, begun, left = [piece.data], at, end - piece.end
            if left <= 0:
                if not parts:
                    yield piece.block[0], begun, 0, b"".join(data)[: left or None]
                data, left = [], 0
        if parts and left > 0:
            yield block[0], begun, left, b"".join(data)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0
        for file, offset, _, data in records(batches, parts=False):
            ready.append(parse(file, offset, data))
            size += len(data)
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(ready, schema)
                ready, size = [], 0
        yield pa.RecordBatch.from_pylist(ready, schema)

    def broken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in records(batches, parts=True):
            yield pa.RecordBatch.from_pydict({k: [v] for k, v in zip(("file", "start", "missing", "data"), row)})

    def join_parts(table: pa.Table) -> pa.Table:
        first, *others = sorted(table.to_pylist(), key=lambda r: r["start"])
        data = b"".join([first["data"], *(r["data"] for r in others)])
        length = len(first["data"]) + first["missing"]
        found = [parse(first["file"], first["start"], data[:length])] if first["missing"] > 0 and len(data) >= length else []
        return pa.Table.from_pylist(found, schema)

    schema = pa.schema([
        (name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
        for name, kind in (column.split() for column in RECORD_SCHEMA.split(", "))
    ])
    result = rows.mapInArrow(whole, RECORD_SCHEMA)
    if not cut:
        return result
    split = rows.mapInArrow(broken, "file string, start long, missing long, data binary")
    heads = Window.partitionBy("file").orderBy("start")
    grouped = split.withColumn("record", F.sum((F.col("missing") > 0).cast("long")).over(heads)).groupBy("file", "record")
    return result.unionByName(grouped.applyInArrow(join_parts, RECORD_SCHEMA))
