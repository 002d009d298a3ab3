"""Lines that repeat across documents, found with two Bloom filters.

Most lines of a corpus occur once. One pass over the texts fills two filters,
of line hashes seen once and of those seen at least twice. A second pass
shuffles only the lines that the second filter suspects, as 16-byte digests
with their document, and counts those exactly. False suspects cost a little
shuffle and never change the result.

Each task fills its own pair of filters. Pairs merge block by block: a hash
is in the merged second filter if either side had it twice or both sides had
it once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tidemark.llm.frames import as_bytes, bound_batches
from tidemark.operators.ordinal import materialize

BLANK = b" \t\n\x0b\x0c\r"
PROBES = 4
BLOCK_BYTES = 1 << 16
BITS_PER_DOCUMENT = 256
# The filters' size follows the number of documents up to this bound (128 MB
# a filter). Beyond it more lines are suspects and go through the exact count.
MOST_BITS = 1 << 30


def line_keys(text: bytes) -> list[bytes]:
    """The key of every line: blanks stripped at both ends, A-Z in lower case."""
    return [line.strip(BLANK).lower() for line in text.split(b"\n")]


def long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars <= 1 or len(key.decode("utf-8", "replace")) >= min_chars)


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


class SeenFilters:
    """Bloom filters of the hashes seen once and of those seen twice or more."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        return (hashes + step * np.arange(PROBES, dtype=np.uint64)[:, None]) & np.uint64(self.bits - 1)

    def _has(self, filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        places = self._places(hashes)
        return ((filled[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)

    def _put(self, filled: np.ndarray, hashes: np.ndarray) -> None:
        places = self._places(hashes).ravel()
        np.bitwise_or.at(filled, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes; the same hash twice in one call counts as two sightings."""
        distinct, times = np.unique(hashes, return_counts=True)
        self._put(self.twice, distinct[(times > 1) | self._has(self.once, distinct)])
        self._put(self.once, distinct)

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        return self._has(self.twice, hashes)


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)


def repeat_filter(texts: DataFrame, bits: int, min_chars: int) -> bytes:
    """The merged filter of lines seen at least twice. ``texts`` has one column; its size is ``bits``."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenFilters(bits)
        for batch in batches:
            keys = [k for text in as_bytes(batch.column(0)) for k in set(line_keys(text)) if long_enough(k, min_chars)]
            if keys:
                seen.add(_hashes(keys))
        for start in range(0, bits // 8, BLOCK_BYTES):
            once = seen.once[start : start + BLOCK_BYTES]
            if once.any():
                twice = seen.twice[start : start + BLOCK_BYTES]
                yield pa.RecordBatch.from_pydict({"start": [start], "once": [once.tobytes()], "twice": [twice.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["twice"], np.uint8)
                if row["start"] in merged:
                    had_once, had_twice = merged[row["start"]]
                    once, twice = had_once | once, had_twice | twice | (had_once & once)
                merged[row["start"]] = once, twice
        for start, (_, twice) in merged.items():
            yield pa.RecordBatch.from_pydict({"start": [start], "twice": [twice.tobytes()]})

    blocks = texts.mapInArrow(fill, "start long, once binary, twice binary").repartition("start")
    filled = bytearray(bits // 8)
    for row in blocks.mapInArrow(merge, "start long, twice binary").toLocalIterator():
        filled[row["start"] : row["start"] + len(row["twice"])] = row["twice"]
    return bytes(filled)


def repeated_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every line key found in ``min_docs`` documents or more: ``key`` (digest), ``id``, ``is_first``.

    One row for each key and document that holds it; ``is_first`` marks the
    smallest id. Rows that share an id count as one document.
    """
    if min_docs < 2:
        raise ValueError("a line repeats if at least two documents hold it: min_docs must be 2 or more")
    spark = docs.sparkSession
    bound_batches(spark)
    count = docs.count()
    bits = min(MOST_BITS, 1 << max(19, (count * BITS_PER_DOCUMENT - 1).bit_length()))
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    shared = spark.sparkContext.broadcast(repeat_filter(rows.select("text"), bits, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenFilters(8)
        seen.bits, seen.twice = bits, np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            per_text = [[k for k in set(line_keys(text)) if long_enough(k, min_chars)] for text in as_bytes(batch.column("text"))]
            keys = [k for found in per_text for k in found]
            if not keys:
                continue
            of = np.repeat(np.arange(len(per_text)), [len(found) for found in per_text])
            hit = np.flatnonzero(seen.repeated(_hashes(keys)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(keys[i]) for i in hit.tolist()], pa.binary()), batch.column("id").take(pa.array(of[hit]))], ["key", "id"]
            )

    schema = StructType([StructField("key", BinaryType()), rows.schema["id"]])
    found = materialize(rows.mapInArrow(suspects, schema).distinct(), "suspect-lines")
    counted = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where(F.col("n") >= min_docs)
    return found.join(counted, "key").select("key", "id", F.col("id").eqNullSafe(F.col("first")).alias("is_first"))


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 2,
    min_chars: int = 1,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` without lines that ``min_docs`` or more documents hold, plus ``n_lines`` and ``n_dropped``.

    Lines compare by their key (``line_keys``); keys of fewer than
    ``min_chars`` code points always stay. With ``keep_first`` the first such
    line of the document with the smallest id stays; without it every one goes.

    A null or empty text is one empty line; null stays null. Rows that share
    an id count as one document. An input column named ``n_lines`` or
    ``n_dropped`` gives way to the result's.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    hits = repeated_lines(docs, min_docs, min_chars, id_col, text_col)
    lists = hits.groupBy("id").agg(
        F.collect_list("key").alias("keys"), F.collect_list(F.when(F.col("is_first"), F.col("key"))).alias("firsts")
    )
    # The lists grow with the documents, so they are never broadcast: every size has the same plan.
    lists = materialize(lists, "dropped-lines").hint("merge")

    names = docs.columns
    places = [f"c{i}" for i in range(len(names))]
    at_id, at_text = f"c{names.index(id_col)}", f"c{names.index(text_col)}"
    rows = docs.toDF(*places)
    joined = rows.join(lists, rows[at_id].eqNullSafe(lists["id"]), "left").drop("id")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            column = batch.column(at_text)
            for text, keys, firsts in zip(column.to_pylist(), batch.column("keys").to_pylist(), batch.column("firsts").to_pylist()):
                if not keys:
                    texts.append(text)
                    lines.append((text or "").count("\n") + 1)
                    dropped.append(0)
                    continue
                gone, spared, kept = set(keys), set(firsts) if keep_first else set(), []
                parts = text.encode().split(b"\n")
                for part, key in zip(parts, line_keys(text.encode())):
                    code = _digest(key)
                    if code in spared:
                        spared.discard(code)
                    elif code in gone and long_enough(key, min_chars):
                        continue
                    kept.append(part)
                texts.append(b"\n".join(kept).decode())
                lines.append(len(parts))
                dropped.append(len(parts) - len(kept))
            arrays = [pa.array(texts, column.type) if p == at_text else batch.column(p) for p in places]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], [*places, "n_lines", "n_dropped"])

    schema = StructType([*rows.schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return joined.mapInArrow(clean, schema).toDF(*names, "n_lines", "n_dropped")
