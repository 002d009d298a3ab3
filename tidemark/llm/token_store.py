"""Token ids in wavelet-matrix files: compact, and searchable without unpacking.

A file holds the ids of consecutive documents. The wavelet matrix stores one
bit-plane for each bit of the ids, highest first. Below each plane the ids are
dealt anew: those with a 0 bit first, then those with a 1 bit, each in order.
With counts of ones at regular places (rank) a reader follows one position
down the planes to its id, counts an id in any range, or climbs back up from
the last plane to an id's positions (select).

File layout: ``MAGIC``, a JSON header's length (4 bytes, little-endian), the
header, the documents' ids and end positions as an Arrow stream, the planes.
Counts of ones are rebuilt on reading, as they cost less than storing them.
"""

from __future__ import annotations

import json
import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tidemark.llm.frames import bound_batches
from tidemark.operators.ordinal import materialize

MAGIC = b"WVLTIDS1"
SHARD_TOKENS = 2_000_000
RANK_BYTES = 64
# How byte-level tokenizers cut a text before merging: contractions, words, numbers, marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COMMON_TEXT = re.compile("[\t\n\r -~À-ÖØ-öø-ÿ‘’“”–—…€]*").fullmatch
LONG_SPACE = re.compile(r"\s{4000}").search


class WaveletMatrix:
    """A sequence of unsigned integers as bit-planes with rank and select."""

    def __init__(self, planes: list[np.ndarray], size: int):
        self.planes, self.size = planes, size  # packed bits, highest plane first
        # Ones before every 512th bit: an eighth more space than the planes take.
        starts = np.arange(0, max(1, -(-size // 8)), RANK_BYTES)
        counts = [np.add.reduceat(np.bitwise_count(p), starts, dtype=np.int64) if len(p) else np.zeros(1, np.int64) for p in planes]
        self._ones = [np.concatenate([[0], np.cumsum(c)]) for c in counts]
        self.zeros = [size - int(ones[-1]) for ones in self._ones]

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            values = np.concatenate([values[~ones], values[ones]])
        return cls(planes, len(values))

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (at & 7) & 1

    def _rank(self, level: int, at: int) -> int:
        """Ones before ``at`` in a plane."""
        block = (at >> 3) // RANK_BYTES
        between = int.from_bytes(self.planes[level][block * RANK_BYTES : (at + 7) >> 3].tobytes(), "little")
        return int(self._ones[level][block]) + (between & ((1 << (at - 8 * block * RANK_BYTES)) - 1)).bit_count()

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) such bit in a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, at: int) -> int:
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._rank(level, at)
            value, at = value << 1 | bit, zeros + ones if bit else at - ones
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        if value >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, start), self._rank(level, end)
            one = value >> (len(self.planes) - 1 - level) & 1
            start, end = (zeros + ones[0], zeros + ones[1]) if one else (start - ones[0], end - ones[1])
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a value occurs in a range."""
        first, last = self._range(value, start, self.size if end is None else end)
        return last - first

    def occurrences(self, value: int) -> Iterator[int]:
        """A value's positions in ascending order."""
        for at in range(*self._range(value, 0, self.size)):
            for level in reversed(range(len(self.planes))):
                bit = value >> (len(self.planes) - 1 - level) & 1
                at = self._select(level, bit, at - self.zeros[level] if bit else at)
            yield at

    def values(self) -> np.ndarray:
        """The whole sequence: the planes are merged from the last one up."""
        values = np.zeros(self.size, np.uint32)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            merged = np.empty_like(values)
            merged[~ones] = values[:zeros]
            merged[ones] = values[zeros:] | np.uint32(1 << shift)
            values = merged
        return values


def to_file(doc_ids: pa.Array, ends: list[int], tokens: np.ndarray, bits: int) -> bytes:
    """The bytes of one file."""
    docs = pa.RecordBatch.from_arrays([doc_ids, pa.array(ends, pa.int64())], ["id", "end"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema) as stream:
        stream.write_batch(docs)
    table = sink.getvalue().to_pybytes()
    header = json.dumps({"tokens": len(tokens), "bits": bits, "documents": docs.num_rows, "table_bytes": len(table)}).encode()
    planes = WaveletMatrix.build(tokens, bits).planes
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, table, *(p.tobytes() for p in planes)])


def from_file(content: bytes) -> tuple[pa.RecordBatch, WaveletMatrix]:
    """A file's documents (``id``, ``end``) and their ids."""
    if content[: len(MAGIC)] != MAGIC:
        raise ValueError("not a file of token ids")
    start = len(MAGIC) + 4
    at = start + struct.unpack("<I", content[start - 4 : start])[0]
    header = json.loads(content[start:at])
    docs = pa.ipc.open_stream(content[at : at + header["table_bytes"]]).read_next_batch()
    plane_bytes = (header["tokens"] + 7) // 8
    first = at + header["table_bytes"]
    planes = [np.frombuffer(content, np.uint8, plane_bytes, first + i * plane_bytes) for i in range(header["bits"])]
    return docs, WaveletMatrix(planes, header["tokens"])


class TextEncoder:
    """Encodes texts with a byte-level tokenizer file of the tokenizers library.

    tiktoken splits and merges texts of common characters alike, in a third of
    the time. Texts with other characters, special tokens or very long white
    space go through the tokenizers library itself.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to the other tasks
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(tokenizer)
        self.special = [t["content"] for t in model["added_tokens"]]
        # Vocabularies write bytes as letters: printable ones as themselves, the others in order from U+0100.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        ranks = {bytes(letters[c] for c in t): n for t, n in model["model"]["vocab"].items() if t not in self.special}
        self.fast = Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _is_common(self, text: str) -> bool:
        return bool(COMMON_TEXT(text)) and not LONG_SPACE(text) and not any(s in text for s in self.special)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        slow = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        coded = ((self.fast.encode_ordinary if self._is_common(text) else slow)(text) for text in texts)
        return [np.array(ids, "<u4").tobytes() for ids in coded]


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    """A worker's encoder, kept between its tasks."""
    return TextEncoder(tokenizer)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id``, and write the ids to files in ``path`` in ascending order of document id.

    A null text counts as empty and a null id comes first. Files hold about
    ``SHARD_TOKENS`` ids, or a single longer document, and are numbered in
    the order of their documents.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    model = json.loads(spec)
    largest = max(*model["model"]["vocab"].values(), end_id, *(t["id"] for t in model["added_tokens"]))
    bits, end = largest.bit_length(), array("I", [end_id]).tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids, ends, parts, size = text_encoder(shared.value), [], [], [], 0

        def file() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(parts), "<u4").astype(np.uint16 if bits <= 16 else np.uint32)
            return pa.RecordBatch.from_pydict({"content": [to_file(pa.concat_arrays(ids), ends, tokens, bits)]})

        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for start in range(0, len(texts), 256):
                for i, tokens in enumerate(encoder.encode(texts[start : start + 256]), start):
                    if size and size + len(tokens) // 4 >= SHARD_TOKENS:
                        yield file()
                        ids, ends, parts, size = [], [], [], 0
                    size += len(tokens) // 4 + 1
                    ids.append(batch.column("id").slice(i, 1))
                    ends.append(size)
                    parts += tokens, end
        if ids:
            yield file()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(pack, "content binary")
    # Spark's text writer puts a string's bytes into a file as they are; one row makes one file.
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_tokens(spark: SparkSession, path: str, id_type: DataType) -> DataFrame:
    """``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens`` of every document in the files."""
    bound_batches(spark)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                docs, matrix = from_file(content.as_py())
                ends = docs.column("end").to_numpy()
                starts, data = np.concatenate([[0], ends[:-1]]), matrix.values().astype("<u4").tobytes()
                for a in range(0, len(ends), 1024):
                    part = slice(a, a + 1024)
                    tokens = [data[4 * i : 4 * j] for i, j in zip(starts[part].tolist(), ends[part].tolist())]
                    columns = [docs.column("id").slice(a, 1024), starts[part], (ends - starts)[part], pa.array(tokens, pa.binary())]
                    names = ["id", "within", "n_tokens", "tokens", "file"]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([name] * len(tokens))], names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    head = F.substring("content", len(MAGIC) + 5, 64).cast("string")
    order = [F.regexp_extract("path", part, 1).cast("long") for part in (r"part-(\d+)", r"-c(\d+)\D*$")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    total = F.regexp_extract(head, r'"tokens": (\d+)', 1).cast("long")
    bases = files.select(F.col("path").alias("file"), F.coalesce(F.sum(total).over(before), F.lit(0)).alias("base"))
    bases = materialize(bases, "file-starts")  # written, so that Spark knows its size and needn't shuffle the tokens
    schema = StructType([StructField("id", id_type), *StructType.fromDDL("within long, n_tokens long, tokens binary, file string")])
    rows = files.mapInArrow(unpack, schema).join(bases, "file")
    return rows.select("id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "tokens")
