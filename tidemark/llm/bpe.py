"""Byte-pair encoding of whole texts and decoding of the ids.

The tokenizer file names the vocabulary and the merges in order of rank. A
word starts as a doubly linked list of one-byte symbols. A priority queue
holds the ranks of neighbouring pairs; the lowest rank merges first, at the
leftmost place. A merge leaves queue entries behind that no longer match
their neighbours; these are skipped when they come up.

Supported are files of lower-cased words with an end-of-word suffix, whose
text is put in composed form first. Words recur, so each worker keeps the
encoding of recent ones, up to a bound.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from tidemark.llm.frames import bound_batches

KEPT_WORDS = 300_000
# Anything outside Latin letters, common marks, kana, Chinese characters and Hangul.
RARE = regex.compile("[^\0-\u024F\u2010-\u2027\u2030-\u203A\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FEF\uAC00-\uD7A3]").search


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordEncoder(dict):
    """Maps a word to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        super().__init__()
        self.first = [vocabulary.get(c) for c in byte_characters()]
        self.last = [vocabulary.get(c + suffix) for c in byte_characters()]
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merged[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = ids = array("I", self.encode(word.encode())).tobytes()
        return ids

    def encode(self, word: bytes) -> list[int]:
        symbols = [self.first[b] for b in word[:-1]] + [self.last[word[-1]]]
        symbols = [s for s in symbols if s is not None]
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        merged = self.merged
        waiting = [(*merged[pair], at) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merged]
        waiting = [(rank, at, new) for rank, new, at in waiting]
        heapify(waiting)
        while waiting:
            _, at, new = heappop(waiting)
            right = after[at]
            if symbols[at] is None or right == end or merged.get((symbols[at], symbols[right]), (0, None))[1] != new:
                continue  # a neighbour merged in the meantime
            symbols[at], symbols[right] = new, None
            after[at] = right = after[right]
            if right < end:
                before[right] = at
                if (pair := (new, symbols[right])) in merged:
                    rank, made = merged[pair]
                    heappush(waiting, (rank, at, made))
            if (left := before[at]) >= 0 and (pair := (symbols[left], new)) in merged:
                rank, made = merged[pair]
                heappush(waiting, (rank, left, made))
        return [s for s in symbols if s is not None]


class Codec:
    """Encodes texts and decodes ids by one tokenizer file (its JSON text)."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model, added = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"]:
            raise ValueError("a BPE file with an end-of-word suffix and without a decoder is needed")
        self.words = WordEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.added = {text: array("I", [i]).tobytes() for text, i in added.items()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(pattern).findall
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.bytes = {c: b for b, c in enumerate(byte_characters())}
        strings = model["vocab"] | added
        self.strings = [b""] * (max(strings.values()) + 1)
        for text, i in strings.items():
            self.strings[i] = text.encode()

    def encode(self, text: str) -> bytes:
        """The ids of a text; special tokens written out in it count as such."""
        if self.split_added and any(token in text for token in self.added):
            parts = self.split_added.split(text)
            return b"".join(self.added.get(part) or self._plain(part) for part in parts if part)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if RARE(text) and any(unicodedata.category(c) == "Cn" for c in set(text)):
            # Unicode tables disagree on what their latest characters are, so the tokenizer's own one decides.
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
            return b"".join(self.words[bytes(map(self.bytes.__getitem__, piece)).decode()] for piece, _ in pieces)
        text = unicodedata.normalize("NFC", text)
        # A capital sigma at a word's end has its own lower-case form only in whole words.
        text = "σ".join(part.lower() for part in text.split("Σ"))
        return b"".join(map(self.words.__getitem__, self.find_words(text)))

    def decode(self, ids: bytes) -> str:
        """The vocabulary's strings of the ids, one after the other with a space between."""
        return b" ".join(map(self.strings.__getitem__, memoryview(ids).cast("I"))).decode()


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, the ids turned back into text.

    Null and empty texts have no ids and decode to an empty text. Input
    columns named ``ids`` or ``decoded`` give way to the result's.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("ids", "decoded")
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    names = docs.columns
    places = [f"c{i}" for i in range(len(names))]
    text_place = places[names.index(text_col)]
    rows = docs.toDF(*places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            ids = [codec.encode(text or "") for text in batch.column(text_place).to_pylist()]
            decoded = pa.array(map(codec.decode, ids), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary()), decoded], [*places, "ids", "decoded"])

    schema = StructType([*rows.schema, StructField("ids", BinaryType()), StructField("decoded", StringType())])
    return rows.mapInArrow(run, schema).toDF(*names, "ids", "decoded")
