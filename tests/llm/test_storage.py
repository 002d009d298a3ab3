"""Round trips: byte-pair codec, token files and WARC archives."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import bpe, token_store, warc


def test_codec_equals_the_tokenizers_library(docs, no_docs, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    for row in bpe.encode_and_decode(docs, file).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert memoryview(row["ids"]).cast("I").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    with open(file, encoding="utf-8") as text:
        codec = bpe.Codec(text.read())
    for text in ("Don't <|endoftext|> STOP's", "ΟΔΟΣ ΑΣ.", "a" * 3000, "é é ½Ⅳ 🎉🎉"):
        assert memoryview(codec.encode(text)).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids
    assert bpe.encode_and_decode(no_docs, file).count() == 0


def test_every_character_encodes_like_the_tokenizers_library(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as text:
        spec = text.read()
    library, codec = Tokenizer.from_str(spec), bpe.Codec(spec)
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 4096):
        text = "".join(f"b{c}b {c} " for c in characters[start : start + 4096])
        assert memoryview(codec.encode(text)).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids, hex(start)


def test_texts_encode_like_the_tokenizers_library(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    library, encoder = Tokenizer.from_str(spec), token_store.TextEncoder(spec)
    common = [chr(c) for c in range(0x2100) if token_store.COMMON_TEXT(chr(c))]
    texts = ["".join(f"x{a}{b}y {a}{b} " for b in common) for a in common]  # every pair, between letters and between spaces
    random.seed(9)
    odd = [*common, *"\t\n\r  ''", *"漢é½Ⅳ🎉\x85\x1c\u3000\u2028", "<|endoftext|>", "'ll", "ing", " the"]
    texts += ["".join(random.choices(odd, k=random.randint(0, 30))) for _ in range(5000)]
    texts += [" \n" * 9000 + "a", "ab" * 20_000, "!" * 9000, "\n" * 3999 + "x", "\n" * 4000]
    assert [memoryview(ids).cast("I").tolist() for ids in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_wavelet_matrix():
    values = np.random.default_rng(5).integers(0, 37, 999).astype(np.uint16)
    matrix = token_store.WaveletMatrix.build(values, 6)
    assert (matrix.values() == values).all()
    assert [matrix[i] for i in range(0, 999, 13)] == values[::13].tolist()
    assert matrix.count(5, 100, 900) == (values[100:900] == 5).sum()
    assert list(matrix.occurrences(36)) == np.flatnonzero(values == 36).tolist()
    assert matrix.count(63) == matrix.count(64) == 0


def test_token_files_keep_ids_in_document_order(spark, docs, tokenizer_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 700)
    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    token_store.write_tokens(docs, str(tmp_path / "ids"), file, end_id=2)
    found = token_store.read_tokens(spark, str(tmp_path / "ids"), docs.schema["doc_id"].dataType).orderBy("start").collect()
    library, start = Tokenizer.from_file(file), 0
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    assert [r["id"] for r in found] == [r["doc_id"] for r in rows]
    for row, doc in zip(found, rows):
        ids = [*library.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"], memoryview(row["tokens"]).cast("I").tolist()) == (start, len(ids), ids)
        start += len(ids)


def archived(spark, pages, path, split_bytes):
    """What comes back, read in blocks of ``split_bytes``."""
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        warc.write_warc(pages.coalesce(2), path)
        return {r["record_id"]: r for r in warc.read_warc(spark, path).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_archives_give_back_every_payload(spark, tmp_path):
    fake = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 3\r\n\r\nabc"
    same = "copy " * 300
    rows = [(i, f"http://x/{i}", f"<p>{'é' * (i * 37 % 900)}</p>") for i in range(60)]
    rows += [(100 + i, "u\r\nv", same) for i in range(3)] + [(200, None, None), (201, "", "")]
    rows += [(300, "u", fake * 40), (301, "u", "x" * 9000 + fake), (302, "u", fake), (303, "u", "tail\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for split_bytes in (3000, 10_000_000):
        found = archived(spark, pages, str(tmp_path / f"warc{split_bytes}"), split_bytes)
        assert len(found) == len(rows)
        for i, _, html in rows:
            record, payload = found[f"<urn:page:{i}>"], (html or "").encode()
            assert record["payload_bytes"] == len(payload)
            assert record["payload_digest"] == "sha1:" + hashlib.sha1(payload).hexdigest()
            repeats = i in (100, 101)
            assert record["record_type"] == ("revisit" if repeats else "response")
            assert record["refers_to"] == ("<urn:page:102>" if repeats else None)
            assert repeats or bytes(record["payload"]) == payload


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archived(spark, pages, str(tmp_path / "none"), 10_000) == {}
