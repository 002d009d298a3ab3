"""Corpus queries over the tables of a folder: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, collocations, decontaminate, language, line_dedup, main_text, quality, secrets, simhash, token_store, topk, warc
from tidemark.llm.frames import text_table
from tidemark.session import new_run_dir


def repeated_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more documents share: line counts and the digest of what stays."""
    docs = text_table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs, min_docs=10, keep_first=False)
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest document it is linked to, directly or not."""
    found = simhash.near_duplicates(text_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def pages_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC files and read back: its payload's size and digest, and the page it repeats."""
    path = new_run_dir(spark, "warc")
    warc.write_warc(text_table(spark, tables_dir, "pages"), path)
    records = warc.read_warc(spark, path)
    page = lambda urn: F.regexp_extract(urn, r"(-?\d+)>$", 1).try_cast("long")
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", ""))
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")
    )


def texts_encoded(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the word tokenizer and decoded again: token count and digests of ids and text."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encode_and_decode(text_table(spark, tables_dir, "documents").select("doc_id", "text"), file)
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token ids written to wavelet-matrix files and read back: place, count and checksum."""
    docs, path = text_table(spark, tables_dir, "documents"), new_run_dir(spark, "tokens")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_tokens(docs, path, file, end_id=2)
    ids = token_store.read_tokens(spark, path, docs.schema["doc_id"].dataType)
    return ids.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest integer inner product for every fiftieth vector."""
    vectors = text_table(spark, tables_dir, "embeddings")
    found = topk.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of sure finds, the digest of their places, and all spans."""
    found = secrets.find_secrets(text_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["number"] < len(secrets.BASE))
    return found.select(
        F.col("id").alias("doc_id"),
        *(count(kind) for kind, *_ in secrets.BASE),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words inside a ten-word window of an item, and the items."""
    docs, items = (text_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontaminate.find_contamination(docs, items, length=10)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def languages_identified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the quarter of documents marked ``held_out``."""
    docs = text_table(spark, tables_dir, "documents")
    held_out = lambda doc_id: F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out("doc_id")))
    found = language.identify(docs, model)
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def quality_graded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, the chance of the top grade, and whether that suffices to select it."""
    docs, labels = (text_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = quality.train(quality.rated_sample(docs, labels))
    selected = (F.col("top_chance") >= quality.LEAST_CHANCE).alias("selected")
    return quality.grade(docs, model).select(F.col("id").alias("doc_id"), "expected_grade", "top_chance", selected)


def phrases_mined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best, with all counts behind their scores."""
    return collocations.collocations(text_table(spark, tables_dir, "documents"), longest=4, least=30, inside_percent=80, top=2000)


def main_texts_extracted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page without menus, adverts and whatever else surrounds it."""
    found = main_text.extract_main_text(text_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select(F.col("id").alias("page_id"), "url", "text", "n_chars")
