"""Benchmark passages in documents: a broadcast hash set of the benchmark's word n-grams.

Benchmark texts and documents are normalised alike: A-Z in lower case, words
are runs of letters, digits and non-ASCII characters. Every window of
documents looks its hash up in the set; a hit counts only after its words have
been compared. A set too large to broadcast is joined by hashes alone first. Everything is built from SQL functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import without
from tidemark.operators.ordinal import materialize

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A set of windows up to this size is broadcast; a larger one is joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def words(text: Column) -> Column:
    """The words of a text; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, NOT_WORD), "")


def word_hashes(text_words: Column) -> Column:
    return F.transform(text_words, lambda word: F.xxhash64(word))


def benchmark_windows(items: DataFrame, length: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of all items: ``size``, ``hash``, ``phrase`` and the ``items`` that hold it.

    An item with fewer than ``length`` words is one window; one without words has none.
    """
    rows = items.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    rows = rows.withColumn("size", F.least(F.size("words"), F.lit(length)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1))
    rows = rows.select("item", "size", "words", starts.alias("at")).withColumn("run", F.slice("words", F.col("at"), F.col("size")))
    rows = rows.select("item", "size", F.xxhash64(word_hashes(F.col("run"))).alias("hash"), F.array_join("run", " ").alias("phrase"))
    return rows.groupBy("size", "hash", "phrase").agg(F.collect_set("item").alias("items"))


def find_contamination(
    docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Every row's ``id``, ``n_words``, ``n_hit`` (words inside a benchmark window) and ``items`` (those found, sorted as strings).

    ``items`` has the benchmark's ``item_col`` and ``text``. Repeated rows
    each give a row; a null text has no words. Items with a null id count for
    hits but aren't listed.
    """
    known = materialize(benchmark_windows(items, length, item_col), "benchmark-windows")
    # Windows differ in size only for items of fewer words than ``length``.
    sizes = [row["size"] for row in known.select("size").distinct().orderBy("size").collect()] or [length]
    held = known.agg(F.sum(F.octet_length("phrase") + 32 * F.size("items") + 64)).first()[0] or 0
    if held > BROADCAST_BYTES:
        return covered_words(shuffled_hits(docs, known, sizes, id_col, text_col))

    # Place 0 of every document meets this entry, so that documents without hits stay.
    start = docs.sparkSession.range(1).selectExpr("0 AS size", "0L AS hash", "'' AS phrase", "CAST(array() AS array<string>) AS items")
    known = known.unionByName(start)

    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), words(F.col(text_col)).alias("words"))
    rows = rows.withColumn("hashes", word_hashes(F.col("words"))).withColumn("run", F.explode(F.array(*map(F.lit, sizes))))
    places = F.sequence(F.lit(0), F.greatest(F.size("words") - F.col("run") + 1, F.lit(0)))
    rows = rows.select("*", F.explode_outer(places).alias("at"))
    hashed = F.xxhash64(F.slice("hashes", F.greatest("at", F.lit(1)), F.col("run")))
    rows = rows.withColumn("found", F.when(F.col("at") == 0, F.lit(0)).otherwise(hashed))
    same = F.array_join(F.slice("words", F.greatest("at", F.lit(1)), F.col("size")), " ") == F.col("phrase")
    hits = rows.join(F.broadcast(known), (F.col("found") == F.col("hash")) & same)
    hits = hits.select("row", "id", F.size("words").alias("n_words"), "at", (F.col("at") + F.col("size")).alias("end"), "items")
    return covered_words(hits)


def shuffled_hits(docs: DataFrame, known: DataFrame, sizes: list[int], id_col: str, text_col: str) -> DataFrame:
    """The hits of a benchmark too large to broadcast, and a row without items for every document that has none.

    Only hashes and places are shuffled for every window. The few that meet a
    benchmark window go back to their document, where the words are compared.
    """
    # Written out once, so that both reads number the rows alike.
    texts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    texts = materialize(texts, "numbered-documents").select("id", "row", words(F.col("text")).alias("words"))
    places = texts.select("row", word_hashes(F.col("words")).alias("hashes"), F.explode(F.array(*map(F.lit, sizes))).alias("size"))
    places = places.where(F.size("hashes") >= F.col("size"))
    places = places.select("*", F.explode(F.sequence(F.lit(1), F.size("hashes") - F.col("size") + 1)).alias("at"))
    places = places.select("row", "size", "at", F.xxhash64(F.slice("hashes", F.col("at"), F.col("size"))).alias("hash"))
    near = places.join(known, ["size", "hash"]).withColumnRenamed("row", "in_row")
    same = F.array_join(F.slice("words", F.col("at"), F.col("size")), " ") == F.col("phrase")
    hits = texts.join(near, (F.col("row") == F.col("in_row")) & same, "left")
    at, size = F.coalesce("at", F.lit(0)), F.coalesce("size", F.lit(0))
    items = F.coalesce("items", F.expr("CAST(array() AS array<string>)"))
    return hits.select("row", "id", F.size("words").alias("n_words"), at.alias("at"), (at + size).alias("end"), items.alias("items"))


def covered_words(hits: DataFrame) -> DataFrame:
    """Per document its words, those inside any hit, and the items hit."""
    # A window adds the words that reach beyond all earlier ones.
    earlier = Window.partitionBy("row").orderBy("at", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("at", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hits = hits.withColumn("added", F.greatest(F.col("end") - reached, F.lit(0)))
    return hits.groupBy("row", "id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sum("added").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ).drop("row")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """The documents without a benchmark window. Rows with a null id stay; rows that share an id stay or go together."""
    found = find_contamination(docs, items, length, id_col, text_col, item_col).where("n_hit > 0")
    return without(docs, materialize(found.select(F.col("id").alias(id_col)), "contaminated"), id_col)
