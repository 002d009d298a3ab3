"""From raw documents to token ids: rejects poor texts, repeated lines, near-copies and benchmark leaks, then encodes.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)``
and returns what it keeps of ``docs``; its output is written as Parquet, and
the next stage reads that. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import bpe, decontaminate, line_dedup, quality, simhash
from tidemark.llm.frames import text_table
from tidemark.operators.ordinal import materialize


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the model of rated texts takes for good ones."""
    rated = quality.rated_sample(text_table(spark, tables_dir, "documents"), text_table(spark, tables_dir, "labels"))
    return quality.select_documents(docs, quality.train(rated))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that ten or more documents share stay in the first of them only."""
    return line_dedup.drop_repeated_lines(docs, min_docs=10, keep_first=True).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without ten words in a row from a benchmark item."""
    return decontaminate.drop_contaminated(docs, text_table(spark, tables_dir, "benchmark"), length=10)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids, with the text they decode to."""
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", select_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = text_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
