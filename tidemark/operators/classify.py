"""Filling in missing minor categories from posting text.

Category names are phrases that postings put in their titles ("Senior
Retail Sales Agent"), and each category belongs to one major category. The
model learns from the labelled training rows:

* the category vocabulary (each label's normalised text),
* each label's usual major category,
* the most frequent label within each major category, and overall.

A posting's title n-grams are joined (equi-join, no cross product) to the
vocabulary. The longest matching label whose usual major category agrees
with the posting's wins; when the title names a label of another major
category (reposted or mislabelled titles), the most frequent label of the
posting's own major category is used, and without any match the most
frequent label of its major category (or overall). Every step is a
distributed join or aggregation.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import strip_whitespace

log = logging.getLogger("tidemark.classify")


def category_label(c: str = "minor_category") -> Column:
    """Training label: the category stripped of whitespace and lower-cased."""
    return F.lower(strip_whitespace(F.col(c)))


def holdout_flag(key: str = "job_id") -> Column:
    """Labelled rows whose id ends in 0 or 5 are held out from training."""
    return F.col(key).rlike("[05]$")


def normalised_words(c: Column) -> Column:
    """Lower-cased words (letters and digits) of a text."""
    cleaned = F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " "))
    return F.when(cleaned == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))


def word_ngrams(words: Column, max_n: int) -> Column:
    """All 1- to ``max_n``-word n-grams of a word array, joined with single spaces."""

    def gram_of_length(n: int):
        def gram(i: Column) -> Column:
            return F.array_join(F.slice(words, i + 1, n), " ")

        return gram

    grams = []
    for n in range(1, max_n + 1):
        starts = F.sequence(F.lit(0), F.size(words) - n)
        grams.append(F.when(F.size(words) >= n, F.transform(starts, gram_of_length(n))).otherwise(F.array().cast("array<string>")))
    return F.flatten(F.array(*grams))


def _top_by_count(counts: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    pick = F.max_by(F.col(value), F.struct(F.col("_n"), F.col(value)))
    return counts.groupBy(*group).agg(pick.alias(name))


def fit_vocabulary(train: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """Learn (label table, per-major top label, overall top label) from labelled rows."""
    pairs = train.groupBy("label_text", "major").agg(F.count("*").alias("_n"))
    usual_major = _top_by_count(pairs, ["label_text"], "major", "label_major")
    sizes = train.groupBy("label_text").agg(F.count("*").alias("label_n"))
    labels = sizes.join(usual_major, "label_text").withColumn("_phrase", F.array_join(normalised_words(F.col("label_text")), " "))
    labels = labels.withColumn("_words", F.size(normalised_words(F.col("label_text"))))
    per_major = _top_by_count(pairs.where(F.col("major").isNotNull()), ["major"], "label_text", "major_top")
    overall = sizes.orderBy(F.desc("label_n"), F.asc("label_text")).first()["label_text"]
    return labels, per_major, overall


def predict_category(postings: DataFrame, key: str = "job_id"):
    """Train on labelled non-holdout rows; predict unlabelled and holdout rows.

    Returns ``(predictions, holdout_accuracy)``; predictions has ``job_id,
    holdout, predicted`` and a prediction is always a training label.
    """
    rows = postings.select(F.col(key), "title", F.col("major_category").alias("major"), category_label().alias("label_text"))
    rows = rows.withColumn("holdout", F.col("label_text").isNotNull() & holdout_flag(key))
    train = rows.where(F.col("label_text").isNotNull() & ~F.col("holdout"))
    target = rows.where(F.col("label_text").isNull() | F.col("holdout"))
    labels, per_major, overall = fit_vocabulary(train)

    longest = labels.agg(F.max("_words")).first()[0] or 1
    grams = target.select(key, "major", F.explode(word_ngrams(normalised_words(F.col("title")), longest)).alias("_phrase"))
    matches = grams.join(labels.select("_phrase", "label_text", "label_n", "label_major", "_words"), ["_phrase"])
    matches = matches.withColumn("_agree", F.coalesce(F.col("label_major") == F.col("major"), F.lit(False)))
    best = matches.groupBy(key).agg(
        F.max_by(F.col("label_text"), F.struct("_agree", "_words", "label_n", "label_text")).alias("_title_label"),
        F.max("_agree").alias("_agrees"),
    )
    scored = target.join(best, key, "left").join(per_major, "major", "left")
    predicted = (
        F.when(F.col("_agrees"), F.col("_title_label"))
        .when(F.col("major_top").isNotNull(), F.col("major_top"))
        .when(F.col("_title_label").isNotNull(), F.col("_title_label"))
        .otherwise(F.lit(overall))
    )
    out = scored.select(key, "holdout", predicted.alias("predicted"), F.col("label_text").alias("_truth")).persist()
    accuracy = out.where("holdout").agg(F.avg((F.col("predicted") == F.col("_truth")).cast("double")).alias("a")).first()["a"]
    log.info("holdout accuracy %s", accuracy)
    return out.select(key, "holdout", "predicted"), accuracy
