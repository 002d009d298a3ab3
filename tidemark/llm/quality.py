"""Document quality by ordinal regression on graded ratings.

A cumulative-link model has one weight a text feature and an ordered threshold
between neighbouring grades: the chance of a grade above ``k`` is
``sigmoid(score - threshold[k])``. It gives every text an expected grade and
the chance of reaching the top grade, by which texts are selected.

Weights are zero or less: a text loses by what it holds and gains nothing by
its length, so a few telling words count in a long text too.

Features are hashed: words, their beginnings and their shape (capitals, marks
at the end), and words repeated at once. A word adds the same to every text it
is in, so workers keep the sums of recent words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.frames import bound_batches, hash_share
from tidemark.operators.ordinal import materialize

BUCKETS = 1 << 18
KEPT_WORDS = 300_000
MARKS = ".,;:!?\"'()[]{}*#$%&|-_/\\"
# Rated documents that the model learns from. More add little.
TRAINING_ROWS = 8_000
LEAST_DOCUMENTS = 4  # training documents that a feature must occur in
LEAST_CHANCE = 0.5  # of the top grade, for a document to be selected
STEPS, RATE, SHRINK = 150, 0.1, 3e-4


def word_features(word: str) -> list[int]:
    """Buckets of a word's features."""
    lower = word.lower().strip(MARKS)
    tail = word[len(word.rstrip(MARKS)) :]
    names = ["w" + lower, "p" + lower[:4], "q" + lower[:5], f"s{word.isupper() and len(word) > 2}{tail[-2:]}"]
    return [xxhash.xxh32_intdigest(name) % BUCKETS for name in names]


def word_counts(text: str | None) -> Counter:
    """Distinct words with their counts, and a line break with the share of words repeated at once, in tenths."""
    words = (text or "").split()
    counts = Counter(words)
    if tenths := 10 * sum(map(eq, words, words[1:])) // max(1, len(words)):
        counts[f"\n{tenths}"] = 1
    return counts


@dataclass
class GradeModel:
    grades: list[int]  # ascending
    thresholds: np.ndarray  # one between each two grades
    weights: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, a row for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -60, 60)))

    def top_chance(self, scores: np.ndarray) -> np.ndarray:
        """Chance of the highest grade; certain if there is only one."""
        return self.above(scores)[:, -1] if len(self.thresholds) else np.ones(len(scores))


class WordScores(dict):
    """Maps a word to what it adds to a score."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = value = float(self.weights[word_features(word)].sum())
        return value

    def score(self, text: str | None) -> float:
        return sum(self[word] * math.log1p(n) for word, n in word_counts(text).items())


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> GradeModel:
    """Fit by gradient steps on ``(grade, buckets, values)`` of each text."""
    grades = sorted({grade for grade, *_ in rows})
    if len(grades) < 2:
        return GradeModel(grades or [0], np.zeros(0), np.zeros(BUCKETS))
    place = np.array([grades.index(grade) for grade, *_ in rows])
    seen_in = sum(np.bincount(buckets, minlength=BUCKETS) for _, buckets, _ in rows)  # a text names a bucket once
    common = seen_in >= min(LEAST_DOCUMENTS, len(rows) // 4 + 1)
    kept = [common[buckets] for _, buckets, _ in rows]
    of = np.repeat(np.arange(len(rows), dtype=np.int32), [k.sum() for k in kept])
    buckets = np.concatenate([b[k] for (_, b, _), k in zip(rows, kept)])
    values = np.concatenate([v[k] for (*_, v), k in zip(rows, kept)])

    share = np.cumsum(np.bincount(place))[:-1] / len(rows)
    thresholds, weights = np.log(share / (1 - share)), np.zeros(BUCKETS)
    slope, size = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for step in range(1, STEPS + 1):
        scores = np.bincount(of, weights[buckets] * values, len(rows))
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - thresholds[None, :], -60, 60)))
        below = np.hstack([np.zeros((len(rows), 1)), below, np.ones((len(rows), 1))])
        low, high = below[np.arange(len(rows)), place], below[np.arange(len(rows)), place + 1]
        pull = 1 - low - high  # derivative of a text's log-likelihood by its score, negated
        gradient = np.bincount(buckets, pull[of] * values, BUCKETS) / len(rows) - SHRINK
        slope = 0.9 * slope + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient**2
        weights -= RATE * (slope / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-4)
        np.minimum(weights, 0, out=weights)
        chance = np.maximum(high - low, 1e-9)
        for k in range(len(thresholds)):
            edge = below[:, k + 1] * (1 - below[:, k + 1]) / chance
            thresholds[k] += RATE * (edge[place == k].sum() - edge[place == k + 1].sum()) / len(rows)
        thresholds = np.maximum.accumulate(thresholds)
    return GradeModel(grades, thresholds, weights)


def train(rated: DataFrame, text_col: str = "text", grade_col: str = "grade") -> GradeModel:
    """Learn from all rows of ``rated``, whose number the caller bounds. Null grades are left out."""
    bound_batches(rated.sparkSession)
    rows = rated.where(F.col(grade_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(grade_col).cast("long").alias("grade"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, values = [], []
            for text in batch.column("text").to_pylist():
                found: Counter = Counter()
                for word, n in word_counts(text).items():
                    for bucket in word_features(word):
                        found[bucket] += math.log1p(n)
                buckets.append(np.fromiter(found, np.int32, len(found)).tobytes())
                values.append(np.fromiter(found.values(), np.float32, len(found)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(buckets), pa.array(values)], ["grade", "buckets", "values"])

    found = rows.mapInArrow(extract, "grade long, buckets binary, values binary").collect()
    return fit([(r["grade"], np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["values"], np.float32)) for r in sorted(found)])


def grade(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``expected_grade`` and ``top_chance`` (of the highest grade) of every row. Null counts as an empty text."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        words = WordScores(model.weights)
        for batch in batches:
            scores = np.array([words.score(text) for text in batch.column("text").to_pylist()])
            above = model.above(scores)
            expected = model.grades[0] + above @ np.diff(model.grades).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(expected), pa.array(model.top_chance(scores))], ["id", "expected_grade", "top_chance"])

    schema = [rows.schema["id"], StructField("expected_grade", DoubleType()), StructField("top_chance", DoubleType())]
    return rows.mapInArrow(run, StructType(schema))


def rated_sample(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """About ``most`` labelled documents (``text``, ``grade``), chosen by a hash of their id.

    The grade is one point for quality and one for not being toxic.
    """
    rated = labels.select(F.col("doc_id").alias("id"), (F.col("quality") + 1 - F.col("toxic")).alias("grade")).where("grade IS NOT NULL")
    share = most / max(most, rated.count())
    chosen = rated.where(hash_share("id", share))
    chosen = materialize(chosen, "rated")  # written, so that Spark knows its size and picks the join
    return docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("id")).select("text", "grade")


def select_documents(docs: DataFrame, model: GradeModel, least_chance: float = LEAST_CHANCE, text_col: str = "text") -> DataFrame:
    """The documents that reach the top grade with ``least_chance`` or more.

    Every row is judged by its own text, whatever its id, in one pass that moves no text between tasks.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    places = [f"c{i}" for i in range(len(docs.columns))]
    at_text = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        words = WordScores(model.weights)
        for batch in batches:
            scores = np.array([words.score(text) for text in batch.column(at_text).to_pylist()])
            yield batch.filter(pa.array(model.top_chance(scores) >= least_chance))

    rows = docs.toDF(*places)
    return rows.mapInArrow(run, rows.schema).toDF(*docs.columns)
