"""Language identification by words, backing off to character n-grams.

Every language has log frequencies of its common words. A word that no
language knows is scored by its character n-grams instead: the longest that are
known, and shorter ones only where none is. A text's score for a language is
the sum over its words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.frames import bound_batches, hash_share
from tidemark.operators.ordinal import materialize

UNKNOWN = "und"
LONGEST_GRAM = 4
# Bounds of what is learned: labelled texts read, and words and n-grams kept for each language.
TRAINING_ROWS = 20_000
ENTRIES = 30_000
KEPT_WORDS = 300_000
find_words = regex.compile(r"\p{L}+").findall


def grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its edges marked; single characters without."""
    text = f"^{word}$" if length > 1 else word
    return [text[i : i + length] for i in range(len(text) - length + 1)]


@dataclass
class LanguageModel:
    languages: list[str]
    tables: list[dict[str, np.ndarray]]  # log frequencies by language: words, then n-grams by length


class WordRows(dict):
    """Maps a word to its row in ``scores``, a column for each language."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((KEPT_WORDS, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.scores[row] = self._score(word)
        return row

    def _score(self, word: str) -> np.ndarray | float:
        known = self.model.tables[0].get(word)
        if known is not None:
            return known
        for length in range(LONGEST_GRAM, 0, -1):
            table = self.model.tables[length]
            found = [table[g] for g in grams(word, length) if g in table]
            if found:
                return np.mean(found, axis=0)
        return 0.0

    def of_text(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its chance."""
        total, words = np.zeros(len(self.model.languages)), find_words((text or "").lower())
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        for start in range(0, len(words), 10_000):
            if len(self) > KEPT_WORDS - 10_000:
                self.clear()
            total += self.scores[list(map(self.__getitem__, words[start : start + 10_000]))].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _best(counts: DataFrame, kinds: list[str]) -> DataFrame:
    """The most frequent entries of each language and kind."""
    summed = counts.groupBy("lang", *kinds, "entry").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang", *kinds).orderBy(F.desc("n"), "entry")
    return summed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= ENTRIES).drop("place")


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from about ``most`` rows with a language, chosen by a hash of their text."""
    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    share = most / max(most, rows.count())
    rows = rows.where(hash_share("text", share))

    def table(lang: list, length: list, entry: list, n: list) -> pa.RecordBatch:
        arrays = [pa.array(lang, pa.string()), pa.array(length, pa.int64()), pa.array(entry, pa.string()), pa.array(n, pa.int64())]
        return pa.RecordBatch.from_arrays(arrays, ["lang", "length", "entry", "n"])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                found[lang].update(find_words(text.lower()))
            for lang, words in found.items():
                yield table([lang] * len(words), [0] * len(words), list(words), list(words.values()))

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for lang, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "entry", "n"))):
                for length in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, length):
                        found[lang, length, gram] += n
            if found:
                yield table(*zip(*found), list(found.values()))

    schema = "lang string, length long, entry string, n long"
    words = rows.mapInArrow(count_words, schema).groupBy("lang", "length", "entry").agg(F.sum("n").alias("n"))
    words = materialize(words, "word-counts")
    kept = _best(words, ["length"]).where("n > 1").unionByName(_best(words.mapInArrow(count_grams, schema), ["length"]))

    counts: list[dict[str, Counter]] = [defaultdict(Counter) for _ in range(LONGEST_GRAM + 1)]
    for row in kept.toLocalIterator():
        counts[row["length"]][row["lang"]][row["entry"]] = row["n"]
    languages = sorted({lang for table in counts for lang in table})
    tables = []
    for found in counts:
        totals = np.array([sum(found[lang].values()) + 1 for lang in languages])
        entries = set().union(*found.values())
        tables.append({e: np.log(([found[lang][e] for lang in languages] + np.full(len(languages), 0.5)) / totals).astype(np.float32) for e in entries})
    return LanguageModel(languages, tables)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``lang`` and ``score`` (the language's chance, 0 to 1) of every row.

    A null text and one without letters are ``und`` with score 0.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordRows(shared.value)
        for batch in batches:
            found = [words.of_text(text) for text in batch.column("text").to_pylist()]
            langs, scores = pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), langs, scores], ["id", "lang", "score"])

    schema = StructType([rows.schema["id"], StructField("lang", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(run, schema)
