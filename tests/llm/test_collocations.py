"""Phrase counts and scores against direct counting."""

from __future__ import annotations

import random
import re
from collections import Counter

from tidemark.llm.collocations import collocations, frequent_phrases
from tidemark.llm.queries import phrases_mined


def counted(rows):
    """Every phrase of up to four words per language, and all words."""
    found, totals = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                found.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    return found, totals


def expected(rows, least, top):
    found, totals = counted(rows)
    scored = {}
    for (lang, words), a in found.items():
        if len(words) > 1 and a >= least:
            parts = [(found[lang, words[:k]], found[lang, words[k:]], k) for k in range(1, len(words))]
            scored[lang, words] = min((2000000 * a // (l + r), k, l, r) for l, r, k in parts)
    gone = set()
    for lang, words in scored:
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = lang, words[i : i + size]
                if 100 * found[lang, words] >= 80 * found[part]:
                    gone.add(part)
    out = []
    for lang in totals:
        best = [(-score, -found[key], " ".join(key[1]).encode(), l, r) for key, (score, _, l, r) in scored.items() if key[0] == lang and key not in gone]
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_texts():
    random.seed(3)
    words = ["The", "of", "Ünion", "a", "漢字", "new", "york", "city", "x y", "B2"]
    text = lambda n: "".join(random.choice(words) + random.choice([" ", "  ", "\t", " ", ", ", ".\n", " "]) for _ in range(n))
    rows = [(random.choice(["en", "en", "en", None, "de"]), text(random.randint(0, 60))) for _ in range(300)]
    rows += [("en", "new york city hall " * 700), ("en", None), ("fr", ""), ("fr", " ,;! \t"), (None, "a b")] + [("en", "same text again and again")] * 40
    return rows


def test_collocations_equal_direct_counting(spark):
    rows = made_texts()
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "lang string, text string, phrase string, f int").repartition(5)
    for group_suffixes in (40, 300, 1 << 22):  # prefixes of up to three words, of two words, and of one word
        found = sorted(map(tuple, collocations(docs, least=5, top=50, group_suffixes=group_suffixes).collect()))
        assert found == expected(rows, 5, 50), group_suffixes


def test_every_frequent_phrase_is_counted_once(spark):
    rows = made_texts()
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = frequent_phrases(docs, 4, 3, group_suffixes=100)[0].collect()
    direct = {key: n for key, n in counted(rows)[0].items() if n >= 3}
    assert len(found) == len(direct)
    assert {(r["lang"], tuple(r["phrase"].split(" "))): r["f"] for r in found} == direct


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([("en", None), (None, "")], "lang string, text string")).count() == 0


def test_query_on_tables_with_odd_rows(spark, odd_dir):
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("lang", "text").collect()]
    found = phrases_mined(spark, odd_dir)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 30, 2000)
