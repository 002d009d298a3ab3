"""Vector search by brute force; language and quality models by held-out accuracy; the pipeline on odd tables."""

from __future__ import annotations

import math
import os

from tidemark.llm import language, quality, queries, topk
from tidemark.llm.frames import hash_share


def test_top_k_equals_all_scores(spark):
    rows = [(i, [math.sin(i * (j + 1)) for j in range(9)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(20)]  # ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (904, []), (None, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows} | {904: []}
    found = topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=4).collect()
    expected = {
        (q, n, i, -s)
        for q in whole if q % 20 == 0
        for n, (s, i) in enumerate(sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:4], 1)
    }
    assert {tuple(r) for r in found} == expected
    assert topk.top_k(vectors.where("false"), vectors, k=4).count() == 0


def test_language_of_unseen_documents(spark, small_dir):
    found = queries.languages_identified(spark, small_dir)
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).where("lang IS NOT NULL")
    held = found.where("held_out").join(docs, "doc_id").selectExpr("avg(int(lang_pred = lang)) AS right", "min(score) AS low", "max(score) AS high").first()
    assert held["right"] > 0.9 and 0 <= held["low"] <= held["high"] <= 1


def test_text_without_letters_has_no_language(docs, spark):
    model = language.train(spark.createDataFrame([("hello world", "en"), ("bonjour monde", "fr"), (None, "de"), ("x", None)], "text string, lang string"))
    odd = spark.createDataFrame([(1, None), (2, "12 ½ !?"), (3, "WORLD worlds"), (4, "mondes")], "doc_id long, text string")
    assert [r["lang"] for r in language.identify(odd, model).orderBy("id").collect()] == ["und", "und", "en", "fr"]


def test_quality_of_unseen_documents(spark):
    good, bad = "the river runs past the old mill", "buy!! now!! cheap!!"
    rated = [(f"{good} {i}", 2) for i in range(40)] + [(f"{good} nasty {i}", 1) for i in range(40)] + [(f"{bad} {i}", 0) for i in range(40)]
    model = quality.train(spark.createDataFrame([*rated, (None, 2), ("x", None)], "text string, grade int"))
    docs = spark.createDataFrame([(1, f"{good} " * 50), (2, f"{good} " * 50 + "nasty"), (3, bad), (4, None)], "doc_id long, text string")
    found = {r["id"]: r for r in quality.grade(docs, model).collect()}
    assert found[1]["top_chance"] > 0.5 > found[2]["top_chance"]
    assert found[1]["expected_grade"] > found[2]["expected_grade"] > found[3]["expected_grade"]
    graded = {(r["id"], r["top_chance"] >= 0.5) for r in quality.grade(docs, model).collect()}
    selected = quality.select_documents(docs, model)
    assert selected.schema.names == docs.schema.names
    assert {r["doc_id"] for r in selected.collect()} == {i for i, good in graded if good}


def test_pipeline_runs_on_odd_tables(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    result = corpus_pipeline.run(spark, odd_dir)
    assert 0.5 * docs.count() < result.count() < docs.count()
    assert result.columns == [*docs.columns, "ids", "decoded"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), odd_dir).columns == docs.columns


def test_tiny_shares_of_huge_tables_select_rows(spark):
    for rows, share in ((1000, 1.0), (200_000, 0.5), (10**8, 1e-7)):  # a share of 10**-7 is 8,000 of 80 billion rows
        chosen, expected = spark.range(rows).where(hash_share("id", share)).count(), rows * share
        assert chosen == rows if share == 1 else abs(chosen - expected) < 5 * expected**0.5
