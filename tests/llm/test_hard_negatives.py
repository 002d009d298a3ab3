"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np

from tidemark.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string, bands int"


def expected(rows, is_anchor, positives=5, negatives=10):
    sound = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v], label)
        for i, v, label, *_ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, v, label in filter(lambda row: is_anchor(row[0]), sound):
        scored = [(-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in sound if i != anchor]
        for good, positive, _ in sorted(s for s in scored if s[2] == label)[:positives]:
            found = sorted(s for s in scored if s[2] != label and 30 * -good <= 100 * -s[0] <= 90 * -good)
            out += [(anchor, positive, rank, i, -good, -s) for rank, (s, i, _) in enumerate(found[:negatives], 1)]
    return sorted(out)


def made_rows(n=1500, width=12):
    """Clustered vectors of differing lengths, with ties, copies and unusable rows."""
    random.seed(11)
    centres = [[random.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre, size = random.choice(centres), random.choice([0.2, 1.0, 1.0, 3.0])
        rows.append((i, [size * (c + random.gauss(0, 0.4)) for c in centre], random.randint(0, 3), "clash", 1))
    rows += [(n + i, rows[0][1], i % 4, None, None) for i in range(40)]
    bad = [None, [], [None] * width, [float("nan")] * width, [float("inf")] + [1.0] * (width - 1), [0.0] * width]
    return rows + [(3000 + 100 * i, v, 1, None, None) for i, v in enumerate(bad)] + [(5000, [1.0] * width, None, None, None), (None, [1.0] * width, 1, None, None)]


def test_equals_scoring_every_pair(spark, monkeypatch):
    rows = made_rows()
    vectors = spark.createDataFrame(rows, SCHEMA)
    want = expected(rows, lambda i: i % 100 == 0)
    assert len(want) > 500
    for shard_rows in (300, 16_384):
        monkeypatch.setattr(mining, "SHARD_ROWS", shard_rows)
        monkeypatch.setattr(mining, "ANCHOR_ROWS", 7)
        found = mining.hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert sorted(map(tuple, found.collect())) == want


def test_candidates_miss_no_vector_above_the_bound():
    random = np.random.default_rng(4)
    vectors = random.normal(size=(400, 6)) * random.uniform(0.5, 2, size=(400, 1))
    anchor = random.normal(size=6)
    pruned = 0
    for bucket in mining.buckets_of(np.arange(400), np.zeros(400), vectors, rows=100):
        scores = bucket.vectors @ anchor
        for least in np.quantile(scores[scores > 0], [0.1, 0.5, 0.9, 1.0]):
            length = np.linalg.norm(anchor)
            places = np.arange(len(scores))[bucket.candidates(anchor / length, least / length / bucket.longest)]
            assert set(np.flatnonzero(scores >= least)) <= set(places.tolist())
            pruned += len(scores) - len(places)
    assert pruned > 200


def test_no_rows_and_no_anchors(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame(made_rows(30), SCHEMA)
    assert mining.hard_negatives(none, none).count() == 0
    assert mining.hard_negatives(none, some).count() == 0
    assert mining.hard_negatives(some, none).count() == 0
