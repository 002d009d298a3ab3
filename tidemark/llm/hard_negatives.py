"""Hard negatives: the rows of other labels that score closest below an anchor's positives.

The search follows LEMP. A shard's vectors lie in buckets of similar length, and
a bucket keeps a sorted list of values for every coordinate of its directions.
A score of at least ``s`` bounds the angle between anchor and vector, and so
the values that the vector's direction can take in each coordinate. For the few
coordinates in which the anchor is largest, its focus, these ranges are cut out
of the sorted lists; only vectors inside all of them are scored exactly. The
bound rises as rows are found, and short buckets soon drop out whole.

Shards and blocks of anchors work on their own, and their best rows are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import bound_batches
from tidemark.llm.topk import component_rows, integer_vectors
from tidemark.operators.ordinal import materialize

SHARD_ROWS = 16_384
ANCHOR_ROWS = 2_048
BUCKET_ROWS = 1_024
FOCUS = 5
ROUNDING = 1e-9
ANY_SCORE = (-(1 << 62), 1 << 62)


@dataclass
class Bucket:
    """Vectors of similar length with a sorted list of every coordinate of their directions."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    longest: float
    values: np.ndarray
    order: np.ndarray

    def candidates(self, direction: np.ndarray, least_cosine: float) -> np.ndarray | slice:
        """Places of all vectors whose angle to ``direction`` can have at least this cosine, and maybe some others."""
        angle = np.arccos(min(1.0, least_cosine))
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        own = np.arccos(np.clip(direction[focus], -1, 1))
        lowest = np.cos(np.minimum(np.pi, own + angle)) - ROUNDING
        highest = np.cos(np.maximum(0.0, own - angle)) + ROUNDING
        ranges = [
            (np.searchsorted(self.values[f], low), np.searchsorted(self.values[f], high, side="right"), f)
            for f, low, high in zip(focus.tolist(), lowest, highest)
        ]
        if min(end - start for start, end, _ in ranges) > len(self.ids) // 2:
            return slice(None)  # scoring every vector costs less than intersecting such long lists
        inside = np.zeros(len(self.ids), np.int8)
        for start, end, f in ranges:
            inside[self.order[f, start:end]] += 1
        return np.flatnonzero(inside == len(ranges))


def buckets_of(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, rows: int = BUCKET_ROWS) -> list[Bucket]:
    """The vectors in buckets of up to ``rows``, longest first."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    out = []
    for start in range(0, len(order), rows):
        part = order[start : start + rows]
        directions = (vectors[part] / np.maximum(lengths[part], 1e-300)[:, None]).T
        sorted_lists = np.argsort(directions, axis=1, kind="stable")
        values = np.take_along_axis(directions, sorted_lists, axis=1)
        out.append(Bucket(ids[part], labels[part], vectors[part], float(lengths[part[0]]), values, sorted_lists))
    return out


def best_in_bands(
    buckets: list[Bucket], anchor: np.ndarray, own_id: int, label: int, same_label: bool, bands: list[tuple[int, int]], k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every band of scores the ids and scores of its ``k`` highest rows, ties to the smaller id.

    Rows of the anchor's own id never count, and only rows with its label, or only those with another, do.
    """
    length = float(np.sqrt((anchor.astype(np.float64) ** 2).sum()))
    direction = anchor / max(length, 1e-300)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in bands]
    for bucket in buckets:
        least = min(max(low, scores[-1] if len(scores) == k else low) for (low, _), (_, scores) in zip(bands, found))
        reach = length * bucket.longest * (1 + ROUNDING)
        if least > reach:
            break
        places = bucket.candidates(direction, least / reach) if least > 0 else slice(None)
        ids, scores = bucket.ids[places], (bucket.vectors[places] @ anchor).astype(np.int64)
        keep = ((bucket.labels[places] == label) == same_label) & (ids != own_id) & (scores >= least)
        ids, scores = ids[keep], scores[keep]
        order = np.lexsort((ids, -scores))
        ids, scores = ids[order], scores[order]
        for number, (low, high) in enumerate(bands):
            start = np.searchsorted(-scores, -high)
            end = min(start + k, np.searchsorted(-scores, -low, side="right"))
            if end > start:
                more_ids, more = (np.concatenate([old, new[start:end]]) for old, new in zip(found[number], (ids, scores)))
                best = np.lexsort((more_ids, -more))[:k]
                found[number] = more_ids[best], more[best]
    return found


def _search(anchors: DataFrame, known: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best rows of every anchor's bands: ``anchor_id, band, rank, id, score``. Anchors have ``id, label, v, bands``."""
    rows, asked = known.count(), anchors.count()
    blocks = max(1, -(-asked // ANCHOR_ROWS))
    shards = max(1, -(-rows // SHARD_ROWS), min(known.sparkSession.sparkContext.defaultParallelism, -(-rows // 2048)))
    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    left = anchors.select(deal(blocks, "anchor").alias("block"), "id", "label", "v", "bands").select("*", every(shards).alias("shard"))
    right = known.select(deal(shards, "row").alias("shard"), "id", "label", "v").select("*", every(blocks).alias("block"))

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        out: dict[str, list] = {"anchor_id": [], "band": [], "id": [], "score": []}
        if asked.num_rows and shard.num_rows:
            queries, vectors = component_rows(asked), component_rows(shard)
            width = max(queries.shape[1], vectors.shape[1])
            queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
            limit = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * max(1, width)
            kind = np.float64 if limit < 1 << 53 else np.int64  # whole numbers are exact as floating point up to 2**53
            ids, labels = (shard.column(name).to_numpy() for name in ("id", "label"))
            buckets = buckets_of(ids, labels, vectors.astype(kind))
            columns = (asked.column(name).to_pylist() for name in ("id", "label", "bands"))
            for own_id, label, bands, anchor in zip(*columns, queries.astype(kind)):
                limits = [(band["low"], band["high"]) for band in bands]
                for band, (found, scores) in enumerate(best_in_bands(buckets, anchor, own_id, label, same_label, limits, k)):
                    out["anchor_id"] += [own_id] * len(found)
                    out["band"] += [band] * len(found)
                    out["id"] += found.tolist()
                    out["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    keys = ["shard", "block"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "anchor_id long, band long, id long, score long")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    factor: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels in a band below it.

    An anchor's ``positives`` are the rows of its label with the highest inner
    products. Negatives score between ``least_percent`` and ``most_percent``
    of the positive; the ``negatives`` highest are returned, ties to the
    smaller id, as ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``. Components count as ``floor(factor * x)``.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part. Of anchors that share an id the smallest vector
    counts, and no row pairs with its own id. The work grows with anchors times
    rows, as the exact result requires.
    """
    bound_batches(rows.sparkSession)

    def whole(df: DataFrame) -> DataFrame:
        named = df.select(id_col, vector_col, F.col(label_col).cast("long").alias("label")).where(F.col("label").isNotNull())
        return integer_vectors(named, id_col, vector_col, factor, keep=["label"])

    known = materialize(whole(rows), "labelled-vectors")
    asked = whole(anchors).groupBy("id").agg(F.min(F.struct("v", "label")).alias("row")).select("id", "row.label", "row.v")
    asked = materialize(asked, "anchors")
    band = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    anything = F.array(band(*map(F.lit, ANY_SCORE)))
    best = _search(asked.withColumn("bands", anything), known, positives, same_label=True)
    best = materialize(best.select("anchor_id", F.struct("rank", F.col("id"), "score").alias("positive")), "positives")

    score = lambda p: p["score"]
    low = lambda p: F.ceil(score(p) * least_percent / F.lit(100).cast("decimal(3, 0)"))
    high = lambda p: F.floor(score(p) * most_percent / F.lit(100).cast("decimal(3, 0)"))
    listed = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list("positive")).alias("found"))
    banded = asked.join(listed, asked["id"] == listed["anchor_id"]).select(
        "id", "label", "v", F.transform("found", lambda p: band(low(p), high(p))).alias("bands")
    )
    worst = _search(banded, known, negatives, same_label=False)
    matched = worst.join(best.withColumn("band", F.col("positive.rank").cast("long") - 1), ["anchor_id", "band"])
    return matched.select(
        "anchor_id",
        F.col("positive.id").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
