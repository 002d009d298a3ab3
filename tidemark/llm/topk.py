"""Exact top-k vectors by inner product of integer components, by the MaxScore method.

A vector's components are its terms. Every term that a query holds adds at
most a known amount to a score: the query's component times the largest (or,
for a negative one, smallest) component in the shard. Terms that could matter
most are essential: their postings, the columns of the shard, are traversed for
all vectors. The others together can add only so much, so they are probed for
just those vectors whose partial score could still reach the query's k-th best
score. Shards work on their own, and their best rows are merged.

Queries are dealt in blocks, so neither queries nor vectors need to fit in one
task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import bound_batches
from tidemark.operators.ordinal import materialize

SHARD_ROWS = 16_384
QUERY_ROWS = 8_192
ESSENTIAL_SHARE = 0.6


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, factor: int, keep: Sequence[str] = ()) -> DataFrame:
    """``id`` and ``v``: floor(factor * component) as long, then the columns ``keep``.

    Vectors that are null or hold null, NaN or infinity are left out.
    """
    v = F.col(vector_col).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    whole = F.transform(v, lambda x: F.floor(x * F.lit(float(factor))))
    return rows.where(v.isNotNull() & F.col(id_col).isNotNull() & sound).select(F.col(id_col).alias("id"), whole.alias("v"), *keep)


def component_rows(table: pa.Table) -> np.ndarray:
    """The vectors as rows of int64, shorter ones filled up with zeros, which add nothing to a score."""
    vectors = table.column("v").combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, np.int64)
    out = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def best_of_shard(queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """For every query the places and scores of its ``k`` best vectors of the shard, ties to the smaller id.

    ``ids`` must ascend. Scores are whole numbers, and exact as floating point up to 2**53.
    """
    width = max(queries.shape[1], shard.shape[1])
    queries, shard = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, shard))
    limit = int(np.abs(queries).max(initial=0)) * int(np.abs(shard).max(initial=0)) * max(1, width)
    kind = np.float32 if limit < 1 << 24 else np.float64 if limit < 1 << 53 else np.int64
    postings = np.ascontiguousarray(shard.T.astype(kind))
    queries = queries.astype(kind)
    highest, lowest = postings.max(axis=1), postings.min(axis=1)
    for query, own in zip(queries, query_ids):
        most = np.maximum(query * highest, query * lowest)  # a term's largest addition to a score
        order = np.argsort(-np.abs(query) * (highest - lowest), kind="stable")
        cut = max(1, int(width * ESSENTIAL_SHARE))
        essential, others = order[:cut], order[cut:]
        partial = query[essential] @ postings[essential]
        mine = np.searchsorted(ids, own)
        keep = np.ones(len(ids), bool)
        keep[mine : np.searchsorted(ids, own, side="right")] = False
        places = np.flatnonzero(keep)
        if len(places) > k and len(others):
            # Any k vectors bound the k-th best score from below; those with the best partial scores bound it well.
            ahead = places[np.argpartition(-partial[places], k - 1)[:k]]
            least = (partial[ahead] + query[others] @ postings[np.ix_(others, ahead)]).min()
            places = places[partial[places] + most[others].sum() >= least]
        scores = partial[places]
        for start in range(0, len(others), 8):
            terms, rest = others[start : start + 8], most[others[start + 8 :]].sum()
            scores = scores + query[terms] @ postings[np.ix_(terms, places)]
            if len(places) > k and len(others) > start + 8:
                competitive = scores + rest >= least
                places, scores = places[competitive], scores[competitive]
        best = np.lexsort((places, -scores))[:k]
        yield places[best], scores[best].astype(np.int64)


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, factor: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id``, ``rank`` from 1, ``id``, ``score``.

    Components count as ``floor(factor * x)``. Ties go to the smaller id. A
    vector is no answer to the query with its own id. Null vectors, those with
    null or non-finite components, and rows with a null id take no part. A
    query with fewer than ``k`` other vectors gets them all. Of query rows that
    share an id the smallest vector counts. Of vectors with differing lengths
    the shorter counts as filled up with zeros.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    asked = integer_vectors(queries, id_col, vector_col, factor).groupBy("id").agg(F.min("v").alias("v"))
    asked = materialize(asked, "query-vectors")
    known = materialize(integer_vectors(vectors, id_col, vector_col, factor), "integer-vectors")
    shards, blocks = (max(1, -(-df.count() // most)) for df, most in ((known, SHARD_ROWS), (asked, QUERY_ROWS)))
    shards = max(shards, min(spark.sparkContext.defaultParallelism, -(-shards * SHARD_ROWS // 2048)))
    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    left = asked.select(deal(blocks, "q").alias("block"), "id", "v").select("*", every(shards).alias("shard"))
    right = known.select(deal(shards, "v").alias("shard"), "id", "v").select("*", every(blocks).alias("block"))

    def search(asked: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("id")
        found: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if asked.num_rows and known.num_rows:
            ids, query_ids = known.column("id").to_numpy(), asked.column("id").to_numpy()
            for query, (places, scores) in zip(query_ids.tolist(), best_of_shard(component_rows(asked), query_ids, component_rows(known), ids, k)):
                found["query_id"] += [query] * len(places)
                found["id"] += ids[places].tolist()
                found["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    keys = ["shard", "block"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
