"""Connected groups of linked ids, by stars that grow from the smallest id.

Every round points each id's neighbours at the smallest id around it, first
the larger neighbours, then the smaller ones. Links shrink to stars around the
smallest id of each group within a few rounds, however long its chains were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordinal import materialize


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest id of its group, for every linked id but the smallest ones.

    ``links`` has ``src`` and ``dst``, in any order. Links with a null end or
    from an id to itself count for nothing.
    """
    ordered = links.where("src != dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("label"))
    stars, before = materialize(ordered.distinct(), "links"), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38, 0)"))).first()
        if state == before:
            return stars
        before = state
        both = stars.unionByName(stars.select(F.col("label").alias("node"), F.col("node").alias("label")))
        centre = both.groupBy("node").agg(F.least(F.min("label"), F.col("node")).alias("least"))
        larger = both.join(centre, "node").where("label > node").select(F.col("label").alias("node"), F.col("least").alias("label")).distinct()
        larger = materialize(larger, "links")
        centre = larger.groupBy("node").agg(F.min("label").alias("least"))
        smaller = larger.join(centre, "node").where("label != least").select(F.col("label").alias("node"), F.col("least").alias("label"))
        stars = materialize(smaller.unionByName(centre.withColumnRenamed("least", "label")).distinct(), "links")
