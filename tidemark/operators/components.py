"""Connected groups of linked rows (reposted jobs).

Rows sharing a link value are connected to the group's smallest id (a
star), never pairwise, so a link value shared by millions of rows makes
millions of edges, not trillions. Components of the resulting graph come
from min-label propagation with pointer jumping; every round is
checkpointed so the lineage stays short.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_root

log = logging.getLogger("tidemark.components")


def star_edges(rows: DataFrame, key: str, link: list[Column]) -> DataFrame:
    """Edges from each row to the smallest key sharing its (non-NULL) link value."""
    names = [f"_l{i}" for i in range(len(link))]
    linked = rows.select(F.col(key), *[c.alias(n) for c, n in zip(link, names)])
    for n in names:
        linked = linked.where(F.col(n).isNotNull())
    roots = linked.groupBy(*names).agg(F.min(key).alias("_root"))
    return linked.join(roots, names).select(F.col(key).alias("src"), F.col("_root").alias("dst")).where(F.col("src") != F.col("dst"))


def components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` where label is the smallest node of the node's component."""
    work_root(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = both.checkpoint(eager=True)
    smallest_neighbour = both.groupBy("src").agg(F.min("dst").alias("_m"))
    labels = smallest_neighbour.select(F.col("src").alias("node"), F.least("_m", "src").alias("label"))
    labels = labels.checkpoint(eager=True)
    for round_no in itertools.count():
        # Smallest label among each node's neighbours (and its own).
        offered = both.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(F.min("label").alias("_offer"))
        step = labels.join(offered.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("_offer", "label")).alias("label")
        )
        # Pointer jumping: take the label of one's label.
        jumped = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")
        )
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old")).count()
        labels = jumped
        log.info("components round %s: %s labels changed", round_no, changed)
        if changed == 0:
            return labels


def linked_groups(rows: DataFrame, key: str, links: list[list[Column]]) -> DataFrame:
    """Rows in groups of two or more: key, group_id (smallest key) and group_size."""
    edges = None
    for link in links:
        part = star_edges(rows, key, link)
        edges = part if edges is None else edges.unionByName(part)
    labels = components(edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias(key), F.col("label").alias("group_id"), "group_size")
