"""Change-log maintenance and health: compaction, profile, offset gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import is_one_json_value, wrapped_text

# Offsets are checked for gaps in fixed-size blocks, so no single task
# ever holds more than this many offsets of one partition.
GAP_BLOCK = 1 << 20


def compact(log: DataFrame) -> DataFrame:
    """Keep the latest record per (topic, partition, key); drop keys whose latest is a tombstone.

    Records with a NULL key are dropped. Values are not parsed. The latest
    record is chosen by a partial ``max_by`` aggregation.
    """
    keyed = log.where(F.col("key").isNotNull())
    latest = keyed.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "value", "timestamp"), F.col("offset")).alias("_r")
    )
    return latest.where(F.col("_r.value").isNotNull()).select(
        "topic", "partition", "key", F.col("_r.offset").alias("offset"), F.col("_r.value").alias("value"),
        F.col("_r.timestamp").alias("timestamp"),
    )


def record_class(value_col: str = "value") -> tuple:
    """(is_tombstone, is_malformed, op) of a record value.

    A value is well formed when, read as UTF-8, it is one JSON object and nothing
    else, whose ``payload`` member is an object whose ``op`` member is a JSON string.
    """
    parsed = F.try_parse_json(wrapped_text(value_col))
    payload = F.try_variant_get(parsed, "$.envelope.payload", "map<string,variant>")
    op_variant = F.try_element_at(payload, F.lit("op"))
    op_is_text = F.coalesce(F.schema_of_variant(op_variant) == F.lit("STRING"), F.lit(False))
    op_text = F.when(op_is_text, F.try_variant_get(op_variant, "$", "string"))
    tombstone = F.col(value_col).isNull()
    well_formed = payload.isNotNull() & op_is_text & F.coalesce(is_one_json_value(value_col), F.lit(False))
    return tombstone, ~tombstone & ~well_formed, op_text


def profile(log: DataFrame) -> DataFrame:
    """Per topic and partition: records, redeliveries, tombstones, malformed values, events by op.

    Each row is classified first, so only a few narrow columns cross the
    shuffle that collapses redelivered copies.
    """
    tombstone, malformed, op = record_class()
    classified = log.select(
        "topic", "partition", "offset", "timestamp",
        tombstone.alias("_tomb"), malformed.alias("_bad"), op.alias("_op"),
    )
    per_record = classified.groupBy("topic", "partition", "offset").agg(
        F.count("*").alias("_copies"),
        F.first("_tomb").alias("_tomb"), F.first("_bad").alias("_bad"), F.first("_op").alias("_op"),
        F.min("timestamp").alias("_min_ts"), F.max("timestamp").alias("_max_ts"),
    )
    good = ~F.col("_tomb") & ~F.col("_bad")

    def count_if(cond):
        return F.count(F.when(cond, True))

    return per_record.groupBy("topic", "partition").agg(
        F.count("*").alias("records"),
        (F.sum("_copies") - F.count("*")).alias("redelivered"),
        count_if(F.col("_tomb")).alias("tombstones"),
        count_if(F.col("_bad")).alias("malformed"),
        *[count_if(good & (F.col("_op") == F.lit(letter))).alias(letter) for letter in ("r", "c", "u", "d")],
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("_min_ts").alias("min_ts"), F.max("_max_ts").alias("max_ts"),
    )


def offset_gaps(log: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets between the smallest and largest present offset.

    Offsets are grouped into fixed-size blocks: gaps inside a block come from
    a window over that block only, and gaps between blocks from a window over
    the much smaller table of per-block bounds.
    """
    present = log.select("topic", "partition", "offset").distinct().withColumn("_block", F.floor(F.col("offset") / block))
    inner_w = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    inner = present.withColumn("_next", F.lead("offset").over(inner_w)).where(F.col("_next") - F.col("offset") > 1).select(
        "topic", "partition", (F.col("offset") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end")
    )
    bounds = present.groupBy("topic", "partition", "_block").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    outer_w = Window.partitionBy("topic", "partition").orderBy("_block")
    outer = bounds.withColumn("_next_lo", F.lead("_lo").over(outer_w)).where(F.col("_next_lo") - F.col("_hi") > 1).select(
        "topic", "partition", (F.col("_hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end")
    )
    gaps = inner.unionByName(outer)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)
