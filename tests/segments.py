"""Change logs in several files, so that a stream over them takes several batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_segments(log: DataFrame, path: str, segments: int = 4) -> int:
    """Write a log as segment files, one after the other.

    Segment ``s`` holds each partition's offsets in the s-th slice of its
    offset range, in folders per topic and partition, and is written after
    segment ``s-1``; a file stream takes files oldest first, so it delivers
    every partition in offset order. Returns the number of files written.
    """
    bounds = log.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    sized = log.join(F.broadcast(bounds), ["topic", "partition"])
    span = F.greatest(F.col("_hi") - F.col("_lo") + 1, F.lit(1))
    sized = sized.withColumn("_segment", F.least(F.floor((F.col("offset") - F.col("_lo")) * segments / span), F.lit(segments - 1)))
    spark = log.sparkSession
    for s in range(segments):
        seg = sized.where(F.col("_segment") == s).drop("_lo", "_hi", "_segment")
        seg.sortWithinPartitions("topic", "partition", "offset").write.mode("append").partitionBy("topic", "partition").parquet(path)
    return len(spark.read.schema(log.schema).parquet(path).inputFiles())
