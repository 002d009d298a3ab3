"""Change-log readers with a message broker's record columns.

Offline, a change log is Parquet with the columns ``key, value, topic,
partition, offset, timestamp, timestampType``; the same code reads a Kafka
topic when the Kafka connector is on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CHANGE_LOG_SCHEMA = (
    "key binary, value binary, topic string, `partition` int, `offset` bigint, "
    "`timestamp` timestamp, timestampType int"
)


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a change log stored as Parquet (a file or a folder)."""
    return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(path)


def _stream_path(path: str) -> str:
    # The file stream source lists folders; a single file is read through a
    # one-match glob of its own name.
    local = path.removeprefix("file:")
    if os.path.isfile(local):
        return path[:-1] + f"[{path[-1]}]"
    return path


def stream_change_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a change log from its earliest record."""
    reader = spark.readStream.schema(CHANGE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def stream_kafka(spark: SparkSession, servers: str, topics: list[str], max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to topics from the earliest offset (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()
