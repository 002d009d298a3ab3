"""Publishing change records to a partitioned, offset-numbered log.

Records are assigned to partitions by key hash, so all records of one key
share a partition, and numbered 0, 1, 2, ... per topic partition by a
distributed ordinal (no per-partition single-task window). The log is
written with ``partitionBy("topic")`` into a new folder in one job; Spark's
commit protocol makes the job's output appear whole or not at all, and a
rerun writes to a fresh folder, so records are never added twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fs import exists
from tidemark.functions.envelope import key_value
from tidemark.operators.capture import assign_partition
from tidemark.operators.ordinal import group_index
from tidemark.sources.changes import CHANGE_LOG_SCHEMA, read_change_log

DEFAULT_PARTITIONS = 4
LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def number_records(records: DataFrame, num_partitions: int = DEFAULT_PARTITIONS, order: list[str | Column] | None = None) -> DataFrame:
    """Add ``partition`` (from the key) and dense per-partition ``offset``.

    ``records`` has ``topic, key, value``; ``order`` fixes the order of
    offsets within a partition (default: key bytes, then a 64-bit hash of the
    value, which sorts far cheaper than the value bytes themselves).
    """
    order = order or ["key", F.xxhash64("value")]
    parted = records.withColumn("partition", assign_partition(F.col("key"), num_partitions))
    return group_index(parted, ["topic", "partition"], order, name="offset")


def publish(records: DataFrame, path: str, num_partitions: int = DEFAULT_PARTITIONS, order: list[str | Column] | None = None) -> DataFrame:
    """Write records as a log under ``path`` and return it read back.

    ``timestamp`` is the write time and ``timestampType`` 1 (log append time).
    """
    numbered = number_records(records, num_partitions, order)
    out = numbered.select(
        "key", "value", "topic", "partition", "offset",
        F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"),
    )
    out.write.mode("errorifexists").partitionBy("topic").parquet(path)
    return read_log(records.sparkSession, path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return read_change_log(spark, path).select(*LOG_COLUMNS)


@dataclass
class AppendedLog:
    """An existing change log that runs append to, as a capture connector does.

    The log's present records (``base``) are never rewritten. Each run writes
    its own ``_run`` partition under ``path``; a retried run replaces what it
    wrote before, with offsets that continue from the other records. One
    writer appends at a time.
    """

    spark: SparkSession
    path: str
    base: DataFrame

    def records(self, but_run: str | None = None) -> DataFrame:
        """All records of the log, without those of the run ``but_run``."""
        columns = CHANGE_LOG_SCHEMA + ", _run string"
        if not exists(self.spark, self.path):
            return self.base.select(*LOG_COLUMNS)
        added = self.spark.read.schema(columns).parquet(self.path)
        added = added if but_run is None else added.where(F.col("_run") != F.lit(but_run))
        return self.base.select(*LOG_COLUMNS).unionByName(added.select(*LOG_COLUMNS))

    def append(self, records: DataFrame, run: str, key_name: str, new_partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
        """Append one record a key (``topic, key, value``, all of one topic); returns them as written.

        A record follows the earlier ones of its key if those share a
        partition; ``key_name`` is the member of the JSON key that tells keys
        apart. Other records are dealt over the partitions that the topic has,
        or over ``new_partitions`` if it has none. Only keys and places are
        sorted for numbering; messages are written once.
        """
        held = self.records(but_run=run).join(records.select("topic").distinct(), "topic", "left_semi")
        heads = {r["partition"]: r["next"] for r in held.groupBy("partition").agg((F.max("offset") + 1).alias("next")).collect()}
        heads = heads or dict.fromkeys(range(new_partitions), 0)

        named = records.withColumn("_name", key_value("key", key_name))
        earlier = held.where(F.col("key").isNotNull()).select(key_value("key", key_name).alias("_name"), "partition")
        earlier = earlier.join(named.select("_name").distinct(), "_name", "left_semi")
        homes = earlier.groupBy("_name").agg(F.min("partition").alias("_least"), F.max("partition").alias("_most"))
        free = F.get(F.array(*map(F.lit, sorted(heads))), assign_partition(F.col("_name"), len(heads)))
        partition = F.when(F.col("_least") == F.col("_most"), F.col("_least")).otherwise(free)
        placed = named.select("_name").join(homes, "_name", "left").select("_name", partition.cast("int").alias("partition"))

        numbered = group_index(placed, ["partition"], ["_name"], name="_place")
        starts = F.create_map(*(F.lit(value) for place, start in heads.items() for value in (place, int(start))))
        numbered = numbered.select("_name", "partition", (starts[F.col("partition")] + F.col("_place")).alias("offset"))
        out = named.join(numbered, "_name").select(
            "key", "value", "topic", "partition", "offset", F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"), F.lit(run).alias("_run")
        )
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_run").parquet(self.path)
        written = self.spark.read.schema(CHANGE_LOG_SCHEMA + ", _run string").parquet(self.path)
        return written.where(F.col("_run") == F.lit(run)).select(*LOG_COLUMNS)


def publish_kafka(records: DataFrame, servers: str, **options: str) -> None:
    """Publish ``topic, key, value`` to a message broker, which numbers the records itself (needs the Kafka connector).

    Where ``records`` has a ``partition``, that decides; otherwise the broker's
    client deals records by key. A task that runs again publishes its records
    again, so readers drop copies, as the serving jobs do.
    """
    columns = [c for c in ("topic", "key", "value", "partition") if c in records.columns]
    records.select(*columns).write.format("kafka").option("kafka.bootstrap.servers", servers).options(**options).save()
