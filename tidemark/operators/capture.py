"""Change capture as table operators: snapshot events, net changes, encoding, routing.

Instead of reading a database's write-ahead log, changes are derived from
table snapshots: a snapshot emits every row once as an 'r' event, and two
snapshots are compared by hashes of key buckets first, then with one full
outer join on the key of what lies in differing buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.envelope import envelope_json, key_json, row_struct
from tidemark.specs import TOPIC_PREFIX, EntitySpec, topic_name

BUCKETS = 1 << 20


def snapshot_events(table: DataFrame, spec: EntitySpec) -> DataFrame:
    """Each source row once as an 'r' event: key, op, then the source columns unchanged."""
    others = [c for c in spec.source_columns if c != spec.key]
    return table.select(F.col(spec.key), F.lit("r").alias("op"), *[F.col(c) for c in others])


def row_hash(columns: list[str]) -> Column:
    """A hash of all values that tells NULLs at different places apart."""
    nulls = [F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0)) for c in columns]
    return F.xxhash64(*(F.col(c) for c in columns), *nulls)


def in_changed_buckets(old: DataFrame, new: DataFrame, spec: EntitySpec, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Both snapshots without the rows of key buckets that are alike in both.

    Each bucket is summed up in one hash before anything is shuffled, so
    unchanged rows never leave their task. Of 2**64 changed buckets about one
    would be taken for unchanged.
    """
    bucket = F.pmod(F.xxhash64(spec.key), F.lit(buckets)).alias("_bucket")
    summed = [df.groupBy(bucket).agg(F.bit_xor(row_hash(spec.source_columns)).alias(name)) for df, name in ((old, "_was"), (new, "_is"))]
    changed = summed[0].join(summed[1], "_bucket", "full").where(~F.col("_was").eqNullSafe(F.col("_is"))).select("_bucket")
    # One number for each of at most ``buckets`` buckets.
    return tuple(df.withColumn("_bucket", bucket).join(F.broadcast(changed), "_bucket", "left_semi").drop("_bucket") for df in (old, new))


def capture_changes(old: DataFrame, new: DataFrame, spec: EntitySpec) -> DataFrame:
    """Net inserts ('c'), updates ('u') and deletes ('d') from ``old`` to ``new``.

    Rows match by exact key. A row is updated when any column differs,
    NULL comparing equal to NULL. Other columns carry the new row's values
    (all NULL for deletes); unchanged keys give no row. Only rows near a
    change are shuffled and compared in full.
    """
    old, new = in_changed_buckets(old, new, spec)
    key = spec.key
    others = [c for c in spec.source_columns if c != key]
    o = old.select(F.col(key), F.struct(*others).alias("_old"))
    n = new.select(F.col(key), F.struct(*others).alias("_new"))
    joined = o.join(n, key, "full")
    op = (
        F.when(F.col("_old").isNull(), F.lit("c"))
        .when(F.col("_new").isNull(), F.lit("d"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("u"))
    )
    changed = joined.withColumn("op", op).where(F.col("op").isNotNull())
    return changed.select(F.col(key), "op", *[F.col(f"_new.{c}").alias(c) for c in others])


def encode_changes(changes: DataFrame, spec: EntitySpec, ts_ms: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Message key and JSON envelope for each change row.

    ``after`` holds every source column (NULL kept as null, timestamps as epoch
    microseconds) and is null for deletes; ``before`` is null except for
    deletes, where it holds the key and nulls. No tombstone follows a delete.
    """
    ts_ms = ts_ms if ts_ms is not None else F.unix_millis(F.current_timestamp())
    after_row = row_struct(spec)
    before_row = F.struct(*[
        (F.col(c) if c == spec.key else F.lit(None).cast("long" if c in spec.time_columns else "string")).alias(c)
        for c in spec.source_columns
    ])
    is_delete = F.col("op") == F.lit("d")
    after = F.when(~is_delete, after_row)
    before = F.when(is_delete, before_row)
    keep = keep or []
    return changes.select(
        F.col(spec.key),
        *[F.col(c) for c in keep],
        key_json(spec).alias("key"),
        envelope_json(spec, F.col("op"), after, before, ts_ms).alias("value"),
    )


def route_topics(events: dict[str, DataFrame], include: list[str], prefix: str = TOPIC_PREFIX, schema: str = "public") -> DataFrame:
    """Keep events of the included ``schema.table`` names and add their topic.

    ``events`` maps a table name to a DataFrame with a ``row_key`` column.
    """
    routed = None
    for table, df in events.items():
        if f"{schema}.{table}" not in include:
            continue
        part = df.select(F.lit(topic_name(table, prefix, schema)).alias("topic"), F.col("row_key").cast("string"))
        routed = part if routed is None else routed.unionByName(part)
    if routed is None:
        raise ValueError("no included table")
    return routed


def assign_partition(key: Column, num_partitions: int) -> Column:
    """Partition of a record, from its key bytes, so one key stays in one partition."""
    return F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int")
