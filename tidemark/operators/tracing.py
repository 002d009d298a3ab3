"""Following tracking events from the source table through the change log to the serving table, and erasing a person's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.envelope import PARSER_OPTIONS, is_one_json_value, key_value, wrapped_text
from tidemark.operators.checks import too_wide_columns
from tidemark.operators.decode import parsed_changes, typed_columns
from tidemark.specs import TRACKING

VALUES = [c for c in TRACKING.serving_columns if c != TRACKING.key]


def trace_events(store: DataFrame, log: DataFrame) -> DataFrame:
    """Events that don't arrive unchanged in the serving table: ``uuid, status, partition, offset``.

    'different': served with other values. 'rejected': decoded, never served.
    'lost_in_decoding': only record keys name it. 'not_captured': no record
    does. 'unknown': served, but not in the source table. The place is that of
    the record served, else of the first record.
    """
    record = F.struct("offset", "partition")
    parsed = parsed_changes(log, TRACKING, extra=["key"]).withColumn("_keyed", key_value("key", TRACKING.key))
    decoded = parsed.where("after.uuid IS NOT NULL").select("offset", "partition", *typed_columns(TRACKING))
    decoded = decoded.withColumn("_fits", too_wide_columns(TRACKING.widths).isNull())
    found = decoded.groupBy("uuid").agg(
        F.min_by(F.struct(*VALUES, record.alias("place")), F.when(F.col("_fits"), record)).alias("served"),
        F.max("_fits").alias("_fits"),
        F.min(record).alias("first"),
    )
    keyed = parsed.where("_keyed IS NOT NULL").groupBy(F.col("_keyed").alias("uuid")).agg(F.min(record).alias("named"))
    source = store.select("uuid", F.struct(*VALUES).alias("source"))
    joined = source.join(found, "uuid", "full").join(keyed, "uuid", "left")
    same = F.struct(*(F.col(f"served.{c}").alias(c) for c in VALUES)).eqNullSafe(F.col("source"))
    is_served = F.coalesce("_fits", F.lit(False))
    status = (
        F.when(F.col("source").isNull(), F.when(is_served, F.lit("unknown")))
        .when(is_served, F.when(~same, F.lit("different")))
        .when(F.col("first").isNotNull(), F.lit("rejected"))
        .when(F.col("named").isNotNull(), F.lit("lost_in_decoding"))
        .otherwise(F.lit("not_captured"))
    )
    place = F.when(is_served, F.col("served.place")).otherwise(F.coalesce("first", "named"))
    return joined.withColumns({"status": status, "place": place}).where("status IS NOT NULL").select("uuid", "status", "place.partition", "place.offset")


def named_in(record: Column, member: str) -> Column:
    """The values of a member before and after a change."""
    return F.array(record["before"][member], record["after"][member])


def persons_records(store: DataFrame, log: DataFrame, uid: str) -> tuple[DataFrame, DataFrame]:
    """A person's events (``uuid``) and the places of all tracking records about them (``topic, partition, offset``).

    Events are theirs if the source table or a record names them with ``uid``.
    A record is about them if it names the person or one of their events, in
    its value or its key. Empty uuids identify nobody.
    """
    side = "struct<uid: string, uuid: string>"
    schema = f"envelope struct<payload: struct<before: {side}, after: {side}>>"
    options = {name: value for name, value in PARSER_OPTIONS.items() if name.startswith("allow")}
    record = F.from_json(wrapped_text("value"), schema, options)["envelope"]["payload"]
    records = log.where(F.col("topic") == TRACKING.topic).select(
        "topic", "partition", "offset", key_value("key", TRACKING.key).alias("keyed"),
        F.explode(F.array(F.when(is_one_json_value("value"), record))).alias("record"),
    )
    records = records.select("topic", "partition", "offset", "keyed", named_in(F.col("record"), "uid").alias("uids"), named_in(F.col("record"), "uuid").alias("uuids"))
    about_person = F.coalesce(F.array_contains("uids", uid), F.lit(False))
    events = store.where(F.col("uid") == uid).select("uuid").unionByName(records.where(about_person).select(F.explode("uuids").alias("uuid")))
    events = events.where("uuid != ''").distinct()
    named = records.select("topic", "partition", "offset", F.explode(F.array_append("uuids", F.col("keyed"))).alias("uuid")).join(events, "uuid", "left_semi")
    places = named.drop("uuid").unionByName(records.where(about_person).select("topic", "partition", "offset"))
    return events, places.distinct()
