"""Decoding change records into typed rows of the serving columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.envelope import CORRUPT_COLUMN, is_json_object, is_one_json_value, parse_envelope
from tidemark.functions.numbers import lenient_float
from tidemark.operators.checks import too_wide_columns
from tidemark.specs import EntitySpec


def parsed_changes(log: DataFrame, spec: EntitySpec, extra: list[str] | None = None) -> DataFrame:
    """Records of the entity's topic with the envelope parsed once, and a reject reason.

    Columns: partition, offset, timestamp, op, ts_ms, source_ms (when the row
    changed in the source database), before_key, after (a struct of the
    serving columns, NULL unless ``payload.after`` is an object), reason, plus
    ``extra`` record columns. ``reason`` is NULL for
    records that decode to a row or are deletes, else the first of
    'tombstone', 'malformed' (not a JSON object), 'no_payload', 'no_after',
    'null_key'. The JSON-object test only runs for records that did not parse cleanly.
    """
    extra = extra or []
    records = log.where(F.col("topic") == F.lit(spec.topic))
    # The parse sits in a one-element explode: filters on its fields cannot be
    # pushed below a generator, so the plan parses each value exactly once
    # instead of once per filtered or projected field.
    parsed = records.select(
        "partition", "offset", "timestamp", *extra, F.col("value").isNull().alias("_tombstone"),
        F.coalesce(is_one_json_value("value"), F.lit(False)).alias("_single"),
        F.explode(F.array(parse_envelope("value", spec))).alias("_env"),
    )
    payload = F.col("_env.envelope.payload")
    failed_text = F.col(f"_env.{CORRUPT_COLUMN}")
    is_object = F.when(failed_text.isNull(), F.col("_env.envelope").isNotNull()).otherwise(is_json_object(failed_text))
    malformed = ~F.col("_single") | ~is_object
    after = F.when(~malformed, payload.getField("after"))
    op = payload.getField("op")
    source_ms = payload.getField("source").getField("ts_ms")
    deletes = (op == F.lit("d")) & payload.getField("before").getField(spec.key).isNotNull()
    reason = (
        F.when(F.col("_tombstone"), F.lit("tombstone"))
        .when(malformed, F.lit("malformed"))
        .when(payload.isNull(), F.lit("no_payload"))
        .when(after.isNull(), F.when(F.coalesce(op == F.lit("d"), F.lit(False)), F.lit(None)).otherwise(F.lit("no_after")))
        .when(after.getField(spec.key).isNull() & ~F.coalesce(deletes, F.lit(False)), F.lit("null_key"))
    )
    return parsed.select(
        "partition", "offset", "timestamp", *extra,
        op.alias("op"),
        payload.getField("ts_ms").try_cast("long").alias("ts_ms"),
        F.when(source_ms.rlike("^-?[0-9]+$"), source_ms.try_cast("long")).alias("source_ms"),
        payload.getField("before").getField(spec.key).alias("before_key"),
        after.alias("after"),
        reason.alias("reason"),
    )


def typed_columns(spec: EntitySpec) -> list[Column]:
    """Serving columns from the parsed ``after`` struct, floats cast leniently."""
    cols = []
    for name in spec.serving_columns:
        value = F.col(f"after.{name}")
        cols.append((lenient_float(value) if name in spec.float_columns else value).alias(name))
    return cols


def rows_from_parsed(parsed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Decoded rows (``partition, offset, ts_ms, source_ms, op`` and serving columns) of parsed records."""
    rows = parsed.where(F.col("after").isNotNull()).select("partition", "offset", "ts_ms", "source_ms", "op", *typed_columns(spec))
    return rows.where(F.col(spec.key).isNotNull())


def decode_changes(log: DataFrame, spec: EntitySpec, unique: bool = True) -> DataFrame:
    """Rows of ``partition, offset, op`` and the serving columns.

    Deletes (no ``after``), tombstones, undecodable values and rows with a
    NULL key give no row; an empty key stays. With ``unique`` each
    (partition, offset) appears once.
    """
    rows = rows_from_parsed(parsed_changes(log, spec), spec)
    if unique:
        rows = rows.dropDuplicates(["partition", "offset"])
    return rows


def accepted_rows(decoded: DataFrame, spec: EntitySpec) -> DataFrame:
    """Decoded rows that fit the serving widths."""
    return decoded.where(too_wide_columns(spec.widths).isNull())


def rejected_rows(decoded: DataFrame, spec: EntitySpec) -> DataFrame:
    """Decoded rows refused for exceeding serving widths, with the column names as reason."""
    reason = too_wide_columns(spec.widths)
    return decoded.withColumn("reason", reason).where(F.col("reason").isNotNull())


def quarantine_reasons(log: DataFrame, specs: list[EntitySpec]) -> DataFrame:
    """Records that yield no row and are not deletes, with the first failing reason.

    Order: 'tombstone' (NULL value), 'malformed' (not a JSON object),
    'no_payload', 'no_after' (unless op is 'd'), 'null_key'. Each record
    counts once per (topic, partition, offset).
    """
    out = None
    for spec in specs:
        part = parsed_changes(log, spec).where(F.col("reason").isNotNull()).select(
            F.lit(spec.topic).alias("topic"), "partition", "offset", "reason"
        )
        out = part if out is None else out.unionByName(part)
    return out.dropDuplicates(["topic", "partition", "offset"])
