"""Change-envelope encoding and decoding.

A change record's value is a JSON envelope
``{"schema": ..., "payload": {"before", "after", "source", "op", "ts_ms"}}``.
Decoding parses it once with ``from_json`` against an all-string schema of
just the members a job needs, so unknown members are skipped by the parser
and numbers or objects arrive as their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.specs import SOURCE_SCHEMA, EntitySpec


# Field of a parsed envelope that holds the text of a value that did not parse cleanly.
CORRUPT_COLUMN = "_corrupt"
WRAP = '{"envelope":'
PARSER_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def value_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text, invalid bytes replaced by U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def wrapped_text(value: Column | str) -> Column:
    """A message value as the only member, ``envelope``, of a JSON object."""
    return F.concat(F.lit(WRAP), value_text(value), F.lit("}"))


def is_one_json_value(value: Column | str) -> Column:
    """True when a message value is a single JSON value; NULL or false when anything follows or precedes it.

    JSON parsers stop behind the first complete value. Inside an array, a
    second member or a closed brace is an error or counts as another element.
    Only a text that closes the array itself gets past, and that one fails
    when parsed as the member of an object (``parse_envelope``).
    """
    return F.json_array_length(F.concat(F.lit("["), value_text(value), F.lit("]"))) == 1


def is_json_object(wrapped: Column) -> Column:
    """True when a text wrapped by ``parse_envelope`` is one JSON object and nothing else."""
    strict = F.from_json(wrapped, "envelope MAP<STRING, STRING>", {k: v for k, v in PARSER_OPTIONS.items() if k.startswith("allow")})
    return F.coalesce(strict.getField("envelope").isNotNull(), F.lit(False))


def envelope_schema(spec: EntitySpec, after_columns: list[str] | None = None) -> StructType:
    """Schema of the envelope members a decoder reads, all leaves as strings."""
    after_columns = after_columns or spec.serving_columns
    after = StructType([StructField(name, StringType()) for name in after_columns])
    before = StructType([StructField(spec.key, StringType())])
    payload = StructType([
        StructField("op", StringType()),
        StructField("ts_ms", StringType()),
        StructField("source", StructType([StructField("ts_ms", StringType())])),
        StructField("before", before),
        StructField("after", after),
    ])
    envelope = StructType([StructField("payload", payload)])
    return StructType([StructField("envelope", envelope), StructField(CORRUPT_COLUMN, StringType())])


def parse_envelope(value: Column | str, spec: EntitySpec, after_columns: list[str] | None = None) -> Column:
    """Parse a message value into ``envelope.payload`` with op, ts_ms, before key and after columns.

    The parser stops after the first value of a text, so the text is parsed as
    the member of a wrapping object: most text behind it is then an error, and
    ``is_one_json_value`` finds the rest.

    Member names match case-sensitively. A payload or after member that is not
    an object comes back as NULL while the rest of the record is kept. When
    any part fails to parse, ``_corrupt`` holds the wrapped text, so the rare
    failed records can be examined further without keeping every text.
    """
    return F.from_json(wrapped_text(value), envelope_schema(spec, after_columns), PARSER_OPTIONS)


def row_struct(spec: EntitySpec) -> Column:
    """The source row as a struct of all columns, timestamp columns as epoch microseconds."""
    fields = []
    for name in spec.source_columns:
        if name in spec.time_columns:
            fields.append(F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)").alias(name))
        else:
            fields.append(F.col(name).alias(name))
    return F.struct(*fields)


def key_value(key: Column | str, name: str) -> Column:
    """The member ``name`` of a JSON message key, at the top level or under ``payload``; NULL if it has none."""
    text = value_text(key)
    return F.coalesce(F.get_json_object(text, f"$.payload.{name}"), F.get_json_object(text, f"$.{name}"))


def key_json(spec: EntitySpec) -> Column:
    """Message key: ``{"payload": {<key>: value}}`` as UTF-8 bytes."""
    return F.to_json(F.struct(F.struct(F.col(spec.key)).alias("payload"))).cast("binary")


def envelope_json(
    spec: EntitySpec,
    op: Column,
    after: Column,
    before: Column,
    ts_ms: Column,
    snapshot: Column | None = None,
) -> Column:
    """Message value: the change envelope as UTF-8 JSON bytes, NULL members kept."""
    source = F.struct(
        F.lit("tidemark").alias("connector"),
        F.lit(SOURCE_SCHEMA).alias("schema"),
        F.lit(spec.table).alias("table"),
        (snapshot if snapshot is not None else (op == F.lit("r")).cast("string")).alias("snapshot"),
        ts_ms.alias("ts_ms"),
    )
    payload = F.struct(
        before.alias("before"),
        after.alias("after"),
        source.alias("source"),
        op.alias("op"),
        ts_ms.alias("ts_ms"),
    )
    text = F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    return text.cast("binary")
