"""Credentials in texts: sure finds by pattern, and weak ones linked to their other parts.

Some parts of a credential look like ordinary strings when they stand alone:
a 40-character key, a user or client name, a server's address. They are
reported only where complementary parts lie close together in one scope: an
identifier and a secret, and beside either of them the address they belong to.

Everything is built from SQL functions. Most texts fail a cheap test and go
no further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordinal import materialize

# Sure finds: kind, pattern, the group whose length counts, and its least length.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE = (("assign", ASSIGN, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16))
# A faster pattern that every text with a sure find of the kind matches.
HINTS = {"assign": "(?i:password|passwd|secret|token|api_?key)", "access": "AKIA[A-Z0-9]{14}", "hex": "[0-9a-f]{16}"}

# Weak parts: kind, pattern.
WEAK = (
    ("key", r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"),
    ("login", r"""(?i:(?:user(?:_?name)?|login|client_?id|access_?key_?id|account))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""),
    ("endpoint", r"(?i:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9._~:/?#@!$&()*+,;=%-]+"),
)
KINDS = [kind for kind, *_ in (*BASE, *WEAK)]
IDENTIFIERS, SECRETS = ("access", "login"), ("assign", "hex", "key")
KEY_HINT = "[A-Za-z0-9/+]{40}"
LOGIN_HINT = "(?i:user|login|client_?id|access_?key|account)[A-Za-z_]*[\"']?\\x20*[:=]"
# Parts with more characters than this between them aren't linked.
SCOPE_CHARS = 400


def parts(text: Column, number: int, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost non-overlapping matches in order, each with the length of the text before it.

    ``good`` tells whether the match's ``group`` has at least ``least`` characters.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    return F.transform(
        pieces,
        lambda p, i: F.struct(
            F.lit(number).alias("number"),
            i.alias("nth"),
            F.char_length(p["gap"]).alias("gap"),
            F.char_length(p["hit"]).alias("length"),
            (F.char_length(p["value"]) >= least).alias("good"),
        ),
    )


def close_to(parts: DataFrame, others: DataFrame) -> DataFrame:
    """The ``parts`` with at most ``SCOPE_CHARS`` characters between them and one of ``others`` in the same text.

    Both meet in stretches of that many characters, so a long text's parts
    aren't all compared with each other. A part that lies in several
    stretches can be returned several times.
    """
    stretches = lambda start, end: F.explode(F.sequence(F.floor(start / SCOPE_CHARS), F.floor(end / SCOPE_CHARS))).alias("stretch")
    first, last = F.col("start") - SCOPE_CHARS, F.col("end") + SCOPE_CHARS
    reach = others.select(F.col("row").alias("in_row"), first.alias("first"), last.alias("last"), stretches(first, last))
    reach = reach.withColumnRenamed("stretch", "in_stretch")
    met = (F.col("row") == F.col("in_row")) & (F.col("stretch") == F.col("in_stretch"))
    within = (F.col("start") <= F.col("last")) & (F.col("end") >= F.col("first"))
    return parts.select("*", stretches(F.col("start"), F.col("end"))).join(reach, met & within, "left_semi").drop("stretch")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id`` and its ``spans``: an array of ``start``, ``number``, ``end``, ``kind``.

    ``start`` and ``end`` count code points, end exclusive; ``number`` is the
    kind's place in ``KINDS``. The array is in order of start, then kind. Weak
    parts that overlap a sure find aren't reported again. Null and empty texts
    have no spans; repeated rows each give a row.
    """
    text = F.col("text")
    nothing = F.expr("CAST(array() AS array<struct<number: int, nth: int, gap: int, length: int, good: boolean>>)")
    found = [
        F.when(text.rlike(HINTS[kind]), parts(text, n, pattern, group, least)).otherwise(nothing)
        for n, (kind, pattern, group, least) in enumerate(BASE)
    ]
    # Weak parts matter only in a text that could hold both an identifier and a secret.
    login = text.rlike(LOGIN_HINT)
    identifier = text.rlike(HINTS["access"]) | login
    secret = text.rlike(KEY_HINT) | text.rlike(HINTS["assign"]) | text.rlike(HINTS["hex"])
    weak = F.concat(*(parts(text, n, pattern) for n, (_, pattern) in enumerate(WEAK, len(BASE))))
    found.append(F.when(identifier & secret, weak).otherwise(nothing))

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).select("id", "row", F.explode_outer(F.concat(*found)).alias("part"))
    rows = rows.select("id", "row", "part.*").repartition("row")

    # Lengths add up to positions.
    matched = Window.partitionBy("row", "number").orderBy("nth")
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(matched)
    rows = rows.withColumn("end", end.cast("int")).withColumn("start", F.col("end") - F.col("length"))
    # Every text keeps its first pieces, found parts or not, so that texts without spans stay.
    good = F.coalesce("good", F.lit(False))
    rows = rows.where(good | (F.coalesce("nth", F.lit(0)) == 0))
    rows = rows.select("id", "row", *(F.when(good, F.col(c)).alias(c) for c in ("start", "end", "number")))

    # Weak parts that overlap a sure find aren't reported again.
    by_start = Window.partitionBy("row").orderBy(F.col("start").asc_nulls_last(), "number")
    before, after = by_start.rowsBetween(Window.unboundedPreceding, -1), by_start.rowsBetween(1, Window.unboundedFollowing)
    sure = F.col("number") < len(BASE)
    rows = rows.withColumn(
        "covered",
        (F.coalesce(F.max(F.when(sure, F.col("end"))).over(before), F.lit(0)) > F.col("start"))
        | (F.coalesce(F.min(F.when(sure, F.col("start"))).over(after), F.col("end")) < F.col("end")),
    )
    rows = materialize(rows, "credential-parts")

    of = lambda *kinds: rows.where(F.col("number").isin([KINDS.index(kind) for kind in kinds]))
    identifiers, secrets = of(*IDENTIFIERS), of(*SECRETS)
    linked = close_to(identifiers, secrets).unionByName(close_to(secrets, identifiers))
    linked = linked.unionByName(close_to(of("endpoint"), linked)).where(~sure & ~F.col("covered"))

    # Weak parts count only as linked ones, once each; their rows still stand for texts without spans.
    rows = rows.withColumn("number", F.when(sure, F.col("number"))).unionByName(linked)
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("number") + 1)
    span = F.when(F.col("number").isNotNull(), F.struct("start", "number", "end", kind.alias("kind")))
    return rows.groupBy("row", "id").agg(F.sort_array(F.collect_set(span)).alias("spans")).select("id", "spans")
