"""Dashboard and reconciliation queries over the postings serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import lenient_float
from tidemark.functions.text import fold_case_accents


def count_by(df: DataFrame, columns: list[str], name: str = "job_count") -> DataFrame:
    """Rows per distinct combination of ``columns`` (exact text, NULL a group of its own)."""
    return df.groupBy(*columns).agg(F.count("*").alias(name))


def order_by_count(df: DataFrame, column: str, count_col: str = "job_count") -> DataFrame:
    """Largest count first, then the value ascending by code point, NULL last among ties."""
    return df.orderBy(F.desc(count_col), F.asc_nulls_last(column))


def category_dashboard(served: DataFrame, column: str = "minor_category") -> DataFrame:
    """Served postings per category, largest first."""
    return order_by_count(count_by(served, [column]), column)


def top_categories(served: DataFrame, n: int = 10, column: str = "minor_category") -> DataFrame:
    """The ``n`` largest categories with a gap-free 1-based rank.

    ``orderBy(...).limit(n)`` runs as a per-task top-n followed by a merge of
    at most n rows per task; the rank is then numbered over those n rows.
    """
    top = category_dashboard(served, column).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("job_count"), F.asc_nulls_last(column)))
    return top.select(rank.cast("int").alias("rank"), column, "job_count")


def category_dashboard_folded(served: DataFrame, column: str = "minor_category") -> DataFrame:
    """Counts per category compared ignoring case and accents.

    Exact values are counted first (partial aggregation, JVM side); only the
    distinct values pass through the folding function, then folded groups
    are summed. ``minor_category`` is one member value of each group.
    """
    exact = served.groupBy(column).agg(F.count("*").alias("_n"))
    folded = exact.withColumn("category_folded", fold_case_accents(F.col(column)))
    grouped = folded.groupBy("category_folded").agg(
        F.min(column).alias(column), F.sum("_n").cast("long").alias("job_count")
    )
    return grouped.orderBy(F.desc("job_count"), F.asc_nulls_last("category_folded")).select("category_folded", column, "job_count")


def pay_stats(served: DataFrame) -> DataFrame:
    """Pay statistics per (minor_category, pay_type), means in double precision."""
    return served.groupBy("minor_category", "pay_type").agg(
        F.count("*").alias("jobs"),
        F.count("pay_from").alias("priced"),
        F.avg(F.col("pay_from").cast("double")).alias("avg_pay_from"),
        F.avg(F.col("pay_to").cast("double")).alias("avg_pay_to"),
        F.min("pay_from").alias("min_pay_from"),
        F.max("pay_from").alias("max_pay_from"),
    )


def reconcile(served: DataFrame, source: DataFrame, columns: list[str], key: str = "job_id") -> DataFrame:
    """Jobs where serving and source disagree: missing, extra, or differing columns.

    ``source`` is mapped to the serving columns (pay cast leniently); columns
    compare exactly, floats as 32-bit values, NULL equal to NULL.
    """
    compared = sorted(c for c in columns if c != key)
    src = source.select(key, *[(lenient_float(F.col(c)) if c in ("pay_from", "pay_to") else F.col(c)).alias(c) for c in compared])
    s = src.select(key, F.struct(*compared).alias("_src"))
    t = served.select(key, F.struct(*[F.col(c) for c in compared]).alias("_srv"))
    joined = s.join(t, key, "full")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"_src.{c}").eqNullSafe(F.col(f"_srv.{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("_srv").isNull(), F.lit("missing_in_serving"))
        .when(F.col("_src").isNull(), F.lit("extra_in_serving"))
        .when(F.size(diffs) > 0, F.lit("different"))
    )
    columns_out = F.when(status == F.lit("different"), diffs).otherwise(F.array().cast("array<string>"))
    return joined.select(key, status.alias("status"), columns_out.alias("columns")).where(F.col("status").isNotNull())
