"""Campaign budgets used up by clicks in time order.

Clicks are summed per campaign and second first. Running totals over those
sums tell the second in which a budget runs out, and only that second's clicks
are put in order one by one, however many a campaign has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import lenient_decimal
from tidemark.functions.times import parse_event_time
from tidemark.operators.tracking import is_click

AMOUNT = "decimal(38, 12)"


def budget_use(tracking: DataFrame, postings: DataFrame) -> DataFrame:
    """Per campaign with a budget: clicks, spend, when the budget ran out, and the clicks after that.

    A campaign's budget is the smallest that its postings state. Clicks count
    by event time, then uuid; those without a valid time are left out.
    """
    budgets = postings.where("campaign_id IS NOT NULL").groupBy("campaign_id").agg(F.min(lenient_decimal("campaign_budget")).alias("budget")).where("budget IS NOT NULL")
    clicks = tracking.where(is_click()).select(
        "campaign_id", parse_event_time("ts").alias("event_time"), "uuid", F.coalesce(lenient_decimal("bid"), F.lit(0).cast(AMOUNT)).alias("bid")
    ).where("event_time IS NOT NULL AND campaign_id IS NOT NULL")
    seconds = clicks.groupBy("campaign_id", "event_time").agg(
        F.count("*").alias("n"), F.sum("bid").cast(AMOUNT).alias("spent"), F.sum(F.greatest("bid", F.lit(0))).cast(AMOUNT).alias("most")
    )
    by_time = Window.partitionBy("campaign_id").orderBy("event_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seconds = seconds.join(budgets, "campaign_id").withColumns({"total": F.sum("spent").over(by_time), "clicks": F.sum("n").over(by_time)})

    used = seconds.groupBy("campaign_id").agg(
        F.sum("n").alias("clicks"), F.sum("spent").alias("spend"), F.min(F.when(F.col("total") >= F.col("budget"), F.col("event_time"))).alias("over_by")
    )
    # Negative bids can hide that a budget ran out within a second, so every second that may have reached it is looked into.
    before = seconds.withColumns({"spent_before": F.col("total") - F.col("spent"), "clicks_before": F.col("clicks") - F.col("n")})
    reached = before.where("spent_before + most >= budget").join(used.select("campaign_id", "over_by"), "campaign_id")
    reached = reached.where("over_by IS NULL OR event_time <= over_by").select("campaign_id", "event_time", "budget", "spent_before", "clicks_before")
    in_second = Window.partitionBy("campaign_id", "event_time").orderBy("uuid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = clicks.join(reached, ["campaign_id", "event_time"]).select(
        "campaign_id", "event_time", "budget", (F.col("spent_before") + F.sum("bid").over(in_second)).alias("total"),
        (F.col("clicks_before") + F.count("*").over(in_second)).alias("place"),
    )
    last = ordered.where("total >= budget").groupBy("campaign_id").agg(F.min(F.struct("place", "event_time")).alias("last"))
    return budgets.join(used, "campaign_id", "left").join(last, "campaign_id", "left").select(
        "campaign_id",
        F.col("budget").cast("double").alias("budget"),
        F.coalesce("clicks", F.lit(0)).alias("clicks"),
        F.coalesce(F.col("spend").cast("double"), F.lit(0.0)).alias("spend"),
        F.col("last.event_time").alias("exhausted_at"),
        F.coalesce(F.col("clicks") - F.col("last.place"), F.lit(0)).alias("clicks_after"),
    )
