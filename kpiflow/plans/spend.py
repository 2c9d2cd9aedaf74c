"""Campaign spend as it was booked, against the revenue of the players it was paid for.

A player's revenue belongs to one campaign at a time: the one that last paid for
them. So no revenue is counted twice, however many campaigns claim a player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig

MONEY_SUM = "decimal(38,4)"


def _total(c: str):
    return F.sum(F.coalesce(F.col(c), F.lit(0))).cast(MONEY_SUM).alias(c)


def credited_revenue(paid: DataFrame, activity: DataFrame) -> DataFrame:
    """NGR per campaign and day, each player's credited to the campaign that last paid for them.

    ``paid`` holds bookings with a player and an amount above 0. A booking counts
    from its own day on; of several on a day the latest one does, then the one with
    the greatest id. Bookings and activity first become one row per player and
    day, so a player's history is never longer than the calendar.
    """
    booking = F.struct("booked_at", "booking_id", "campaign_id").alias("booking")
    played = activity.select("party_id", F.col("activity_date").alias("date"), F.coalesce("total_ngr", F.lit(0)).alias("ngr"))
    days = (
        paid.select("party_id", "date", booking)
        .unionByName(played, allowMissingColumns=True)
        .groupBy("party_id", "date")
        .agg(F.max("booking").alias("booking"), F.sum("ngr").alias("ngr"))
    )
    until_then = Window.partitionBy("party_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = days.select("date", "ngr", F.last("booking", ignorenulls=True).over(until_then)["campaign_id"].alias("campaign_id"))
    return owned.where("ngr is not null and campaign_id is not null").groupBy("campaign_id", "date").agg(_total("ngr"))


def campaign_spend(bookings: DataFrame, campaigns: DataFrame, activity: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Spend, credited NGR, their running sums and the return on investment per active campaign and day.

    A campaign has a row for each day with a booking or with activity credited
    to it, up to the report date. Campaigns whose spend adds up to 0 or less are
    left out. ``roi`` is in percent, and 0 while nothing has been spent.
    """
    active = campaigns.where("active = 1").select("campaign_id", F.col("country_omega").alias("market"), F.col("device_omega").alias("device"))
    booked = bookings.withColumn("date", F.to_date("booked_at")).where(F.col("date") <= F.lit(cfg.as_of)).join(active.select("campaign_id"), "campaign_id")
    spend = booked.groupBy("campaign_id", "date").agg(_total("amount")).withColumnRenamed("amount", "spend")
    revenue = credited_revenue(booked.where("amount > 0 and party_id is not null"), activity.where(F.col("activity_date") <= F.lit(cfg.as_of)))
    ledger = spend.unionByName(revenue, allowMissingColumns=True).groupBy("campaign_id", "date").agg(_total("spend"), _total("ngr"))
    whole = Window.partitionBy("campaign_id")
    until_then = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ledger.select(
        "*",
        F.sum("spend").over(whole).alias("total_spend"),
        *(F.sum(c).over(until_then).cast(MONEY_SUM).alias(f"cum_{c}") for c in ("spend", "ngr")),
    ).where("total_spend > 0")
    roi = F.when(F.col("cum_spend") > 0, F.bround(F.col("cum_ngr") * F.lit(100) / F.col("cum_spend"), 0)).otherwise(F.lit(0))
    return running.join(active, "campaign_id").select(
        "date", "campaign_id", "market", "device", "spend", "ngr", "cum_spend", "cum_ngr", roi.cast("double").alias("roi")
    )
