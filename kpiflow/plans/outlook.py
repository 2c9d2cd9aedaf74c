"""Where each market's deposits and NGR will stand at the end of the month.

The days to come are forecast from the level and trend of the last eight weeks.
How far off such a forecast is likely to be is learnt from earlier ones: the same
forecast is made for every past day, and those whose days had passed by the
report date show how much really came. Their middle error corrects the
forecast, and the outer ones give its range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.operators.markets import with_markets
from kpiflow.sources.sinks import materialize

METRICS = {"DEPs": "deposit_amount", "NGR": "total_ngr"}
MONEY_SUM = "decimal(38,4)"
LEVEL_DAYS = 28  # whole weeks, so that weekdays weigh the same
SHARE_DAYS = 30
LEARN_DAYS = 365  # how long a past forecast counts
RANGE = (0.1, 0.5, 0.9)  # holds the result in 80% of cases
SERIES = ["market", "metric"]


def daily_amounts(activity: DataFrame, players: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Amount per market, metric and day, with a row for every day of the history; ``played`` tells days with activity."""
    per_player = activity.groupBy("party_id", F.col("activity_date").alias("date")).agg(*(F.sum(c).alias(m) for m, c in METRICS.items()))
    by_market = with_markets(per_player, players, cfg).groupBy("market", "date").agg(*(F.sum(m).cast(MONEY_SUM).alias(m) for m in METRICS))
    found = materialize(by_market)  # a row for each market and day
    first, last = found.agg(F.min("date"), F.max("date")).first()
    history = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    days = found.select("market").distinct().select("market", F.explode(history).alias("date"))
    full = days.join(found.withColumn("played", F.lit(True)), ["market", "date"], "left")
    by_metric = [F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast(MONEY_SUM).alias("amount")) for m in METRICS]
    return full.select("market", "date", F.coalesce("played", F.lit(False)).alias("played"), F.inline(F.array(*by_metric)))


def _forecast(days):
    """Sum of the next ``days`` days if level and trend go on."""
    return days * (F.col("level") + F.col("trend") * (F.lit(LEVEL_DAYS) + days) / 2)


def past_errors(series: DataFrame) -> DataFrame:
    """How far forecasts of 1 to 30 days were off, in units of the amounts usual then, and the day it was known."""
    made = series.where("history >= 28").withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(30))))
    later = series.select(*SERIES, F.col("day").alias("known"), F.col("running").alias("running_then"))
    known = made.withColumn("known", F.col("day") + F.col("ahead")).join(later, [*SERIES, "known"])
    came = (F.col("running_then") - F.col("running")).cast("double")
    return known.where("usual > 0").select(*SERIES, "ahead", "known", ((came - _forecast(F.col("ahead"))) / (F.col("ahead") * F.col("usual"))).alias("error"))


def month_end_outlook(activity: DataFrame, players: DataFrame, cfg: ReportConfig, start: dt.date, end: dt.date) -> DataFrame:
    """For each day from ``start`` to ``end``: amount so far, target, forecast with its range, and what came.

    Everything but ``month_total`` rests on activity up to that day. A market
    without past forecasts has a range of no width.
    """
    daily = daily_amounts(activity, players, cfg).withColumn("day", F.unix_date("date"))
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    month = Window.partitionBy(*SERIES, F.trunc("date", "month"))
    so_far = month.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent, earlier = by_day.rangeBetween(1 - LEVEL_DAYS, 0), by_day.rangeBetween(1 - 2 * LEVEL_DAYS, -LEVEL_DAYS)
    last_30 = by_day.rangeBetween(1 - SHARE_DAYS, 0)
    amount = F.col("amount").cast("double")
    series = materialize(
        daily.select(
            *SERIES, "date", "day",
            F.sum("amount").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
            F.sum("amount").over(so_far).cast(MONEY_SUM).alias("to_date"),
            F.bool_or("played").over(so_far).alias("active"),
            F.when(F.max("date").over(month) == F.last_day("date"), F.sum("amount").over(month)).cast(MONEY_SUM).alias("month_total"),
            F.when(F.bool_or("played").over(last_30), F.sum("amount").over(last_30)).cast("double").alias("share_amount"),
            F.avg(amount).over(recent).alias("level"),
            F.coalesce((F.avg(amount).over(recent) - F.avg(amount).over(earlier)) / LEVEL_DAYS, F.lit(0.0)).alias("trend"),
            F.avg(F.abs(amount)).over(recent).alias("usual"),
            (F.row_number().over(by_day) - 1).alias("history"),
        )
    )
    markets = F.sum(F.when(F.col("market") != "ALL", F.col("share_amount"))).over(Window.partitionBy("metric", "day"))
    share = F.when(F.col("market") == "ALL", F.lit(1.0)).otherwise(F.try_divide("share_amount", markets))
    monthly = F.lit(None).cast("double")
    for metric in METRICS:
        monthly = F.when(F.col("metric") == metric, F.lit(cfg.monthly_targets[metric])).otherwise(monthly)
    asked = (
        series.where(F.col("date").between(F.lit(start), F.lit(end)))
        .withColumn("target", monthly * share * F.day(F.last_day("date")) / 30)
        .withColumn("ahead", F.datediff(F.last_day("date"), "date"))
        .where("active")
    )
    known = asked.select(*SERIES, "day", "ahead").join(past_errors(series), [*SERIES, "ahead"]).where(
        F.col("known").between(F.col("day") - LEARN_DAYS, F.col("day"))
    )
    learnt = known.groupBy(*SERIES, "day").agg(F.percentile("error", F.array(*(F.lit(q) for q in RANGE))).alias("errors"))
    found = asked.join(learnt, [*SERIES, "day"], "left")

    def at_end(n: int):
        off = F.coalesce(F.get("errors", F.lit(n)), F.lit(0.0)) * F.col("ahead") * F.col("usual")
        return F.col("to_date").cast("double") + _forecast(F.col("ahead")) + off

    return found.select(
        F.col("date").alias("as_of"), *SERIES, "to_date", "target",
        at_end(1).alias("expected"), at_end(0).alias("low"), at_end(2).alias("high"), "month_total",
    )
