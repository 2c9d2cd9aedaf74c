"""The KPI-against-target report of every day in a range, from one read of the activity.

A player who was active on some day counts in the last 7 days of each of the
seven report dates from that day on. So, for a period of any length, a player's
active days are turned into the ranges of report dates they count for, and
ranges that overlap are merged. Adding one where a range starts and taking one
away after its end gives the number of different players for all report dates
at once: as a running sum over a table with a row for each day and market. Money is
summed over the same small table.

The previous span of a report date is the current span of an earlier one, so its
players are looked up there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kpiflow.config import ReportConfig
from kpiflow.functions.numeric import as_double
from kpiflow.operators.markets import per_market, with_market_arrays
from kpiflow.operators.measures import player_days
from kpiflow.plans.headline import ALWAYS_PRESENT_MARKETS, kpis_of, retention_of, with_targets
from kpiflow.sources.sinks import materialize
from kpiflow.sources.tables import scan_activity_window

#: Length in days of each period; the month to date has none.
PERIOD_DAYS = {"Yesterday": 1, "7 days": 7, "30 days": 30, "MTD": None}
MONEY = ("deposits", "stake", "ggr", "ngr")


def _column(flag: str, period: str) -> str:
    return f"{flag}_{period.replace(' ', '_')}"


def _range_changes(flag: str, period: str, days: int | None) -> list[Column]:
    """Where a player's merged ranges end and start, as seen from one active day.

    ``earlier`` is the player's active day before it, ``latest`` the last one.
    """
    date, earlier, latest = F.col("date"), F.col(f"earlier_{flag}"), F.col(f"latest_{flag}")

    def after(active: Column) -> Column:
        return F.date_add(active, days) if days else F.add_months(F.trunc(active, "month"), 1)

    starts = earlier.isNull() | (after(earlier) <= date)
    name = F.lit(_column(flag, period))
    return [
        F.when(starts, F.struct(date.alias("date"), name.alias("name"), F.lit(1).alias("change"))),
        F.when(starts & earlier.isNotNull(), F.struct(after(earlier).alias("date"), name.alias("name"), F.lit(-1).alias("change"))),
        F.when(date == latest, F.struct(after(date).alias("date"), name.alias("name"), F.lit(-1).alias("change"))),
    ]


def daily_changes(days: DataFrame, players: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per market and day: money sums, rows, and by how much each period's number of players changes.

    ``days`` holds player-days.
    """
    past = Window.partitionBy("party_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("party_id")
    changes = []
    for flag in ("rmp", "ftd"):
        active = F.when(F.col(f"has_{flag}") == 1, F.col("date"))
        days = days.withColumns({f"earlier_{flag}": F.last(active, ignorenulls=True).over(past), f"latest_{flag}": F.max(active).over(whole)})
        found = F.array(*(c for period, n in PERIOD_DAYS.items() for c in _range_changes(flag, period, n)))
        changes.append(F.when(F.col(f"has_{flag}") == 1, found).otherwise(F.array().cast("array<struct<date:date,name:string,change:int>>")))
    own = F.struct(F.col("date"), F.lit(None).cast("string").alias("name"), F.lit(0).alias("change"))
    days = days.select("party_id", *MONEY, "rows", F.array_compact(F.concat(F.array(own), *changes)).alias("events"))
    names = [_column(flag, period) for flag in ("rmp", "ftd") for period in PERIOD_DAYS]
    is_own = F.col("event.name").isNull()
    # Players of the same markets are added up first, so only sums are repeated for each market.
    sums = (
        with_market_arrays(days, players, cfg)
        .select("markets", *MONEY, "rows", F.explode("events").alias("event"))
        .groupBy("markets", F.col("event.date").alias("date"))
        .agg(
            *(F.sum(F.when(is_own, F.col(c))).alias(c) for c in MONEY),
            F.sum(F.when(is_own, F.col("rows")).otherwise(0)).alias("rows"),
            *(F.sum(F.when(F.col("event.name") == n, F.col("event.change")).otherwise(0)).alias(n) for n in names),
        )
    )
    return per_market(sums).groupBy("market", "date").agg(*(F.sum(c).alias(c) for c in (*MONEY, "rows", *names)))


def rolling_totals(spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig, start: dt.date, end: dt.date) -> DataFrame:
    """Totals per ``as_of``, ``period`` and ``market``, for every day from ``start`` to ``end``.

    Columns are those that the period reports of one day are made from.
    """
    first_report = min(start - dt.timedelta(days=30), (start.replace(day=1) - dt.timedelta(days=1)).replace(day=1))
    first_day = first_report - dt.timedelta(days=30)
    changes = materialize(daily_changes(player_days(scan_activity_window(activity, first_day, end)), players, cfg))
    markets = changes.select("market").union(spark.createDataFrame([(m,) for m in ALWAYS_PRESENT_MARKETS], "market string")).distinct()
    calendar = markets.select("market", F.explode(F.sequence(F.lit(first_day), F.lit(end))).alias("date"))
    daily = calendar.join(changes, ["market", "date"], "left").withColumn("day", F.datediff("date", F.lit(first_day)))
    by_day = Window.partitionBy("market").orderBy("day")
    in_month = Window.partitionBy("market", F.trunc("date", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    periods = []
    for period, days in PERIOD_DAYS.items():
        span = by_day.rangeBetween(1 - days, 0) if days else in_month
        sums = [F.coalesce(F.sum(c).over(span), F.lit(0)).alias(c) for c in (*MONEY, "rows")]
        counts = [F.coalesce(F.sum(_column(flag, period)).over(by_day), F.lit(0)).alias(f"{flag}s") for flag in ("rmp", "ftd")]
        periods.append(F.struct(F.lit(period).alias("period"), *sums, *counts))
    wide = daily.select(F.col("date").alias("as_of"), "market", *(p.alias(f"p{n}") for n, p in enumerate(periods)))
    totals = materialize(wide.select("as_of", "market", F.inline(F.array(*(f"p{n}" for n in range(len(periods)))))))
    # add_months keeps the day of the month, or takes the last one of a shorter month
    back = F.when(F.col("period") == "MTD", F.add_months("as_of", -1))
    for period, days in PERIOD_DAYS.items():
        back = back.when(F.col("period") == period, F.date_sub("as_of", days)) if days else back
    earlier = totals.select(F.col("as_of").alias("back"), "market", "period", F.col("rmps").alias("prev_rmps"))
    wanted = totals.where(F.col("as_of") >= F.lit(start)).withColumn("back", back)
    found = wanted.join(earlier, ["back", "market", "period"], "left").fillna({"prev_rmps": 0}).drop("back")
    money = {c: as_double(c) for c in MONEY}
    return found.where((F.col("rows") > 0) | F.col("market").isin(*ALWAYS_PRESENT_MARKETS)).withColumns(money)


def targets_by_day(spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig, start: dt.date, end: dt.date) -> DataFrame:
    """The KPI-against-target rows of every ``as_of`` from ``start`` to ``end``."""
    keys = ["as_of", "period", "market"]
    totals = materialize(rolling_totals(spark, activity, players, cfg, start, end))
    month = totals.where((F.col("period") == "30 days") & (F.col("market") != "ALL") & (F.col("rows") > 0))
    same_day = Window.partitionBy("as_of")

    def share(c: str) -> Column:
        total = F.sum(c).over(same_day)
        return F.try_divide(F.col(c), F.when(total != 0, total))

    shares = month.select("as_of", "market", share("deposits").alias("dep_share"), share("ngr").alias("ngr_share"))
    return with_targets(kpis_of(totals, keys).unionByName(retention_of(totals, keys)), shares, cfg, as_of="as_of")
