"""Reporting periods and the range join that places dates in them.

For an anchor ``y`` every period has a current span and the two spans before
it, with inclusive bounds:

=========  ==============  ===================================================
period     current         previous / before previous
=========  ==============  ===================================================
Yesterday  y               y-1 / y-2
7 days     y-6 .. y        y-13 .. y-7 / y-20 .. y-14
30 days    y-29 .. y       y-59 .. y-30 / y-89 .. y-60
MTD        1st .. y        days 1..day(y) of the month before (capped at its
                           end) / the same two months back
=========  ==============  ===================================================

The calendar is a 12-row table derived from the anchor alone, so it is
broadcast; a row of the fact lands in every span that contains its date.
"""

from __future__ import annotations

import calendar as _calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.config import ReportConfig

SIDES = ("current", "previous", "before")

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("span_start", T.DateType()),
        T.StructField("span_end", T.DateType()),
    ]
)


def _month_start(d: dt.date, back: int) -> dt.date:
    y, m = d.year, d.month - back
    while m <= 0:
        m += 12
        y -= 1
    return dt.date(y, m, 1)


def _first_days(month_start: dt.date, days: int) -> tuple[dt.date, dt.date]:
    last = _calendar.monthrange(month_start.year, month_start.month)[1]
    return month_start, month_start.replace(day=min(days, last))


def period_spans(as_of: dt.date) -> list[tuple[str, str, dt.date, dt.date]]:
    """``(period, side, start, end)`` for the four reporting periods."""
    out = []
    for period, length in (("Yesterday", 1), ("7 days", 7), ("30 days", 30)):
        for k, side in enumerate(SIDES):
            end = as_of - dt.timedelta(days=length * k)
            out.append((period, side, end - dt.timedelta(days=length - 1), end))
    for k, side in enumerate(SIDES):
        if k == 0:
            out.append(("MTD", side, as_of.replace(day=1), as_of))
        else:
            s, e = _first_days(_month_start(as_of, k), as_of.day)
            out.append(("MTD", side, s, e))
    return out


def month_lag_spans(month: dt.date, lags: dict[str, int]) -> list[tuple[str, str, dt.date, dt.date]]:
    """Calendar of whole months: ``month`` as current, ``month - lag`` as previous."""
    out = []
    for period, lag in lags.items():
        out.append((period, "current", month, month))
        prev = _month_start(month, lag)
        out.append((period, "previous", prev, prev))
    return out


def period_calendar(spark: SparkSession, spans: list[tuple[str, str, dt.date, dt.date]]) -> DataFrame:
    """The calendar as a small DataFrame (a local relation, broadcast in joins)."""
    return spark.createDataFrame(spans, CALENDAR_SCHEMA)


def span_bounds(spans, sides=SIDES) -> tuple[dt.date, dt.date]:
    """Earliest start and latest end of the chosen sides: a literal scan filter."""
    chosen = [s for s in spans if s[1] in sides]
    return min(s[2] for s in chosen), max(s[3] for s in chosen)


def anchor_date(series: DataFrame, cfg: ReportConfig) -> dt.date:
    """The day at which a comparison of ``series`` ends: the latest it has, unless the report date was given."""
    return cfg.as_of if cfg.as_of_given else series.agg(F.max("date")).first()[0] or cfg.as_of


def join_periods(
    df: DataFrame,
    spark: SparkSession,
    spans,
    date_col: str = "date",
    sides=SIDES,
) -> DataFrame:
    """Add ``period`` and ``side`` for every span containing ``date_col``.

    A literal date filter first trims ``df`` to the calendar's reach (and is
    pushed to the scan); the range join then runs against the broadcast
    calendar, whose size is fixed at 4 periods x 3 sides.
    """
    lo, hi = span_bounds(spans, sides)
    cal = period_calendar(spark, [s for s in spans if s[1] in sides])
    trimmed = df.where(F.col(date_col).between(F.lit(lo), F.lit(hi)))
    d = F.col(date_col)
    joined = trimmed.join(
        F.broadcast(cal), (d >= F.col("span_start")) & (d <= F.col("span_end")), "inner"
    )
    return joined.drop("span_start", "span_end")
