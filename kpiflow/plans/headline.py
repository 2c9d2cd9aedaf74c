"""Headline report: period KPIs, retention, targets, daily series and changes.

All jobs start from the same reduction: raw activity -> one row per player (one
aggregation keyed by player and day, or by player and period) -> markets attached
by a join with the player table. Players of the same markets are added up before
their rows are repeated for each market. Period figures label the activity with its
periods first, by a range join with the broadcast calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.functions.numeric import diff_columns, margin, round_half_even, round_half_up
from kpiflow.operators.markets import per_market
from kpiflow.operators.measures import MONEY_COLUMNS, market_totals, per_player, player_days, totals_by_market
from kpiflow.operators.periods import join_periods, period_spans, span_bounds
from kpiflow.operators.reshape import to_long, to_long_multi
from kpiflow.operators.rollup import rollup_sums
from kpiflow.sources.sinks import materialize
from kpiflow.sources.tables import scan_activity_window

# Labels of the published metrics, keyed by the working column names.
KPI_LABELS = {"deposits": "DEPs", "stake": "STAKE", "ggr": "GGR", "ngr": "NGR", "margin": "Margin"}
DAILY_LABELS = {
    "deposits": "DEPs",
    "stake": "STAKE",
    "ggr": "GGR",
    "ngr": "NGR",
    "rmps": "RMPs",
    "ftds": "FTDs",
    "margin": "Margin",
}
ADDITIVE_DAILY = ["DEPs", "STAKE", "GGR", "NGR", "RMPs", "FTDs"]
ALWAYS_PRESENT_MARKETS = ("ALL", "Others")


def period_totals(spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per ``(period, market)`` of the current span: money sums, distinct counts,
    flagged-row counts and the previous span's real-money players.

    Each row of the last two spans is labelled with every span it falls
    in (the spans overlap, so a day lands in about two of them on average),
    players are collapsed per span (``party_id`` in the key spreads the ``ALL``
    market), then counted per market.
    """
    labelled = join_periods(activity, spark, period_spans(cfg.as_of), "activity_date", sides=("current", "previous"))
    totals = totals_by_market(per_player(labelled, "period", "side"), players, cfg, ["period", "side"])
    # Each group has one row per side, so taking them side by side needs no second read of the fact.
    def on(side: str, c: str):
        return F.max(F.when(F.col("side") == side, F.col(c)))

    measures = [c for c in totals.columns if c not in ("period", "side", "market")]
    both = totals.groupBy("period", "market").agg(
        *[on("current", c).alias(c) for c in measures],
        on("previous", "rmps").alias("prev_rmps"),
        on("previous", "rmp_rows").alias("prev_rmp_rows"),
        F.bool_or(F.col("side") == "current").alias("has_current"),
    ).where("has_current").drop("has_current")
    spine = spark.createDataFrame(
        [(p, m) for p in ("Yesterday", "7 days", "30 days", "MTD") for m in ALWAYS_PRESENT_MARKETS],
        "period string, market string",
    )
    joined = both.join(spine, ["period", "market"], "full")
    fill = {c: 0.0 for c in MONEY_COLUMNS.values()}
    fill.update({c: 0 for c in ("rmps", "ftds", "rmp_rows", "ftd_rows", "rows", "prev_rmps", "prev_rmp_rows")})
    return materialize(joined.fillna(fill))


def period_kpis(
    spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig, compat: bool = False, totals: DataFrame | None = None
) -> DataFrame:
    t = totals if totals is not None else period_totals(spark, activity, players, cfg)
    return kpis_of(t, ["period", "market"], compat)


def kpis_of(t: DataFrame, keys: list[str], compat: bool = False) -> DataFrame:
    """DEPs, STAKE, GGR, NGR (unrounded) and Margin per period and market.

    ``compat=True`` reproduces the historical report, where NGR of every market
    but ``ALL`` summed GGR in all periods except MTD.
    """
    ngr = F.col("ngr")
    if compat:
        ngr = F.when((F.col("market") != "ALL") & (F.col("period") != "MTD"), F.col("ggr")).otherwise(ngr)
    wide = t.select(
        *keys,
        "deposits",
        "stake",
        "ggr",
        ngr.alias("ngr"),
        margin(F.col("ggr"), F.col("stake"), 1).alias("margin"),
    )
    return to_long(wide, keys, KPI_LABELS)


def period_retention(
    spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig, compat: bool = False, totals: DataFrame | None = None
) -> DataFrame:
    t = totals if totals is not None else period_totals(spark, activity, players, cfg)
    return retention_of(t, ["period", "market"], cfg.countries if compat else ())


def retention_of(t: DataFrame, keys: list[str], by_rows: tuple[str, ...] = ()) -> DataFrame:
    """Distinct RMPs and FTDs per period and market, and Retention.

    Retention = (RMPs - FTDs) / previous span's RMPs x 100, rounded half away
    from zero to 2 digits, 0 without previous players. Markets in ``by_rows`` count
    flagged rows instead of players, as the historical report did for its countries.
    """
    def counted(players: str, rows: str):
        n = F.when(F.col("market").isin(*by_rows), F.col(rows)).otherwise(F.col(players)) if by_rows else F.col(players)
        return n.cast("double")

    rmps, ftds, prev = counted("rmps", "rmp_rows"), counted("ftds", "ftd_rows"), counted("prev_rmps", "prev_rmp_rows")
    retention = F.coalesce(round_half_up(F.try_divide(rmps - ftds, prev) * 100.0, 2), F.lit(0.0))
    wide = t.select(*keys, rmps.alias("rmps"), ftds.alias("ftds"), retention.alias("retention"))
    return to_long(wide, keys, {"rmps": "RMPs", "ftds": "FTDs", "retention": "Retention"})


def market_target_shares(
    spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig, totals: DataFrame | None = None
) -> DataFrame:
    """Each non-ALL market's share of 30-day DEPs and NGR over all non-ALL markets."""
    t = (totals if totals is not None else period_totals(spark, activity, players, cfg)).where(
        (F.col("period") == "30 days") & (F.col("market") != "ALL") & (F.col("rows") > 0)
    )
    return shares_of(t)


def shares_of(t: DataFrame) -> DataFrame:
    """Each row's share of the column totals.

    ``t`` holds one row per market; the totals are scalar subqueries, which
    Spark evaluates once and hands to the projection as values.
    """
    dep_total = t.select(F.sum("deposits")).scalar()
    ngr_total = t.select(F.sum("ngr")).scalar()
    return t.select(
        "market",
        F.try_divide(F.col("deposits"), F.when(dep_total != 0, dep_total)).alias("dep_share"),
        F.try_divide(F.col("ngr"), F.when(ngr_total != 0, ngr_total)).alias("ngr_share"),
    )


def summary_targets(
    spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig, totals: DataFrame | None = None
) -> DataFrame:
    """Period KPIs and retention with prorated targets and the variance to them.

    The period totals are computed once and feed the KPIs, the retention and
    the target shares.
    """
    t = totals if totals is not None else period_totals(spark, activity, players, cfg)
    kpis = period_kpis(spark, activity, players, cfg, totals=t)
    retention = period_retention(spark, activity, players, cfg, totals=t)
    shares = market_target_shares(spark, activity, players, cfg, totals=t)
    return materialize(with_targets(kpis.unionByName(retention), shares, cfg))


def with_targets(rows: DataFrame, shares: DataFrame, cfg: ReportConfig, as_of: str | None = None) -> DataFrame:
    """Rows with their target and the variance to it.

    With ``as_of``, rows and shares have a column of that name with their report
    date, instead of that of ``cfg``. Shares are few: one for each date and market.
    """
    own = [as_of] if as_of else []
    month_days = F.day(as_of).cast("double") if as_of else F.lit(float(cfg.as_of.day))
    days = (
        F.when(F.col("period") == "Yesterday", 1.0)
        .when(F.col("period") == "7 days", 7.0)
        .when(F.col("period") == "30 days", 30.0)
        .when(F.col("period") == "MTD", month_days)
    )
    j = rows.join(F.broadcast(shares), [*own, "market"], "left")
    def share_for(col: str):
        return F.when(F.col("market") == "ALL", F.lit(1.0)).otherwise(F.col(col))
    target = F.lit(0.0)
    expr = None
    for metric, monthly in cfg.monthly_targets.items():
        share_col = "dep_share" if metric == "DEPs" else "ngr_share"
        t = F.lit(monthly) * share_for(share_col) * days / F.lit(30.0)
        expr = (expr if expr is not None else F).when(F.col("metric") == metric, t)
    for metric, fixed in cfg.fixed_targets.items():
        expr = expr.when(F.col("metric") == metric, F.lit(fixed))
    target = expr.otherwise(target)
    out = j.select(*own, "period", "market", "metric", "value", target.cast("double").alias("target"))
    return out.select("*", *diff_columns(F.col("value"), F.col("target")))


def daily_kpis_wide(
    activity: DataFrame, players: DataFrame, cfg: ReportConfig, start: dt.date, end: dt.date, sums: DataFrame | None = None
) -> DataFrame:
    """Daily KPIs per market, one column per metric, rounded as published.

    Margin uses the unrounded sums (1 digit); the other metrics are then
    rounded half to even to whole units. ``sums`` reuses the computed
    :func:`kpiflow.plans.tenure.daily_sums` of the same days.
    """
    if sums is None:
        totals = totals_by_market(player_days(scan_activity_window(activity, start, end)), players, cfg, ["date"])
    else:
        totals = market_totals(per_market(sums), ["date", "market"])
    return materialize(published_daily(totals, ["date", "market"]))


def published_daily(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Market totals under their published labels, rounded as published."""
    labels = ("deposits", "stake", "ggr", "ngr", "rmps", "ftds")
    return totals.select(
        *keys,
        *[round_half_even(F.col(c).cast("double"), 0).alias(DAILY_LABELS[c]) for c in labels],
        margin(F.col("ggr"), F.col("stake"), 1).alias("Margin"),
    )


def daily_kpis(
    activity: DataFrame,
    players: DataFrame,
    cfg: ReportConfig,
    start: dt.date | None = None,
    end: dt.date | None = None,
    wide: DataFrame | None = None,
) -> DataFrame:
    """Long daily series ``(date, market, metric, value)``; ``wide`` reuses a computed daily table."""
    if wide is None:
        wide = daily_kpis_wide(activity, players, cfg, start or cfg.series_start, end or cfg.as_of)
    return to_long(wide, ["date", "market"], {m: m for m in ADDITIVE_DAILY + ["Margin"]})


def kpi_rollup_series(daily_wide: DataFrame, cfg: ReportConfig, keys: list[str] = ["market"]) -> DataFrame:
    """Weekly, monthly and month-to-date sums of the rounded daily values."""
    sums = rollup_sums(daily_wide, keys, ADDITIVE_DAILY, cfg.as_of)
    wide = sums.withColumn("Margin", margin(F.col("GGR"), F.col("STAKE"), 1))
    return to_long(wide, ["grain", "date", *keys], {m: m for m in ADDITIVE_DAILY + ["Margin"]})


def kpi_period_changes(spark: SparkSession, daily_wide: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Daily values summed per period against the previous span, current keys only.

    Margin is recomputed from the summed GGR and STAKE, unrounded, and null
    unless STAKE is above 0.
    """
    spans = period_spans(cfg.as_of)
    labelled = join_periods(daily_wide, spark, spans, sides=("current", "previous"))
    cur = F.col("side") == "current"
    prev = F.col("side") == "previous"
    aggs = []
    for m in ADDITIVE_DAILY:
        aggs.append(F.sum(F.when(cur, F.col(m))).alias(f"{m}__value"))
        aggs.append(F.sum(F.when(prev, F.col(m))).alias(f"{m}__previous"))
    aggs.append(F.count(F.when(cur, F.lit(1))).alias("_n_current"))
    g = labelled.groupBy("period", "market").agg(*aggs).where(F.col("_n_current") > 0)
    for part in ("value", "previous"):
        g = g.withColumn(
            f"Margin__{part}",
            margin(F.col(f"GGR__{part}"), F.col(f"STAKE__{part}"), None, positive_stake_only=True),
        )
    long = to_long_multi(g, ["period", "market"], ADDITIVE_DAILY + ["Margin"], ["value", "previous"])
    return long.select("period", "market", "metric", "value", "previous", *diff_columns(F.col("value"), F.col("previous")))


def retention_period_changes(spark: SparkSession, retention: DataFrame, daily_wide: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Period Retention against a previous Retention built from summed daily counts.

    previous = (sum RMPs - sum FTDs over the previous span) / sum RMPs over
    the span before it x 100, half to even at 2 digits.
    """
    spans = period_spans(cfg.as_of)
    labelled = join_periods(daily_wide, spark, spans, sides=("previous", "before"))
    prev = F.col("side") == "previous"
    before = F.col("side") == "before"
    base = labelled.groupBy("period", "market").agg(
        F.sum(F.when(prev, F.col("RMPs"))).alias("prev_rmps"),
        F.sum(F.when(prev, F.col("FTDs"))).alias("prev_ftds"),
        F.sum(F.when(before, F.col("RMPs"))).alias("before_rmps"),
    )
    previous = round_half_even(
        F.when(F.col("before_rmps") != 0, F.try_divide(F.col("prev_rmps") - F.col("prev_ftds"), F.col("before_rmps")) * 100.0),
        2,
    )
    base = base.select("period", "market", previous.alias("previous"))
    cur = retention.where(F.col("metric") == "Retention").select("period", "market", "metric", "value")
    j = cur.join(base, ["period", "market"], "left")
    return j.select("period", "market", "metric", "value", "previous", *diff_columns(F.col("value"), F.col("previous")))


def comparison_window(cfg: ReportConfig) -> tuple[dt.date, dt.date]:
    """First and last day any period comparison reads: the three spans of every period."""
    lo, hi = span_bounds(period_spans(cfg.as_of))
    return max(lo, cfg.series_start), min(hi, cfg.as_of)


def changes_table(
    spark: SparkSession,
    activity: DataFrame,
    players: DataFrame,
    cfg: ReportConfig,
    totals: DataFrame | None = None,
    daily: DataFrame | None = None,
) -> DataFrame:
    """The summary-differences table: KPI changes plus Retention changes.

    Without a ``daily`` table, the daily market table is built over the three
    spans the comparison reads (current, previous and the one before), not
    the whole series: earlier days contribute nothing to the changes.
    """
    if daily is None:
        daily = daily_kpis_wide(activity, players, cfg, *comparison_window(cfg))
    retention = period_retention(spark, activity, players, cfg, totals=totals)
    return materialize(kpi_period_changes(spark, daily, cfg).unionByName(retention_period_changes(spark, retention, daily, cfg)))
