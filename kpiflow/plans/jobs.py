"""Report jobs: compute a report family and publish it for a run date.

Each job replaces all that an earlier run wrote for the same run date (see
:mod:`kpiflow.sources.sinks`), so a repeated run leaves no old or doubled rows, and returns the summary table it wrote,
read back from storage. Reading back also cuts the lineage: later stages of a
nightly run start from written tables, not from the whole plan again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.plans import backfill, campaigns, headline, insights, lapse, lifecycle, outlook, payback, products, serving, spend, tenure
from kpiflow.sources.insight_documents import insight_slots
from kpiflow.sources.report_files import CONFORMED_COLUMNS, conform_report_files, latest_report_snapshot, report_file_facts, skipped_report_files
from kpiflow.sources.report_folder import read_report_folder, write_report_files
from kpiflow.sources.sinks import export_csv, family_path, materialize, read_family, write_family, write_run_dates

SERIES_PARTITIONS = ("grain", "metric", "market")
CHANGE_COLUMNS = ["period", "market", "metric", "value", "previous", "diff_absolute", "diff_percentage"]


CSV_EXPORT_DIR = "csv"


def _write(df: DataFrame, root: str, family: str, run_date: dt.date, partitions=("market",), csv: bool = False) -> None:
    """Write a report family; with ``csv`` also export it as CSV files with a header."""
    write_family(df, root, family, run_date, partitions)
    if csv:
        export_csv(df, f"{root.rstrip('/')}/{CSV_EXPORT_DIR}", family, run_date, partitions)


def _publish(
    spark: SparkSession, df: DataFrame, root: str, family: str, run_date: dt.date, partitions, columns: list[str], csv: bool = False
) -> DataFrame:
    _write(df, root, family, run_date, partitions, csv)
    back = read_family(spark, root, family, run_date)
    return back.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in columns])


def _series(daily: DataFrame, rollups: DataFrame, keys: list[str]) -> DataFrame:
    day = daily.select(F.lit("day").alias("grain"), "date", *keys, "metric", "value")
    return day.unionByName(rollups.select("grain", "date", *keys, "metric", "value"))


def publish_targets(targets: DataFrame, cfg: ReportConfig, root: str) -> DataFrame:
    """Write the period figures against their targets; returns ``targets``, which later runs leave valid."""
    _write(targets, root, "summary-targets", cfg.as_of, csv=cfg.csv_exports)
    return targets


def publish_rollups(rollups: DataFrame, cfg: ReportConfig, root: str) -> DataFrame:
    """Write the weekly, monthly and month-to-date series; returns ``rollups``."""
    _write(rollups, root, "kpi-rollups", cfg.as_of, SERIES_PARTITIONS, cfg.csv_exports)
    return rollups


def main_report_job(
    spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig, root: str, sums: DataFrame | None = None
) -> DataFrame:
    """Headline report: targets, daily/weekly/monthly/MTD series and the changes table.

    ``sums`` reuses the run's :func:`kpiflow.plans.tenure.daily_sums`, here and in the tenure report.
    """
    run = cfg.as_of
    totals = headline.period_totals(spark, activity, players, cfg)
    targets = headline.summary_targets(spark, activity, players, cfg, totals=totals)
    _write(targets, root, "summary-targets", run, csv=cfg.csv_exports)
    daily_wide = headline.daily_kpis_wide(activity, players, cfg, cfg.series_start, cfg.as_of, sums)
    daily = headline.to_long(daily_wide, ["date", "market"], {m: m for m in headline.ADDITIVE_DAILY + ["Margin"]})
    _write(_series(daily, headline.kpi_rollup_series(daily_wide, cfg), ["market"]), root, "main-series", run, SERIES_PARTITIONS, cfg.csv_exports)
    changes = headline.changes_table(spark, activity, players, cfg, totals=totals, daily=daily_wide)
    return _publish(spark, changes, root, "summary-differences", run, ("market",), CHANGE_COLUMNS, cfg.csv_exports)


def report_backfill_job(spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig, start: dt.date, end: dt.date, root: str) -> DataFrame:
    """Publish the period figures against their targets for every day from ``start`` to ``end`` anew."""
    rows = materialize(backfill.targets_by_day(spark, activity, players, cfg, start, end))
    days = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
    write_run_dates(rows.withColumnRenamed("as_of", "run_date"), root, "summary-targets", days)
    return rows


def acquisition_payback_job(
    spark: SparkSession, players: DataFrame, activity: DataFrame, costs: DataFrame, cfg: ReportConfig, first_month: dt.date, root: str
) -> DataFrame:
    """Publish the payback of acquisition costs per cohort, market and age."""
    rows = payback.acquisition_payback(players, activity, costs, cfg, first_month)
    return _publish(spark, rows, root, "acquisition-payback", cfg.as_of, ("market",), rows.columns)


def lapse_risk_job(spark: SparkSession, activity: DataFrame, tenure_rows: DataFrame, as_of: dt.date, root: str) -> DataFrame:
    """Publish each active player's risk to stop playing, as of one day."""
    rows = lapse.lapse_risk(spark, activity, tenure_rows, as_of)
    return _publish(spark, rows, root, "lapse-risk", as_of, (), rows.columns)


def campaign_spend_job(spark: SparkSession, bookings: DataFrame, campaign_dim: DataFrame, activity: DataFrame, cfg: ReportConfig, root: str) -> DataFrame:
    """Publish the ledger of booked spend and credited revenue; returns the rows it wrote."""
    rows = materialize(spend.campaign_spend(bookings, campaign_dim, activity, cfg))
    write_family(rows, root, "campaign-spend", cfg.as_of)
    return rows


def month_end_outlook_job(activity: DataFrame, players: DataFrame, cfg: ReportConfig, start: dt.date, end: dt.date, root: str) -> DataFrame:
    """Publish the outlook that each day from ``start`` to ``end`` gives for its month."""
    rows = materialize(outlook.month_end_outlook(activity, players, cfg, start, end))
    days = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
    write_run_dates(rows.withColumnRenamed("as_of", "run_date"), root, "month-end-outlook", days, ())
    return rows


#: Families of the series files by grain.
SERIES_FILES = {"day": "main-daily", "week": "main-weekly", "month": "main-monthly", "mtd": "main-MTD"}


def write_report_folder(summaries: dict[str, DataFrame], series: DataFrame, run_date: dt.date, folder: str) -> None:
    """Write the summary tables (by family) and the headline series as CSV files into ``folder``."""
    for family, rows in summaries.items():
        write_report_files(rows, folder, F.concat(F.lit(f"{run_date}_ai-{family}_"), "market", F.lit(".csv")))
    family = F.lit(None).cast("string")
    for grain, name in SERIES_FILES.items():
        family = F.when(F.col("grain") == grain, F.lit(name)).otherwise(family)
    write_report_files(series, folder, F.concat(F.lit(f"{run_date}_ai-"), family, F.lit("_"), "metric", F.lit("_"), "market", F.lit(".csv")))


def report_csv_job(
    spark: SparkSession, activity: DataFrame, players: DataFrame, tenure_rows: DataFrame, cfg: ReportConfig, root: str, folder: str | None = None
) -> DataFrame:
    """Publish a run's reports as a folder of CSV files; returns the folder as read back.

    Without a ``folder``, each run gets a new one. The table ``report-folders`` names
    the latest folder of a run date, ``skipped-folder-files`` its files without rows.
    """
    folder = folder or f"{family_path(root, 'report-files')}/{cfg.as_of}/{uuid.uuid4().hex}"
    totals = headline.period_totals(spark, activity, players, cfg)
    daily = headline.daily_kpis_wide(activity, players, cfg, cfg.series_start, cfg.as_of)
    summaries = {
        "summary-targets": headline.summary_targets(spark, activity, players, cfg, totals=totals),
        "summary-differences": headline.changes_table(spark, activity, players, cfg, totals=totals, daily=daily),
        "summary-groups": tenure.tenure_period_changes(spark, tenure.tenure_daily_wide(activity, players, tenure_rows, cfg), cfg),
    }
    series = _series(headline.daily_kpis(activity, players, cfg, wide=daily), headline.kpi_rollup_series(daily, cfg), ["market"])
    write_report_folder(summaries, series, cfg.as_of, folder)
    rows, skipped = read_report_folder(spark, folder)
    write_family(skipped, root, "skipped-folder-files", cfg.as_of, ())
    write_family(spark.createDataFrame([(folder,)], "folder string"), root, "report-folders", cfg.as_of, ())
    return rows


def tenure_report_job(
    spark: SparkSession, activity: DataFrame, players: DataFrame, tenure_rows: DataFrame, cfg: ReportConfig, root: str, sums: DataFrame | None = None
) -> DataFrame:
    """Tenure report: band series (with retention) and the summary-groups table."""
    run = cfg.as_of
    wide = tenure.tenure_daily_wide(activity, players, tenure_rows, cfg, sums=sums)
    keys = ["market", "tenure_band"]
    daily = tenure.tenure_daily_kpis(wide).unionByName(tenure.tenure_daily_retention(wide))
    rollups = tenure.tenure_rollup_series(wide, cfg).unionByName(tenure.tenure_period_retention(wide, cfg))
    _write(_series(daily, rollups, keys), root, "groups-series", run, SERIES_PARTITIONS, cfg.csv_exports)
    changes = tenure.tenure_period_changes(spark, wide, cfg)
    cols = ["period", "market", "tenure_band", "metric", "value", "previous", "diff_absolute", "diff_percentage"]
    return _publish(spark, changes, root, "summary-groups", run, ("market",), cols, cfg.csv_exports)


def product_report_job(spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig, root: str) -> DataFrame:
    """Product report: category series and the summary-product table."""
    run = cfg.as_of
    wide = products.product_daily_wide(activity, players, cfg)
    keys = ["market", "game_category"]
    series = _series(products.product_daily_kpis(wide), products.product_rollup_series(wide, cfg), keys)
    _write(series, root, "product-series", run, SERIES_PARTITIONS, cfg.csv_exports)
    changes = products.product_period_changes(spark, wide, cfg)
    cols = ["period", "market", "metric", "game_category", "value", "previous", "diff_absolute", "diff_percentage"]
    return _publish(spark, changes, root, "summary-product", run, ("market",), cols, cfg.csv_exports)


def lifecycle_report_job(spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig, root: str) -> DataFrame:
    """Lifecycle report: monthly counts and the summary-retention table."""
    run = cfg.as_of
    monthly = lifecycle.lifecycle_monthly(activity, players, cfg)
    _write(monthly, root, "retention-monthly", run, ("metric", "market"), cfg.csv_exports)
    monthly_back = read_family(spark, root, "retention-monthly", run).select("date", "market", "metric", F.col("value").cast("double"))
    changes = lifecycle.lifecycle_period_changes(spark, monthly_back, cfg).unionByName(
        lifecycle.lifecycle_month_over_month(spark, monthly_back, cfg)
    )
    return _publish(spark, changes, root, "summary-retention", run, ("market",), CHANGE_COLUMNS, cfg.csv_exports)


def campaign_report_job(
    spark: SparkSession,
    activity: DataFrame,
    players: DataFrame,
    links: DataFrame,
    campaign_dim: DataFrame,
    costs: DataFrame,
    cfg: ReportConfig,
    root: str,
) -> DataFrame:
    """Campaign report: ledger-based COST/NGR/ROI series and the summary-running table."""
    run = cfg.as_of
    attribution = campaigns.campaign_attribution(links, campaign_dim)
    cost = campaigns.campaign_registration_cost(players, attribution, costs)
    revenue = campaigns.campaign_daily_revenue(activity, attribution)
    ledger = campaigns.campaign_ledger(revenue, cost, campaigns.funded_campaigns(cost))
    roi_wide = campaigns.cumulative_roi_wide(ledger)
    keys = ["campaign_id", "market", "device"]
    series = _series(campaigns.campaign_cumulative_roi(roi_wide), campaigns.campaign_rollup_series(roi_wide, cfg), keys)
    _write(series, root, "running-series", run, SERIES_PARTITIONS, cfg.csv_exports)
    changes = campaigns.campaign_period_changes(spark, roi_wide, cfg)
    cols = ["period", "market", "metric", "campaign_id", "device", "value", "previous", "diff_absolute", "diff_percentage"]
    return _publish(spark, changes, root, "summary-running", run, ("market",), cols, cfg.csv_exports)


def write_insights_document(bullets: DataFrame, root: str, run_date: dt.date) -> str:
    """One UTF-8 JSON file for the run date holding every market's insights.

    The document is bounded (markets x periods x four bullets), so it is
    assembled by one global aggregation and written as a single file.
    """
    docs = insights.insights_json_documents(bullets)
    whole = docs.agg(
        F.map_from_entries(F.collect_list(F.struct("market", F.from_json("doc", "map<string, struct<bullets: array<struct<metric: string, title: string, text: string>>>>")))).alias("d")
    ).select(F.to_json("d").alias("value"))
    path = f"{family_path(root, 'insights')}/run_date={run_date.isoformat()}"
    whole.coalesce(1).write.mode("overwrite").option("encoding", "UTF-8").text(path)
    return path


def insights_job(spark: SparkSession, report_lines: DataFrame, cfg: ReportConfig, root: str) -> DataFrame:
    """Insights from the newest change reports on file: rank, drill down, describe, store.

    Files that cannot give rows (empty or header only) are listed in the
    ``skipped-report-files`` table of the run.
    """
    run = cfg.as_of
    files = report_file_facts(report_lines)
    write_family(skipped_report_files(report_lines, files), root, "skipped-report-files", run, ())
    write_family(latest_report_snapshot(report_lines, run, files).select(*CONFORMED_COLUMNS), root, "report-snapshot", run, ("family",))
    latest = read_family(spark, root, "report-snapshot", run)
    changes = latest.where(F.col("family") == "summary-differences").select(*CHANGE_COLUMNS)
    tenure_changes = latest.where(F.col("family") == "summary-groups").select(
        "period", "market", "tenure_band", "metric", "value", "previous", "diff_absolute", "diff_percentage"
    )
    bullets = insights.insight_bullets(spark, changes, tenure_changes, cfg)
    write_family(bullets, root, "insight-bullets", run, ("market",))
    back = read_family(spark, root, "insight-bullets", run)
    write_insights_document(back, root, run)
    return back.select("market", "period", F.col("slot").cast("int"), "metric", "title", "text")


def conformed_report_rows(report_lines: DataFrame, run_date: dt.date, root: str) -> DataFrame:
    """The typed rows of all report files; files without any are listed in ``skipped-report-files``."""
    files = report_file_facts(report_lines)
    write_family(skipped_report_files(report_lines, files), root, "skipped-report-files", run_date, ())
    return conform_report_files(report_lines, files).select(*CONFORMED_COLUMNS)


def dashboard_tables_job(
    spark: SparkSession, targets: DataFrame, changes: DataFrame, series: DataFrame, insight_files: DataFrame, cfg: ReportConfig, root: str
) -> DataFrame:
    """All serving tables of the dashboard for one run; returns the scorecards.

    ``series`` is the headline series ``(grain, date, market, metric, value)``
    with grain ``day`` for the daily values.
    """
    run = cfg.as_of
    write_family(serving.target_attainment(targets), root, "dashboard-attainment", run, ())
    write_family(serving.synthesized_total_targets(targets), root, "dashboard-total-targets", run, ())
    write_family(serving.market_breakdown(spark, series, cfg.chart_points), root, "dashboard-breakdown", run, ("grain",))
    daily = series.where(F.col("grain") == "day").select("date", "market", "metric", "value")
    weekly = series.where(F.col("grain") == "week").select("date", "market", "metric", "value")
    write_family(serving.chart_last_dates(daily, cfg.chart_points), root, "dashboard-daily-chart", run, ())
    write_family(serving.chart_downsampled_dates(weekly, cfg.chart_points), root, "dashboard-weekly-chart", run, ())
    write_family(serving.market_display_order(targets), root, "dashboard-market-order", run, ())
    write_family(insight_slots(insight_files, cfg.bullets_per_group), root, "dashboard-insight-slots", run, ())
    cards = serving.scorecards(spark, targets, changes)
    write_family(cards, root, "dashboard-scorecards", run, ())
    return read_family(spark, root, "dashboard-scorecards", run).drop("run_date")
