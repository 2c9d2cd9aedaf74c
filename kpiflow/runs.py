"""Ready-to-run reports over a folder of source tables.

Each function takes ``(spark, tables_dir)``, reads the source tables it needs
from ``<tables_dir>/<table>.parquet`` and returns the report as a DataFrame,
with the report's default parameters. The session setting ``spark.kpiflow.asOf``
names the report date. Jobs that publish
tables write them under :func:`kpiflow.sources.sinks.output_root`.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kpiflow.config import ReportConfig
from kpiflow.plans import campaigns, causes, headline, insights, jobs, lifecycle, movements, products, quality, reach, refresh, serving, tenure
from kpiflow.sources.sinks import materialize
from kpiflow.sources.tables import read_table, table_path

ACTIVITY_COLUMNS = [
    "activity_date",
    "party_id",
    "deposit_amount",
    "withdrawal_amount",
    "total_stake",
    "total_ggr",
    "total_ngr",
    "rmp",
    "ftd",
    "retained",
    "reactivated",
]


def load_activity(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return read_table(spark, tables_dir, "player_activity", ACTIVITY_COLUMNS + list(extra))


def load_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "players", ["party_id", "country", "brand_id"])


CSV_EXPORTS_KEY = "spark.kpiflow.csvExports"
#: Last day of the activity history: "yesterday" of a run that names no date.
HISTORY_END = dt.date(2025, 10, 21)


#: Session setting with the report date, as YYYY-MM-DD.
AS_OF_KEY = "spark.kpiflow.asOf"


def resolve_config(spark: SparkSession, tables_dir: str, cfg: ReportConfig | None = None) -> ReportConfig:
    """The configuration of a run, with its report date filled in.

    A configuration that leaves the date open takes it from the session setting
    ``spark.kpiflow.asOf``, else the last day of the activity history. Without a
    configuration, ``spark.kpiflow.csvExports`` (``true``/``false``) decides
    whether report jobs also export CSV files.
    """
    if cfg is None:
        csv = str(spark.conf.get(CSV_EXPORTS_KEY, "false")).lower() == "true"
        cfg = replace(ReportConfig(), csv_exports=csv)
    if cfg.as_of is None:
        named = spark.conf.get(AS_OF_KEY, None)
        cfg = replace(cfg, as_of=dt.date.fromisoformat(named) if named else HISTORY_END, as_of_given=bool(named))
    return cfg


def _headline_inputs(spark, tables_dir, cfg=None):
    cfg = resolve_config(spark, tables_dir, cfg)
    return load_activity(spark, tables_dir), load_players(spark, tables_dir), cfg


def period_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return headline.period_kpis(spark, a, p, cfg)


def period_kpis_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return headline.period_kpis(spark, a, p, cfg, compat=True)


def period_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return headline.period_retention(spark, a, p, cfg)


def period_retention_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return headline.period_retention(spark, a, p, cfg, compat=True)


def market_target_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return headline.market_target_shares(spark, a, p, cfg)


def _targets(spark, tables_dir):
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return headline.summary_targets(spark, a, p, cfg)


def summary_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period figures against their targets, published as the run date's ``summary-targets`` table."""
    return jobs.publish_targets(_targets(spark, tables_dir), resolve_config(spark, tables_dir), _root(spark))


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return headline.daily_kpis(a, p, cfg)


def _rollups(spark, tables_dir):
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return headline.kpi_rollup_series(headline.daily_kpis_wide(a, p, cfg, cfg.series_start, cfg.as_of), cfg)


def kpi_rollup_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly, monthly and month-to-date series, published as the run date's ``kpi-rollups`` table."""
    return jobs.publish_rollups(_rollups(spark, tables_dir), resolve_config(spark, tables_dir), _root(spark))


def kpi_period_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return headline.kpi_period_changes(spark, headline.daily_kpis_wide(a, p, cfg, *headline.comparison_window(cfg)), cfg)


def retention_period_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    daily = headline.daily_kpis_wide(a, p, cfg, *headline.comparison_window(cfg))
    return headline.retention_period_changes(spark, headline.period_retention(spark, a, p, cfg), daily, cfg)


# ---- tenure report -------------------------------------------------------

def load_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "player_tenure")


def _tenure_wide(spark, tables_dir, compat=False):
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return tenure.tenure_daily_wide(a, p, load_tenure(spark, tables_dir), cfg, compat=compat), cfg


def tenure_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpiflow.operators.tenure import tenure_bands as bands

    return bands(load_tenure(spark, tables_dir))


def tenure_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tenure.tenure_daily_kpis(_tenure_wide(spark, tables_dir)[0])


def tenure_daily_kpis_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tenure.tenure_daily_kpis(_tenure_wide(spark, tables_dir, compat=True)[0])


def tenure_daily_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tenure.tenure_daily_retention(_tenure_wide(spark, tables_dir)[0])


def tenure_rollup_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide, cfg = _tenure_wide(spark, tables_dir)
    return tenure.tenure_rollup_series(wide, cfg)


def tenure_period_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide, cfg = _tenure_wide(spark, tables_dir)
    return tenure.tenure_period_retention(wide, cfg)


def tenure_period_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide, cfg = _tenure_wide(spark, tables_dir)
    return tenure.tenure_period_changes(spark, wide, cfg)


# ---- product report ------------------------------------------------------

def _product_wide(spark, tables_dir):
    cfg = resolve_config(spark, tables_dir)
    a = load_activity(spark, tables_dir, extra=("game_category",))
    return products.product_daily_wide(a, load_players(spark, tables_dir), cfg), cfg


def product_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_daily_kpis(_product_wide(spark, tables_dir)[0])


def product_rollup_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide, cfg = _product_wide(spark, tables_dir)
    return products.product_rollup_series(wide, cfg)


def product_period_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide, cfg = _product_wide(spark, tables_dir)
    return products.product_period_changes(spark, wide, cfg)


# ---- lifecycle report ----------------------------------------------------

def lifecycle_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return lifecycle.lifecycle_monthly(a, p, cfg)


def lifecycle_monthly_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return lifecycle.lifecycle_monthly(a, p, cfg, compat=True)


def lifecycle_period_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return lifecycle.lifecycle_period_changes(spark, materialize(lifecycle.lifecycle_monthly(a, p, cfg)), cfg)


def lifecycle_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return lifecycle.lifecycle_month_over_month(spark, materialize(lifecycle.lifecycle_monthly(a, p, cfg)), cfg)


# ---- campaign report -----------------------------------------------------

def _attribution(spark, tables_dir):
    links = read_table(spark, tables_dir, "campaign_links")
    camps = read_table(spark, tables_dir, "campaigns", ["campaign_id", "active", "country_omega", "device_omega"])
    return campaigns.campaign_attribution(links, camps)


def _registration_cost(spark, tables_dir):
    players = read_table(spark, tables_dir, "players", ["party_id", "reg_date"])
    costs = read_table(spark, tables_dir, "acquisition_costs")
    return campaigns.campaign_registration_cost(players, _attribution(spark, tables_dir), costs)


def _revenue(spark, tables_dir):
    a = read_table(spark, tables_dir, "player_activity", ["activity_date", "party_id", "total_ngr"])
    return campaigns.campaign_daily_revenue(a, _attribution(spark, tables_dir))


def _roi_wide(spark, tables_dir):
    cost = _registration_cost(spark, tables_dir)
    ledger = campaigns.campaign_ledger(_revenue(spark, tables_dir), cost, campaigns.funded_campaigns(cost))
    return campaigns.cumulative_roi_wide(ledger)


def campaign_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _attribution(spark, tables_dir)


def campaign_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _revenue(spark, tables_dir)


def player_acquisition_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.player_acquisition_cost(read_table(spark, tables_dir, "acquisition_costs"))


def campaign_registration_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _registration_cost(spark, tables_dir)


def funded_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.funded_campaigns(_registration_cost(spark, tables_dir))


def campaign_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    cost = _registration_cost(spark, tables_dir)
    return campaigns.campaign_ledger(_revenue(spark, tables_dir), cost, campaigns.funded_campaigns(cost))


def campaign_cumulative_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.campaign_cumulative_roi(_roi_wide(spark, tables_dir))


def campaign_rollup_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = resolve_config(spark, tables_dir)
    return campaigns.campaign_rollup_series(_roi_wide(spark, tables_dir), cfg)


def campaign_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funded campaigns, cost, NGR and ROI per campaign market and device up to the report date."""
    cfg = resolve_config(spark, tables_dir)
    cost = _registration_cost(spark, tables_dir)
    ledger = campaigns.campaign_ledger(_revenue(spark, tables_dir), cost, campaigns.funded_campaigns(cost))
    return campaigns.campaign_market_summary(ledger, cfg)


def campaign_period_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = resolve_config(spark, tables_dir)
    return campaigns.campaign_period_changes(spark, _roi_wide(spark, tables_dir), cfg)


# ---- what stands behind a move --------------------------------------------

def tenure_band_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenure band's share of a market's deposits and NGR, and of their move."""
    return movements.tenure_band_shares(tenure_period_changes(spark, tables_dir))


def change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each country and game category added to a market's move."""
    cfg = resolve_config(spark, tables_dir)
    activity = load_activity(spark, tables_dir, extra=("game_category",))
    return movements.change_drivers(spark, activity, load_players(spark, tables_dir), cfg)


def move_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrowest segments over country, brand, tenure band and game category that explain a move."""
    activity = load_activity(spark, tables_dir, extra=("game_category",))
    return causes.move_causes(spark, activity, load_players(spark, tables_dir), load_tenure(spark, tables_dir), resolve_config(spark, tables_dir))


def player_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players kept, lost, returned and new per period and market."""
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return movements.player_movements(a, p, cfg)


def kpi_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs now against the figures first reported."""
    cfg = resolve_config(spark, tables_dir)
    activity = load_activity(spark, tables_dir, extra=("loaded_at",))
    return movements.kpi_restatements(activity, load_players(spark, tables_dir), cfg)


# ---- insights ------------------------------------------------------------

def _changes_and_tenure(spark, tables_dir):
    a, p, cfg = _headline_inputs(spark, tables_dir)
    changes = headline.changes_table(spark, a, p, cfg)
    wide = tenure.tenure_daily_wide(a, p, load_tenure(spark, tables_dir), cfg)
    return changes, materialize(tenure.tenure_period_changes(spark, wide, cfg)), cfg


def rank_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return insights.rank_anomalies(headline.changes_table(spark, a, p, cfg), cfg)


def drill_down_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes, tchanges, cfg = _changes_and_tenure(spark, tables_dir)
    out = insights.drill_down(spark, insights.rank_anomalies(changes, cfg), tchanges)
    return out.select(
        "market", "period", "rank", "metric", "child_market", "tenure_band",
        "child_value", "child_previous", "child_diff_absolute", "child_diff_percentage",
    )


def describe_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes, tchanges, cfg = _changes_and_tenure(spark, tables_dir)
    return insights.describe_anomalies(insights.drill_down(spark, insights.rank_anomalies(changes, cfg), tchanges))


def describe_quiet_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    changes = headline.changes_table(spark, a, p, cfg)
    return insights.describe_quiet_metrics(changes, insights.rank_anomalies(changes, cfg), cfg)


def insight_bullets(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes, tchanges, cfg = _changes_and_tenure(spark, tables_dir)
    return insights.insight_bullets(spark, changes, tchanges, cfg)


def insights_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's insights as JSON; one file of the run date holds them all."""
    bullets = materialize(insight_bullets(spark, tables_dir))
    jobs.write_insights_document(bullets, _root(spark), resolve_config(spark, tables_dir).as_of)
    return insights.insights_json_documents(bullets)


# ---- sources -------------------------------------------------------------

def scan_activity_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows of the last 60 days plus the anchor, all source columns."""
    import datetime as dt

    from kpiflow.sources.tables import scan_activity_window as window

    cfg = resolve_config(spark, tables_dir)
    activity = read_table(spark, tables_dir, "player_activity")
    return window(activity, cfg.as_of - dt.timedelta(days=60), cfg.as_of)


def market_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpiflow.operators.markets import market_membership as membership

    return membership(load_players(spark, tables_dir), ReportConfig())


def conform_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.conformed_report_rows(read_table(spark, tables_dir, "report_lines"), resolve_config(spark, tables_dir).as_of, _root(spark))


def latest_report_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpiflow.sources.report_files import CONFORMED_COLUMNS, latest_report_snapshot as latest

    return latest(read_table(spark, tables_dir, "report_lines")).select(*CONFORMED_COLUMNS)


def report_file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored report files were taken, superseded or skipped."""
    from kpiflow.sources.report_files import report_file_lineage as lineage

    return lineage(read_table(spark, tables_dir, "report_lines", ["file_path", "line_no", "modified_at"]))


def insight_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpiflow.sources.insight_documents import insight_slots as slots

    return slots(read_table(spark, tables_dir, "insight_files"))


# ---- load quality, point-in-time and approximate counts -------------------

def activity_load_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.activity_load_checks(read_table(spark, tables_dir, "player_activity"), load_players(spark, tables_dir))


def kpis_as_known_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = resolve_config(spark, tables_dir)
    activity = load_activity(spark, tables_dir, extra=("loaded_at",))
    return quality.kpis_as_known_at(spark, activity, load_players(spark, tables_dir), cfg)


def approx_period_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated real-money players per period and market, from the stored daily summaries."""
    return reach.period_players(spark, _audience(spark, tables_dir), resolve_config(spark, tables_dir))


def _audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    activity = read_table(spark, tables_dir, "player_activity", ["activity_date", "party_id", "game_category", "rmp", "loaded_at"])
    cfg, source = resolve_config(spark, tables_dir), table_path(tables_dir, "player_activity")
    return reach.refreshed_summaries(spark, activity, load_players(spark, tables_dir), cfg, _root(spark), source)


def audience_reach_job(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 10, 1), end: dt.date = HISTORY_END) -> DataFrame:
    """How many different players each market and category reached over the last week, month, quarter and year, day by day."""
    return reach.audience_reach(spark, _audience(spark, tables_dir), start, end)


def streaming_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpiflow.sources.tables import table_path
    from kpiflow.streaming.daily_kpis import run_daily_kpi_stream

    return run_daily_kpi_stream(spark, table_path(tables_dir, "player_activity"), load_players(spark, tables_dir), ReportConfig())


# ---- report jobs ---------------------------------------------------------

def _root(spark: SparkSession) -> str:
    from kpiflow.sources.sinks import output_root

    return output_root(spark)


def main_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return jobs.main_report_job(spark, a, p, cfg, _root(spark))


def report_backfill_job(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 10, 1), end: dt.date = HISTORY_END) -> DataFrame:
    """Rebuild the period figures against their targets for every day from ``start`` to ``end``.

    For use after corrections, or to follow the rolling figures over time. Each
    day's run is published as if it had run that day on today's data.
    """
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return jobs.report_backfill_job(spark, a, p, cfg, start, end, _root(spark))


def acquisition_payback_job(spark: SparkSession, tables_dir: str, first_month: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """How fast each month's new players pay back their acquisition cost, per market."""
    players = read_table(spark, tables_dir, "players", ["party_id", "country", "brand_id", "reg_date"])
    activity = read_table(spark, tables_dir, "player_activity", ["activity_date", "party_id", "total_ngr"])
    costs = read_table(spark, tables_dir, "acquisition_costs")
    return jobs.acquisition_payback_job(spark, players, activity, costs, resolve_config(spark, tables_dir), first_month, _root(spark))


def kpi_refresh_job(
    spark: SparkSession,
    tables_dir: str,
    last_as_of: dt.date = dt.date(2025, 10, 20),
    last_cutoff: dt.datetime = dt.datetime(2025, 10, 21, 6),
    as_of: dt.date = HISTORY_END,
    cutoff: dt.datetime = dt.datetime(2025, 10, 22, 6),
) -> DataFrame:
    """Update last night's KPI series with tonight's load, and show what changed.

    Last night's series are built first, so that both nights are known.
    """
    activity, players = load_activity(spark, tables_dir, extra=("loaded_at",)), load_players(spark, tables_dir)
    cfg, store = resolve_config(spark, tables_dir), "kpi-series-" + hashlib.sha1(tables_dir.encode()).hexdigest()[:16]
    refresh.refresh_series(spark, activity, players, cfg.with_as_of(last_as_of), last_cutoff, _root(spark), store, rebuild=True)
    return refresh.refresh_series(spark, activity, players, cfg.with_as_of(as_of), cutoff, _root(spark), store)


def lapse_risk_job(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 9, 21)) -> DataFrame:
    """Score active players by their risk to stop playing, for retention campaigns.

    The real outcome stands beside the score once 30 more days are on file.
    """
    return jobs.lapse_risk_job(spark, load_activity(spark, tables_dir), load_tenure(spark, tables_dir), as_of, _root(spark))


def campaign_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's spend on the day it was booked, against the NGR of players it last paid for."""
    bookings = read_table(spark, tables_dir, "spend_bookings")
    dim = read_table(spark, tables_dir, "campaigns", ["campaign_id", "active", "country_omega", "device_omega"])
    activity = read_table(spark, tables_dir, "player_activity", ["activity_date", "party_id", "total_ngr"])
    return jobs.campaign_spend_job(spark, bookings, dim, activity, resolve_config(spark, tables_dir), _root(spark))


def month_end_outlook_job(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 3, 1), end: dt.date = HISTORY_END) -> DataFrame:
    """Whether each market will reach its monthly targets, as forecast on every day from ``start`` to ``end``."""
    activity = read_table(spark, tables_dir, "player_activity", ["activity_date", "party_id", "deposit_amount", "total_ngr"])
    return jobs.month_end_outlook_job(activity, load_players(spark, tables_dir), resolve_config(spark, tables_dir), start, end, _root(spark))


def report_csv_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the run's reports as a folder of CSV files, by default a new one, and read it back."""
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return jobs.report_csv_job(spark, a, p, load_tenure(spark, tables_dir), cfg, _root(spark), folder)


def tenure_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return jobs.tenure_report_job(spark, a, p, load_tenure(spark, tables_dir), cfg, _root(spark))


def product_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = resolve_config(spark, tables_dir)
    a = load_activity(spark, tables_dir, extra=("game_category",))
    return jobs.product_report_job(spark, a, load_players(spark, tables_dir), cfg, _root(spark))


def lifecycle_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return jobs.lifecycle_report_job(spark, a, p, cfg, _root(spark))


def campaign_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = resolve_config(spark, tables_dir)
    src = _sources(spark, tables_dir)
    return jobs.campaign_report_job(spark, src.activity, src.players, src.links, src.campaigns, src.costs, cfg, _root(spark))


def insights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = resolve_config(spark, tables_dir)
    return jobs.insights_job(spark, read_table(spark, tables_dir, "report_lines"), cfg, _root(spark))


def _sources(spark: SparkSession, tables_dir: str):
    from kpiflow.plans.nightly import Sources

    return Sources(
        activity=load_activity(spark, tables_dir, extra=("game_category", "loaded_at")),
        players=read_table(spark, tables_dir, "players"),
        tenure=load_tenure(spark, tables_dir),
        links=read_table(spark, tables_dir, "campaign_links"),
        campaigns=read_table(spark, tables_dir, "campaigns", ["campaign_id", "active", "country_omega", "device_omega"]),
        costs=read_table(spark, tables_dir, "acquisition_costs"),
    )


def daily_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpiflow.plans.nightly import daily_report_run as nightly

    cfg = resolve_config(spark, tables_dir)
    return nightly(spark, _sources(spark, tables_dir), cfg, _root(spark))


# ---- dashboard serving tables ---------------------------------------------

def _headline_series(spark, tables_dir, a=None, p=None, cfg=None, daily_wide=None):
    """Daily, weekly, monthly and month-to-date headline series ``(grain, date, market, metric, value)``."""
    if a is None:
        a, p, cfg = _headline_inputs(spark, tables_dir)
    if daily_wide is None:
        daily_wide = headline.daily_kpis_wide(a, p, cfg, cfg.series_start, cfg.as_of)
    daily = headline.daily_kpis(a, p, cfg, wide=daily_wide)
    return jobs._series(daily, headline.kpi_rollup_series(daily_wide, cfg), ["market"])


def _targets_and_changes(spark, tables_dir):
    a, p, cfg = _headline_inputs(spark, tables_dir)
    totals = headline.period_totals(spark, a, p, cfg)
    targets = headline.summary_targets(spark, a, p, cfg, totals=totals)
    changes = headline.changes_table(spark, a, p, cfg, totals=totals)
    return targets, changes, (a, p, cfg)


def market_display_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.market_display_order(period_kpis(spark, tables_dir))


def chart_last_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = resolve_config(spark, tables_dir)
    return serving.chart_last_dates(daily_kpis(spark, tables_dir), cfg.chart_points)


def chart_downsampled_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = resolve_config(spark, tables_dir)
    weekly = _rollups(spark, tables_dir).where("grain = 'week'").select("date", "market", "metric", "value")
    return serving.chart_downsampled_dates(weekly, cfg.chart_points)


def market_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, p, cfg = _headline_inputs(spark, tables_dir)
    return serving.market_breakdown(spark, _headline_series(spark, tables_dir, a, p, cfg), cfg.chart_points)


def target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.target_attainment(_targets(spark, tables_dir))


def synthesized_total_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.synthesized_total_targets(_targets(spark, tables_dir))


def scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets, changes, _ = _targets_and_changes(spark, tables_dir)
    return serving.scorecards(spark, targets, changes)


def dashboard_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets, changes, (a, p, cfg) = _targets_and_changes(spark, tables_dir)
    series = _headline_series(spark, tables_dir, a, p, cfg)
    files = read_table(spark, tables_dir, "insight_files")
    return jobs.dashboard_tables_job(spark, targets, changes, series, files, cfg, _root(spark))
