"""Report configuration: markets, periods, bands, targets and thresholds.

Every job takes a :class:`ReportConfig`. The defaults are the business rules of
the daily KPI report; a team running the report for other markets or targets
passes its own values instead of editing code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The eight countries reported on their own; any other non-null country is "Others".
REPORT_COUNTRIES = ("AE", "BH", "EG", "JO", "KW", "QA", "SA", "NZ")

# Market order used by every display table: composite markets first, then countries.
MARKET_DISPLAY_ORDER = ("ALL", "GCC", "BET", "AE", "QA", "SA", "JO", "BH", "KW", "EG", "NZ", "Others")

# Drill-down children of the composite markets, in tie-break order.
# Any market not listed here drills down into itself.
DRILLDOWN_CHILDREN = {
    "ALL": ("AE", "QA", "SA", "JO", "BH", "NZ", "KW", "EG", "Others"),
    "GCC": ("AE", "QA", "SA", "JO", "BH", "KW"),
    "BET": ("NZ",),
}

# Tenure bands by whole months since the first deposit: (label, lowest, highest or None).
TENURE_BANDS = (
    ("[FTDs]", 0, 0),
    ("[1-3]", 1, 3),
    ("[4-12]", 4, 12),
    ("[13-24]", 13, 24),
    ("[> 25]", 25, None),
)

# The reporting periods, in report order.
PERIODS = ("Yesterday", "7 days", "30 days", "MTD")

# Game categories that are bookkeeping entries rather than products.
NON_PRODUCT_CATEGORIES = ("Loyalty", "CASHBACK", "OTHER MAN BONUS")

# Monthly targets that are prorated by market share and period length.
MONTHLY_TARGETS = {"DEPs": 4_000_000.0, "NGR": 2_600_000.0}
# Targets that apply as they are, whatever the market or period.
FIXED_TARGETS = {"Retention": 80.0, "Margin": 5.0}


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one report run.

    ``as_of`` is the report anchor ("yesterday"); left open, a run takes it from
    the session or the end of the history. Unless it is ``as_of_given``, comparisons
    of tenure bands, products and lifecycle counts end at the latest date they have. ``series_start`` bounds the daily series,
    ``lifecycle_start`` the monthly lifecycle counts.
    """

    as_of: dt.date | None = None
    as_of_given: bool = True
    series_start: dt.date = dt.date(2024, 10, 1)
    lifecycle_start: dt.date = dt.date(2025, 1, 1)
    countries: tuple[str, ...] = REPORT_COUNTRIES
    gcc_brand: int = 1
    gcc_excluded_country: str = "EG"
    bet_brand: int = 6
    anomaly_top_n: int = 5
    anomaly_min_abs_pct: float = 25.0
    stability_below_pct: float = 10.0
    bullets_per_group: int = 4
    chart_points: int = 60
    # Late-arrival view: a run on ``as_of`` saw rows loaded up to as_of + this lag.
    known_at_lag: dt.timedelta = dt.timedelta(days=1, hours=6)
    monthly_targets: dict = field(default_factory=lambda: dict(MONTHLY_TARGETS))
    fixed_targets: dict = field(default_factory=lambda: dict(FIXED_TARGETS))
    excluded_categories: tuple[str, ...] = NON_PRODUCT_CATEGORIES
    # Also export the report families as CSV files with a header (one folder per run date
    # and market) for consumers that read files; Parquet stays the store later stages read.
    csv_exports: bool = False

    def with_as_of(self, as_of: dt.date) -> "ReportConfig":
        from dataclasses import replace

        return replace(self, as_of=as_of)
