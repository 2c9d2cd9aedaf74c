"""Reduction of the raw activity fact to player-days and market-days.

The raw fact has one row per player, day and category (plus dirty repeats).
Every report first reduces it to one row per player and day (optionally per
category or month), keeping additive money sums and 0/1 "has flag" columns.
Distinct player counts then become plain sums of the flags, which avoids the
row-multiplying ``Expand`` of several ``count(distinct)`` in one aggregate, and
the grouping key always starts with ``party_id``, so the hottest market
(``ALL``) and the house account spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.operators.markets import per_market, with_market_arrays

# Money columns of the fact and the short names used in reports.
MONEY_COLUMNS = {
    "deposit_amount": "deposits",
    "withdrawal_amount": "withdrawals",
    "total_stake": "stake",
    "total_ggr": "ggr",
    "total_ngr": "ngr",
}
FLAG_COLUMNS = ("rmp", "ftd", "retained", "reactivated")


def flag_set(c: str) -> Column:
    """1 when the flag equals 1, else 0 (a null flag is not set)."""
    return F.when(F.col(c) == 1, F.lit(1)).otherwise(F.lit(0))


def player_days(activity: DataFrame, keys: tuple[str, ...] = (), date_col: str = "activity_date") -> DataFrame:
    """One row per ``party_id``, ``date`` and ``keys``.

    Columns: money sums (null when every input was null), ``has_<flag>`` (0/1,
    whether any row had the flag), ``<flag>_rows`` (rows with the flag) and
    ``rows``. Repeated rows count in every sum, as delivered.
    """
    return per_player(activity, F.col(date_col).alias("date"), *keys)


def per_player(activity: DataFrame, *keys: str | Column) -> DataFrame:
    """One row per ``party_id`` and ``keys``, with the columns of :func:`player_days`."""
    aggs = [F.sum(src).alias(dst) for src, dst in MONEY_COLUMNS.items()]
    aggs += [F.max(flag_set(f)).alias(f"has_{f}") for f in FLAG_COLUMNS]
    aggs += [F.sum(flag_set(f)).alias(f"{f}_rows") for f in ("rmp", "ftd")]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    return activity.groupBy("party_id", *keys).agg(*aggs)


def money_sum(c: str) -> Column:
    """Sum of a money column as a double; 0 when there is nothing to add."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c)


def market_totals(df: DataFrame, keys: list[str], money=tuple(MONEY_COLUMNS.values())) -> DataFrame:
    """Group market-player rows by ``keys``: money sums and distinct player counts.

    ``df`` must hold at most one row per player within each group (as
    :func:`player_days` output, or its period roll-up), so summing the
    ``has_`` flags counts distinct players exactly.
    """
    aggs = [money_sum(c) for c in money]
    if "deposits" in money and "withdrawals" in money:
        # Net deposits from the exact decimal sums, so ties round as the amounts are.
        net = F.coalesce(F.sum("deposits"), F.lit(0)) - F.coalesce(F.sum("withdrawals"), F.lit(0))
        aggs.append(net.cast("double").alias("net"))
    aggs += [
        F.sum("has_rmp").cast("long").alias("rmps"),
        F.sum("has_ftd").cast("long").alias("ftds"),
        F.sum("rmp_rows").cast("long").alias("rmp_rows"),
        F.sum("ftd_rows").cast("long").alias("ftd_rows"),
        F.sum("rows").cast("long").alias("rows"),
    ]
    return df.groupBy(*keys).agg(*aggs)


def totals_by_market(
    df: DataFrame, players: DataFrame, cfg: ReportConfig, keys: list[str], money=tuple(MONEY_COLUMNS.values())
) -> DataFrame:
    """:func:`market_totals` per ``keys`` and ``market`` of rows that have no markets yet.

    ``df`` must hold at most one row per player within each group of ``keys``.
    Players of the same markets are added up first, so only their sums are
    repeated for each market, not every player's row.
    """
    return market_totals(per_market(sums_by_markets(df, players, cfg, keys, money)), [*keys, "market"], money)


def sums_by_markets(
    df: DataFrame, players: DataFrame, cfg: ReportConfig, keys: list[str], money=tuple(MONEY_COLUMNS.values())
) -> DataFrame:
    """Sums of all players that share ``keys`` and their array of ``markets``."""
    counts = ("has_rmp", "has_ftd", "rmp_rows", "ftd_rows", "rows")
    return with_market_arrays(df, players, cfg).groupBy("markets", *keys).agg(*[F.sum(c).alias(c) for c in (*money, *counts)])
