"""Reporting markets of a player.

Markets overlap: every row is in ``ALL``; a player with a known country is also
in that country (one of the report countries) or in ``Others``; brand groups
``GCC`` and ``BET`` come on top. A player is therefore in at most three markets,
so exploding the market array multiplies rows by at most three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiflow.config import DRILLDOWN_CHILDREN, MARKET_DISPLAY_ORDER, ReportConfig


def clean_country(c: Column) -> Column:
    """Country code with case and surrounding spaces ignored."""
    return F.upper(F.trim(c))


def market_array_expr(country: Column, brand: Column, cfg: ReportConfig, others_label: str = "Others") -> Column:
    """Array of the markets of one player, ``ALL`` first."""
    cc = clean_country(country)
    country_market = F.when(cc.isin(*cfg.countries), cc).when(cc.isNotNull(), F.lit(others_label))
    gcc = F.when(
        (brand == F.lit(cfg.gcc_brand)) & cc.isNotNull() & (cc != F.lit(cfg.gcc_excluded_country)), F.lit("GCC")
    )
    bet = F.when(brand == F.lit(cfg.bet_brand), F.lit("BET"))
    return F.array_compact(F.array(F.lit("ALL"), country_market, gcc, bet))


def player_market_arrays(players: DataFrame, cfg: ReportConfig) -> DataFrame:
    """``(party_id, markets)``: one row per player with the array of the player's markets."""
    return players.select("party_id", market_array_expr(F.col("country"), F.col("brand_id"), cfg).alias("markets"))


def market_membership(players: DataFrame, cfg: ReportConfig) -> DataFrame:
    """``(party_id, market)``: one row per player and market the player belongs to."""
    return player_market_arrays(players, cfg).select("party_id", F.explode("markets").alias("market"))


def with_market_arrays(df: DataFrame, players: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Attach the array of the player's markets to the rows of ``df``; players unknown to ``players`` have ``ALL`` only."""
    joined = df.join(player_market_arrays(players, cfg), "party_id", "left")
    return joined.withColumn("markets", F.coalesce("markets", F.array(F.lit("ALL"))))


def per_market(df: DataFrame) -> DataFrame:
    """One row for each market in the array ``markets``."""
    return df.withColumn("market", F.explode("markets")).drop("markets")


def with_markets(df: DataFrame, players: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Attach every reporting market to the rows of ``df`` (keyed by ``party_id``).

    A left join keeps players unknown to ``players``; they land in ``ALL`` only.
    ``df`` should already be reduced (for example to player-days) so the join
    and the at-most-threefold explode work on few rows; the house account, which
    holds a large share of raw rows, then has one row per day.
    """
    return per_market(with_market_arrays(df, players, cfg))


def market_position_expr(market: Column) -> Column:
    """1-based display position among the known markets, null for others."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MARKET_DISPLAY_ORDER]), market)
    return F.when(pos > 0, pos.cast("int"))


def drilldown_rows() -> list[tuple[str, str, int]]:
    """``(parent, child, child_order)`` rows of the composite markets."""
    return [(p, c, i) for p, children in DRILLDOWN_CHILDREN.items() for i, c in enumerate(children)]
