"""Numeric column expressions shared by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Division goes through ``try_divide`` so a zero base gives
null instead of an error (ANSI mode) or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column | str) -> Column:
    """Cast to double and turn NaN or infinities into null."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimals, scaling first as numpy does."""
    c = c.cast("double")
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column, digits: int = 0) -> Column:
    """Round half away from zero at ``digits`` decimals."""
    return F.round(c.cast("double"), digits)


def ratio_pct(num: Column, den: Column) -> Column:
    """``num / den * 100`` as a double; null when ``den`` is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0)


def margin(ggr: Column, stake: Column, digits: int | None = 1, positive_stake_only: bool = False) -> Column:
    """GGR over stake in percent; null when stake is 0 (or not above 0 if asked)."""
    stake_d = stake.cast("double")
    guard = stake_d > 0 if positive_stake_only else stake_d != 0
    m = F.when(guard, ratio_pct(ggr, stake_d))
    return m if digits is None else round_half_even(m, digits)


def diff_columns(value: Column, base: Column, prefix: str = "") -> list[Column]:
    """``diff_absolute`` and ``diff_percentage`` of ``value`` against ``base``.

    The percentage divides by the signed base and is rounded half to even to
    2 digits; it is null for a zero or null base.
    """
    diff = value - base
    pct = round_half_even(F.when(base != 0, F.try_divide(diff, base) * F.lit(100.0)), 2)
    return [diff.alias(f"{prefix}diff_absolute"), pct.alias(f"{prefix}diff_percentage")]
