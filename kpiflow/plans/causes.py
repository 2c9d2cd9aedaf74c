"""The narrowest player segments that explain a move in deposits, stake, GGR or NGR.

A segment fixes some of country, brand, tenure band and game category. It
explains a move if the move would be at most half as large without it. Sums may
cancel out, so a wide segment says nothing about the narrow ones inside it: all
combinations that occur are looked at, from a table with one row for each.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.operators.markets import clean_country
from kpiflow.operators.periods import join_periods, period_spans, span_bounds
from kpiflow.operators.tenure import band_expr
from kpiflow.plans.movements import AMOUNT_LABELS, AMOUNT_TYPE
from kpiflow.sources.tables import scan_activity_window

DIMENSIONS = ("country", "brand", "tenure_band", "game_category")
SIDES = {"current": "value", "previous": "previous"}
#: Every choice of dimensions to fix, from none to all.
CHOICES = [chosen for n in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, n)]


def segment_days(activity: DataFrame, players: DataFrame, tenure_rows: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Amounts per day, country, brand, tenure band and game category; what is missing is ``unknown``.

    Amounts are added per player, day and category before the joins, so a hot
    account is a few rows by then. Of several tenure bands on a day the lowest counts.
    """
    sums = [F.sum(c).cast(AMOUNT_TYPE).alias(c) for c in AMOUNT_LABELS.values()]
    per_player = activity.groupBy("party_id", F.col("activity_date").alias("date"), "game_category").agg(*sums)
    country = clean_country(F.col("country"))
    homes = players.select(
        "party_id",
        F.when(country.isin(*cfg.countries), country).when(country.isNotNull(), F.lit("Others")).alias("country"),
        F.col("brand_id").cast("string").alias("brand"),
    )
    months = tenure_rows.where("ftd_since_months >= 0").groupBy("party_id", F.col("activity_date").alias("date")).agg(F.min("ftd_since_months").alias("months"))
    bands = months.select("party_id", "date", band_expr(F.col("months")).alias("tenure_band"))
    found = per_player.join(bands, ["party_id", "date"], "left").join(homes, "party_id", "left")
    return found.groupBy("date", *(F.coalesce(F.col(d), F.lit("unknown")).alias(d) for d in DIMENSIONS)).agg(*sums)


def segment_moves(spark: SparkSession, days: DataFrame, cfg: ReportConfig) -> DataFrame:
    """``value`` and ``previous`` of every segment, period and metric; null stands for a dimension not fixed."""
    labelled = join_periods(days, spark, period_spans(cfg.as_of), sides=tuple(SIDES))
    columns = {(metric, name): f"{metric}_{name}" for metric in AMOUNT_LABELS for name in SIDES.values()}

    def on(side: str, c: str):
        return F.sum(F.when(F.col("side") == side, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0))).cast(AMOUNT_TYPE)

    cells = labelled.groupBy("period", *DIMENSIONS).agg(
        *(on(side, c).alias(columns[metric, name]) for metric, c in AMOUNT_LABELS.items() for side, name in SIDES.items())
    )
    segments = cells.groupingSets([["period", *chosen] for chosen in CHOICES], "period", *DIMENSIONS).agg(
        *(F.sum(c).cast(AMOUNT_TYPE).alias(c) for c in columns.values())
    )
    by_metric = [F.struct(F.lit(metric).alias("metric"), *(F.col(columns[metric, name]).alias(name) for name in SIDES.values())) for metric in AMOUNT_LABELS]
    moves = segments.select("period", *DIMENSIONS, F.inline(F.array(*by_metric)))
    return moves.withColumn("diff_absolute", (F.col("value") - F.col("previous")).cast(AMOUNT_TYPE))


def narrowest(segments: DataFrame, keys: list[str]) -> DataFrame:
    """The segments that hold no other of the given ones.

    Each segment names itself and all wider ones. A segment that only itself has named is among the narrowest.
    """
    measures = [c for c in segments.columns if c not in (*keys, *DIMENSIONS)]

    def widened(chosen: tuple[str, ...]):
        freed = [d for d in DIMENSIONS if d not in chosen]
        itself = F.lit(True)
        for d in freed:
            itself = itself & F.col(d).isNull()
        members = [(F.col(d) if d in chosen else F.lit(None).cast("string")).alias(d) for d in DIMENSIONS]
        return F.struct(*members, itself.alias("itself"))

    named = segments.select(*keys, *measures, F.inline(F.array(*(widened(c) for c in CHOICES))))
    return named.groupBy(*keys, *DIMENSIONS).agg(F.bool_and("itself").alias("narrowest"), *(F.max(c).alias(c) for c in measures)).where("narrowest").drop("narrowest")


def move_causes(spark: SparkSession, activity: DataFrame, players: DataFrame, tenure_rows: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per period and metric, the narrowest segments without which at most half of the move is left.

    A move that no part explains is explained by the segment that fixes nothing.
    Where the total did not move, there is nothing to explain and no row.
    """
    bounds = span_bounds(period_spans(cfg.as_of), tuple(SIDES))
    days = segment_days(scan_activity_window(activity, *bounds), players, scan_activity_window(tenure_rows, *bounds), cfg)
    # A row for each combination that occurs; the totals are one row per period and metric.
    moves = segment_moves(spark, days, cfg)
    whole = F.lit(True)
    for d in DIMENSIONS:
        whole = whole & F.col(d).isNull()
    totals = moves.where(whole & (F.col("diff_absolute") != 0)).select("period", "metric", F.col("diff_absolute").alias("total"))
    rest = F.abs(F.col("total") - F.col("diff_absolute"))
    explaining = moves.join(F.broadcast(totals), ["period", "metric"]).where(rest <= F.abs("total") - rest)
    share = F.col("diff_absolute").cast("double") / F.col("total").cast("double")
    return narrowest(explaining, ["period", "metric"]).select(
        "period", "metric", *DIMENSIONS, "value", "previous", "diff_absolute", share.alias("share_of_change")
    )
