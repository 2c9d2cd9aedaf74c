"""What stands behind a move: which members drove it, which players came and went, what was restated.

These reports explain the figures of the headline and tenure reports. Each one
reads the activity once and reduces it per player before it meets the markets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.config import ReportConfig
from kpiflow.functions.numeric import ratio_pct, round_half_even
from kpiflow.operators.markets import clean_country, market_array_expr, per_market, with_market_arrays, with_markets
from kpiflow.operators.measures import flag_set, money_sum
from kpiflow.operators.periods import join_periods, period_spans, span_bounds
from kpiflow.operators.reshape import to_long
from kpiflow.plans.headline import ADDITIVE_DAILY, published_daily
from kpiflow.sources.tables import scan_activity_window

AMOUNT_LABELS = {"DEPs": "deposit_amount", "STAKE": "total_stake", "GGR": "total_ggr", "NGR": "total_ngr"}
AMOUNT_TYPE = "decimal(38,4)"
RESTATED_AMOUNTS = {"deposits": "deposit_amount", "stake": "total_stake", "ggr": "total_ggr", "ngr": "total_ngr"}
#: A day is first reported on the next day at this time; later rows restate it.
FIRST_REPORTED_AFTER = dt.timedelta(days=1, hours=6)


def tenure_band_shares(tenure_changes: DataFrame) -> DataFrame:
    """Each tenure band's share of a market's deposits and NGR, now, before, and of the move between.

    ``tenure_changes`` are the period changes per band. Shares are fractions of
    the sum over the bands, null where that sum is 0. NGR may be negative, so a
    share may lie outside 0 to 1.
    """
    keys = ["period", "market", "metric"]
    filled = tenure_changes.where(F.col("metric").isin("DEPs", "NGR")).fillna(0.0, ["value", "previous"])
    rows = filled.select(*keys, "tenure_band", "value", "previous", (F.col("value") - F.col("previous")).alias("diff_absolute"))
    bands = Window.partitionBy(*keys)

    def share(c: str):
        total = F.sum(c).over(bands)
        return F.when(total != 0, F.try_divide(F.col(c), total))

    return rows.select(
        "period", "market", "metric", "tenure_band", "value", "previous", "diff_absolute",
        share("value").alias("share"),
        share("previous").alias("previous_share"),
        share("diff_absolute").alias("share_of_change"),
    )


def change_drivers(spark: SparkSession, activity: DataFrame, players: DataFrame, cfg: ReportConfig) -> DataFrame:
    """How much each country and game category added to a market's move in money figures.

    One row per period, market, metric, dimension (``country`` or
    ``game_category``) and member with activity in the current or previous
    span. In each dimension the members' differences add up to the market's.
    ``unknown`` stands for a missing category, a missing country and players
    that the player table lacks.

    Amounts are added per player, day and category first, so a hot account is a
    few rows when it meets the player table. After that only sums per day,
    country, brand and category are left, whatever the number of players.
    """
    spans = period_spans(cfg.as_of)
    window = scan_activity_window(activity, *span_bounds(spans, ("current", "previous")))
    sums = [F.sum(c).cast(AMOUNT_TYPE).alias(c) for c in AMOUNT_LABELS.values()]
    per_player = window.groupBy("party_id", F.col("activity_date").alias("date"), "game_category").agg(*sums)
    country = clean_country(F.col("country"))
    homes = players.select(
        "party_id",
        market_array_expr(F.col("country"), F.col("brand_id"), cfg).alias("markets"),
        F.when(country.isin(*cfg.countries), country).when(country.isNotNull(), F.lit("Others")).alias("home"),
    )
    cells = per_player.join(homes, "party_id", "left").groupBy("date", "markets", "home", "game_category").agg(*sums)

    def member(dimension: str, c: str):
        return F.struct(F.lit(dimension).alias("dimension"), F.coalesce(F.col(c), F.lit("unknown")).alias("member"))

    def amount(metric: str, c: str):
        return F.struct(F.lit(metric).alias("metric"), F.coalesce(F.col(c), F.lit(0)).cast(AMOUNT_TYPE).alias("amount"))

    rows = (
        join_periods(cells, spark, spans, sides=("current", "previous"))
        .withColumn("market", F.explode(F.coalesce("markets", F.array(F.lit("ALL")))))
        .select("*", F.inline(F.array(member("country", "home"), member("game_category", "game_category"))))
        .select("period", "side", "market", "dimension", "member", F.inline(F.array(*[amount(m, c) for m, c in AMOUNT_LABELS.items()])))
    )

    def side_sum(side: str):
        return F.sum(F.when(F.col("side") == side, F.col("amount")).otherwise(F.lit(0))).cast(AMOUNT_TYPE)

    keys = ["period", "market", "metric", "dimension"]
    moves = rows.groupBy(*keys, "member").agg(side_sum("current").alias("value"), side_sum("previous").alias("previous"))
    moves = moves.withColumn("diff_absolute", (F.col("value") - F.col("previous")).cast(AMOUNT_TYPE))
    total = F.sum("diff_absolute").over(Window.partitionBy(*keys))
    share = F.when(total != 0, F.try_divide(F.col("diff_absolute").cast("double"), total.cast("double")))
    return moves.withColumn("share_of_change", share)


def player_movements(activity: DataFrame, players: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Real-money players kept, lost, returned and new from the previous span to the current one.

    A player seen only in the current span is ``returned`` if they played for
    real money on any earlier date, else ``new``. The history is read once and
    becomes one row per player: the first such date, and the spans they played in.
    """
    spans = {(period, side): (start, end) for period, side, start, end in period_spans(cfg.as_of)}
    periods = list(dict.fromkeys(period for period, _ in spans))
    day = F.col("activity_date")

    def played(period: str, side: str):
        return F.bool_or(day.between(*[F.lit(d) for d in spans[period, side]]))

    per_player = (
        activity.where((F.col("rmp") == 1) & (day <= F.lit(cfg.as_of)))
        .groupBy("party_id")
        .agg(
            F.min(day).alias("first_day"),
            *[played(p, "current").alias(f"now_{i}") for i, p in enumerate(periods)],
            *[played(p, "previous").alias(f"before_{i}") for i, p in enumerate(periods)],
        )
    )
    per_period = [
        F.struct(
            F.lit(p).alias("period"),
            F.col(f"now_{i}").alias("now"),
            F.col(f"before_{i}").alias("before"),
            (F.col("first_day") < F.lit(spans[p, "current"][0])).alias("known"),
        )
        for i, p in enumerate(periods)
    ]
    moves = with_markets(per_player, players, cfg).select("market", F.inline(F.array(*per_period))).where("now or before")

    def players_where(condition: str, name: str):
        return F.count_if(F.expr(condition)).alias(name)

    counts = moves.groupBy("period", "market").agg(
        players_where("before", "previous_players"),
        players_where("now and before", "kept"),
        players_where("before and not now", "lost"),
        players_where("now and not before and known", "returned"),
        players_where("now and not before and not known", "new_players"),
        players_where("now", "current_players"),
    )
    return counts.withColumn("kept_percentage", round_half_even(ratio_pct(F.col("kept"), F.col("previous_players")), 2))


def kpi_restatements(activity: DataFrame, players: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Each day's KPIs as they stand now and as first reported, before late and repeated rows came in.

    ``activity`` needs ``loaded_at``. A row that was there in time counts in
    both versions of its day. Amounts and players are reduced apart, in narrow
    rows that no version doubles; the versions part once players of the same
    markets are added up.
    """
    in_time = F.col("loaded_at") <= F.col("activity_date").cast("timestamp_ntz") + F.lit(FIRST_REPORTED_AFTER)
    rows = scan_activity_window(activity, cfg.series_start, cfg.as_of).withColumns({"date": F.col("activity_date"), "in_time": in_time})
    amounts = [F.sum(source).alias(c) for c, source in RESTATED_AMOUNTS.items()]
    money = rows.groupBy("party_id", "date", "in_time").agg(*amounts, F.count(F.lit(1)).alias("rows"))
    money = with_market_arrays(money, players, cfg).groupBy("markets", "date", "in_time").agg(*(F.sum(c).alias(c) for c in (*RESTATED_AMOUNTS, "rows")))
    versions = F.when(F.col("in_time"), F.array(F.lit("now"), F.lit("first"))).otherwise(F.array(F.lit("now")))
    money = money.withColumn("version", F.explode(versions)).drop("in_time")
    flags = {"now_rmps": flag_set("rmp"), "now_ftds": flag_set("ftd")}
    flags |= {c.replace("now", "first"): F.when(F.col("in_time"), flag).otherwise(0) for c, flag in flags.items()}
    counts = rows.where("rmp = 1 or ftd = 1").groupBy("party_id", "date").agg(*(F.max(flag).alias(c) for c, flag in flags.items()))
    counts = with_market_arrays(counts, players, cfg).groupBy("markets", "date").agg(*(F.sum(c).alias(c) for c in flags))
    of_versions = [F.struct(F.lit(v).alias("version"), *(F.col(f"{v}_{c}").alias(c) for c in ("rmps", "ftds"))) for v in ("now", "first")]
    counts = counts.select("markets", "date", F.inline(F.array(*of_versions)))
    both = per_market(money.unionByName(counts, allowMissingColumns=True)).groupBy("date", "market", "version")
    totals = both.agg(*(money_sum(c) for c in (*RESTATED_AMOUNTS, "rmps", "ftds", "rows"))).where("rows > 0")
    metrics = {m: m for m in [*ADDITIVE_DAILY, "Margin"]}
    long = to_long(published_daily(totals, ["date", "market", "version"]), ["date", "market", "version"], metrics)

    def of(version: str):
        return F.max(F.when(F.col("version") == version, F.col("value")))

    both = long.groupBy("date", "market", "metric").agg(of("now").alias("value"), of("first").alias("first_value"))
    diff = F.col("value") - F.col("first_value")
    return both.select("*", diff.alias("diff_absolute"), round_half_even(ratio_pct(diff, F.col("first_value")), 2).alias("diff_percentage"))
