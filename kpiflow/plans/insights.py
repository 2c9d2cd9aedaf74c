"""Insights: rank unusual moves, trace each to a market and tenure band, describe them.

The whole run is one DataFrame plan over all markets and periods at once:
anomalies are a per-group top-k (``row_number`` over at most a handful of
metrics per group), the drill-down is an equi-join to the tenure changes
through a small broadcast hierarchy table, and sentences are built from
column expressions. No group is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.config import DRILLDOWN_CHILDREN, ReportConfig
from kpiflow.functions import text as T
from kpiflow.operators.markets import drilldown_rows
from kpiflow.operators.tenure import band_order_expr

GROUP = ["market", "period"]
FIGURES = ["value", "previous", "diff_absolute", "diff_percentage"]
COMPOSITES = tuple(DRILLDOWN_CHILDREN)


def rank_anomalies(changes: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Up to ``top_n`` moves per market and period with ``|pct| >= min_abs_pct``.

    Ordered by absolute percentage, then signed difference (both descending,
    nulls last), then metric name.
    """
    pct = F.col("diff_percentage")
    kept = changes.where(pct.isNotNull() & (F.abs(pct) >= F.lit(cfg.anomaly_min_abs_pct)))
    w = Window.partitionBy(*GROUP).orderBy(F.abs(pct).desc(), F.col("diff_absolute").desc_nulls_last(), F.col("metric").asc())
    ranked = kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= cfg.anomaly_top_n)
    return ranked.select("market", "period", F.col("rank").cast("int"), "metric", *FIGURES)


def hierarchy(spark: SparkSession) -> DataFrame:
    """``(parent, child, child_order)`` of the composite markets: a fixed, small table."""
    return spark.createDataFrame(drilldown_rows(), "parent string, child string, child_order int")


def drill_down(spark: SparkSession, anomalies: DataFrame, tenure_changes: DataFrame) -> DataFrame:
    """The child market and tenure band driving each anomaly.

    Within each child, the band with the highest percentage wins (lowest for
    a falling anomaly), nulls last, band order on ties. Across children the
    greatest absolute percentage wins, nulls last, the earlier child on ties.
    Child figures are null when no child has tenure rows.
    """
    a = anomalies.alias("a")
    h = F.broadcast(hierarchy(spark)).alias("h")
    children = a.join(h, F.col("a.market") == F.col("h.parent"), "left").select(
        "a.*",
        F.coalesce(F.col("h.child"), F.col("a.market")).alias("child_market"),
        F.coalesce(F.col("h.child_order"), F.lit(0)).alias("child_order"),
    )
    t = tenure_changes.select(
        F.col("period").alias("t_period"),
        F.col("market").alias("t_market"),
        F.upper(F.col("metric")).alias("t_metric"),
        "tenure_band",
        F.col("value").alias("child_value"),
        F.col("previous").alias("child_previous"),
        F.col("diff_absolute").alias("child_diff_absolute"),
        F.col("diff_percentage").alias("child_diff_percentage"),
    )
    cand = children.join(
        t,
        (F.col("period") == F.col("t_period"))
        & (F.col("child_market") == F.col("t_market"))
        & (F.upper(F.col("metric")) == F.col("t_metric")),
        "inner",
    )
    keys = ["market", "period", "rank"]
    cp = F.col("child_diff_percentage")
    directed = F.when(F.col("diff_percentage") < 0, cp).otherwise(-cp)
    w_band = Window.partitionBy(*keys, "child_market").orderBy(directed.asc_nulls_last(), band_order_expr(F.col("tenure_band")).asc_nulls_last(), F.col("tenure_band"))
    best_band = cand.withColumn("_r", F.row_number().over(w_band)).where(F.col("_r") == 1)
    w_child = Window.partitionBy(*keys).orderBy(F.abs(cp).desc_nulls_last(), F.col("child_order").asc(), F.col("child_market"))
    best = best_band.withColumn("_r", F.row_number().over(w_child)).where(F.col("_r") == 1).select(
        *keys, "child_market", "tenure_band", "child_value", "child_previous", "child_diff_absolute", "child_diff_percentage"
    )
    return anomalies.join(best, keys, "left").select(
        *keys,
        "metric",
        "child_market",
        "tenure_band",
        "child_value",
        "child_previous",
        "child_diff_absolute",
        "child_diff_percentage",
        *FIGURES,
    )


def describe_anomalies(drilled: DataFrame) -> DataFrame:
    """One sentence per anomaly, from the drilled row's figures when there is one.

    A composite market with no drilled row speaks as "General"; a drilled
    composite names the child market; other markets name themselves.
    """
    traced = F.col("child_market").isNotNull()
    own_area = F.when(F.col("market").isin(*COMPOSITES), F.lit("General")).otherwise(F.col("market"))
    area = F.when(traced & F.col("market").isin(*COMPOSITES), F.col("child_market")).otherwise(own_area)
    figures = [F.when(traced, F.col(f"child_{c}")).otherwise(F.col(c)).alias(c) for c in FIGURES]
    worded = T.with_wording(
        drilled.select(*GROUP, "rank", "metric", area.alias("area"), F.when(traced, F.col("tenure_band")).alias("band"), *figures)
    )
    name = T.metric_name(F.col("metric"))
    return worded.select(
        *GROUP,
        "rank",
        name.alias("metric"),
        F.concat(name, F.lit(" anomaly")).alias("title"),
        T.anomaly_note(F.col("band")).alias("text"),
    )


def describe_quiet_metrics(changes: DataFrame, anomalies: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Notes on metrics without an anomaly: Retention first, then the smallest moves.

    One note per display name; "stability" below the threshold, "trend"
    otherwise (a missing percentage included). Returns ``note_rank``.
    """
    used = anomalies.select(*GROUP, T.metric_name(F.col("metric")).alias("name"))
    rows = changes.withColumn("name", T.metric_name(F.col("metric"))).join(used, [*GROUP, "name"], "left_anti")
    pct = F.col("diff_percentage")
    order = [
        F.when(F.col("name") == "Retention", 0).otherwise(1),
        F.abs(pct).asc_nulls_last(),
        F.col("metric").asc(),
    ]
    one_per_name = rows.withColumn("_r", F.row_number().over(Window.partitionBy(*GROUP, "name").orderBy(*order))).where(
        F.col("_r") == 1
    )
    ranked = one_per_name.withColumn("note_rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(*order)))
    area = F.when(F.col("market").isin(*COMPOSITES), F.lit("General")).otherwise(F.col("market"))
    stable = pct.isNotNull() & (F.abs(pct) < F.lit(cfg.stability_below_pct))
    worded = T.with_wording(ranked.withColumns({"area": area, "stable": stable}))
    text = F.when(F.col("stable"), T.stability_note()).otherwise(T.trend_note())
    title = F.concat(F.col("name"), F.when(F.col("stable"), F.lit(" stability")).otherwise(F.lit(" trend")))
    return worded.select(*GROUP, "note_rank", F.col("name").alias("metric"), title.alias("title"), text.alias("text"))


def insight_bullets(spark: SparkSession, changes: DataFrame, tenure_changes: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Exactly ``bullets_per_group`` bullets per market and period with change rows.

    Anomalies come first in rank order, then quiet-metric notes, then a fixed
    Retention sentence as padding.
    """
    n = cfg.bullets_per_group
    anomalies = rank_anomalies(changes, cfg)
    described = describe_anomalies(drill_down(spark, anomalies, tenure_changes)).where(F.col("rank") <= n)
    counts = anomalies.groupBy(*GROUP).agg(F.max("rank").alias("n_anomalies"))
    notes = describe_quiet_metrics(changes, anomalies, cfg).join(counts, GROUP, "left")
    notes = notes.select(
        *GROUP,
        (F.coalesce(F.col("n_anomalies"), F.lit(0)) + F.col("note_rank")).alias("slot"),
        "metric",
        "title",
        "text",
    ).where(F.col("slot") <= n)
    bullets = described.select(*GROUP, F.col("rank").alias("slot"), "metric", "title", "text").unionByName(notes)
    spine = changes.select(*GROUP).distinct().withColumn("slot", F.explode(F.sequence(F.lit(1), F.lit(n))))
    j = spine.join(bullets, [*GROUP, "slot"], "left")
    return j.select(
        *GROUP,
        F.col("slot").cast("int"),
        *[F.coalesce(F.col(c), F.lit(words)).alias(c) for c, words in T.PADDING.items()],
    )


def insights_json_documents(bullets: DataFrame) -> DataFrame:
    """One JSON document per market: ``{period: {"bullets": [{metric, title, text}, ...]}}``.

    A group holds a fixed number of bullets and a market a fixed number of
    periods, so each collected list is bounded.
    """
    per_period = bullets.groupBy(*GROUP).agg(
        F.sort_array(F.collect_list(F.struct("slot", "metric", "title", "text"))).alias("b")
    )
    per_period = per_period.select(
        "market",
        "period",
        F.struct(F.transform("b", lambda x: F.struct(x["metric"].alias("metric"), x["title"].alias("title"), x["text"].alias("text"))).alias("bullets")).alias("doc"),
    )
    docs = per_period.groupBy("market").agg(F.map_from_entries(F.collect_list(F.struct("period", "doc"))).alias("m"))
    return docs.select("market", F.to_json("m").alias("doc"))
