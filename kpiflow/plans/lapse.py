"""Which active players are about to stop playing.

A logistic regression learns from earlier cut-off dates, each far enough back for
its outcome to be known on the report date. For every cut-off, a player's habits
up to that day are described in the same way, in one pass over the activity. A
player has lapsed who has no real-money day in the 30 days after the cut-off.

The latest outcomes then correct the scores: what remains of the model is the
order of the players, and each score is moved by the same amount on the log-odds
scale until their mean equals the share that lapsed after the last known cut-off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.operators.measures import player_days
from kpiflow.sources.sinks import materialize
from kpiflow.sources.tables import scan_activity_window

#: Days after a cut-off without a real-money day that make a lapse; also how recently a scored player was active.
HORIZON = 30
#: Days of history that describe a player.
HISTORY = 90
#: Earlier cut-offs to learn from, HORIZON days apart.
PAST_CUTOFFS = 4
NOTHING_KNOWN = 0.5
#: Scores are rounded to this many digits, so that the order in which Spark adds rows up changes none.
DIGITS = 4


def player_habits(days: DataFrame, tenure: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """A row for each cut-off and player active in the HORIZON days up to it, with features and outcome.

    ``cutoffs`` has a few rows (``cutoff``). Features use rows up to the cut-off only;
    ``lapsed`` uses the rows after it.
    """
    age = F.datediff("cutoff", "date")
    near = days.join(F.broadcast(cutoffs), age.between(-HORIZON, HISTORY - 1)).withColumn("age", F.datediff("cutoff", "date"))
    played, before = F.col("has_rmp") == 1, F.col("age") >= 0

    def played_days(n: int) -> Column:
        return F.sum(F.when(played & before & (F.col("age") < n), 1).otherwise(0)).cast("double")

    def amount(c: str, n: int) -> Column:
        total = F.sum(F.when(before & (F.col("age") < n), F.col(c))).cast("double")
        return F.signum(F.coalesce(total, F.lit(0.0))) * F.log1p(F.abs(F.coalesce(total, F.lit(0.0))))

    last, first = (f(F.when(played & before, F.col("age"))).cast("double") for f in (F.min, F.max))
    features = {
        "recency": F.log1p(last),
        "known_for": F.log1p(first),
        **{f"played_{n}": F.log1p(played_days(n)) for n in (7, 14, 30, 90)},
        "trend": played_days(15) - (played_days(30) - played_days(15)),
        **{f"{c}_{n}": amount(c, n) for c in ("deposits", "stake", "ngr") for n in (30, 90)},
    }
    habits = near.groupBy("cutoff", "party_id").agg(
        *(c.alias(name) for name, c in features.items()),
        last.alias("last_age"),
        F.max(F.when(played & ~before, 1).otherwise(0)).alias("came_back"),
    )
    months = (
        tenure.join(F.broadcast(cutoffs), F.datediff("cutoff", "activity_date").between(0, HISTORY - 1))
        .groupBy("cutoff", "party_id")
        .agg(F.max("ftd_since_months").alias("months"))
    )
    active = habits.where(F.col("last_age") < HORIZON).join(months, ["cutoff", "party_id"], "left")
    known = F.coalesce(F.greatest("months", F.lit(0)), F.lit(0))
    return active.select(
        "cutoff", "party_id", *features, F.log1p(known).alias("tenure"), (F.col("months") >= 0).cast("double").alias("has_tenure"),
        (F.col("came_back") == 0).alias("lapsed"),
    ).fillna(0.0)


def lapse_risk(spark: SparkSession, activity: DataFrame, tenure: DataFrame, as_of: dt.date) -> DataFrame:
    """``party_id``, ``score`` and ``lapsed`` of the players active in the 30 days up to ``as_of``.

    ``score`` is the estimated probability of a lapse and rests on rows up to
    ``as_of`` only. ``lapsed`` is the real outcome, null while it is not known yet.
    """
    dates = [as_of - dt.timedelta(days=HORIZON * n) for n in range(PAST_CUTOFFS + 1)]
    cutoffs = spark.createDataFrame([(d,) for d in dates], "cutoff date")
    days = player_days(scan_activity_window(activity, dates[-1] - dt.timedelta(days=HISTORY), as_of + dt.timedelta(days=HORIZON)))
    habits = materialize(player_habits(days, tenure, cutoffs))
    names = [c for c in habits.columns if c not in ("cutoff", "party_id", "lapsed")]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(habits).withColumn("label", F.col("lapsed").cast("double"))
    past, current = rows.where(F.col("cutoff") < F.lit(as_of)), rows.where(F.col("cutoff") == F.lit(as_of))
    recent, outcomes = past.where(F.col("cutoff") == F.lit(dates[1])).agg(F.avg("label")).first()[0], past.agg(F.countDistinct("label")).first()[0]
    if outcomes == 2:
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(past)
        raw = model.transform(current).withColumn("score", vector_to_array("probability")[1])
        scored = materialize(raw.select("party_id", "score", "lapsed"))
        scored = scored.withColumn("score", _moved(F.col("score"), _shift(scored, recent)))
    else:  # all players did the same, or there is no earlier cut-off
        scored = current.select("party_id", F.lit(NOTHING_KNOWN if recent is None else float(recent)).alias("score"), "lapsed")
    scored = scored.withColumn("score", F.round("score", DIGITS))
    is_known = activity.agg(F.max("activity_date")).first()[0] >= as_of + dt.timedelta(days=HORIZON) if not scored.isEmpty() else False
    return scored.withColumn("lapsed", F.when(F.lit(is_known), F.col("lapsed")))


def _moved(score: Column, shift: float) -> Column:
    odds = F.least(F.greatest(score, F.lit(1e-9)), F.lit(1 - 1e-9))
    return 1 / (1 + (1 - odds) / odds * F.exp(F.lit(-shift)))


def _shift(scored: DataFrame, share: float | None) -> float:
    """The move on the log-odds scale that gives the scores this mean, by halving an interval on a histogram."""
    if share is None or not 0 < share < 1:
        return 0.0
    bins = scored.groupBy(F.round("score", 3).alias("score")).count().collect()  # a thousand rows at most
    total = sum(b["count"] for b in bins)
    low, high = -10.0, 10.0
    for _ in range(40):
        middle = (low + high) / 2
        mean = sum(b["count"] * _probability(b["score"], middle) for b in bins) / total if total else share
        low, high = (middle, high) if mean < share else (low, middle)
    return (low + high) / 2


def _probability(score: float, shift: float) -> float:
    odds = min(max(score, 1e-9), 1 - 1e-9)
    return 1 / (1 + (1 - odds) / odds * 2.718281828459045**-shift)
