"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated up to a
limit. A copy's virtual finish time is the source's words served up to its end
divided by the source's target; serving copies in order of finish time keeps
every source at its weight all along, and the mix ends when the total budget is
used up. The order is a global sort by range, so the mix can be read as a
training order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .common import WORD, stored, text_or_empty

#: Parts that a source's shuffled order, and the whole mix, are summed up in.
SHUFFLE_PARTS = 4096
TIME_PARTS = 1 << 16


@dataclass(frozen=True)
class Source:
    name: str | None
    size: int
    weight: int


def targets(sources: Sequence[Source], budget: int, repeats: int) -> dict[str | None, float]:
    """Words wanted of each source: the budget shared by weight, ``repeats`` times its size at most.

    What a source can't give is shared again by weight among the rest, until
    none is above its limit.
    """
    full: set[str | None] = set()
    while True:
        free = [s for s in sources if s.name not in full]
        left = budget - sum(repeats * s.size for s in sources if s.name in full)
        weight = sum(s.weight for s in free)
        share = {s.name: Fraction(left * s.weight, weight) for s in free}
        over = {s.name for s in free if share[s.name] > repeats * s.size}
        if not over:
            return {s.name: float(share.get(s.name, repeats * s.size)) for s in sources}
        full |= over


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id``, ``source`` and ``size`` in words of every document; a null text has size 0."""
    size = F.regexp_count(text_or_empty(F.col(text_col)), F.lit(WORD)).cast("long")
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))


def mix(sizes: DataFrame, weights: Sequence[int], repeats: int = 3, share: float = 1.0, seed: int = 42) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has ``id``, ``source`` and ``size``. Sources take ``weights`` in
    code point order of their names (null last), starting over when there are
    more sources than weights; the budget is ``share`` of all words. Returns the
    rows of ``sizes``, in global order of the first copy's ``finish_time``, with
    ``source_size``, ``target`` and ``copies``.

    A source's words differ from its target by about one document. The same
    input gives the same mix. Rows with equal ids and sizes are told apart only
    by their order, so they may swap copies. Documents without words are taken
    once. The table of sources, one short row each, passes through the driver:
    it is the mix's list of weights.
    """
    spark = sizes.sparkSession
    sizes = stored(sizes, "mixing-sizes")
    totals = [(r["source"], r["size"]) for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    totals.sort(key=lambda x: (x[0] is None, x[0] or ""))
    sources = [Source(name, size, weights[i % len(weights)]) for i, (name, size) in enumerate(totals)]
    budget = int(share * sum(s.size for s in sources))
    wanted = targets(sources, budget, repeats) if sources else {}
    schema = T.StructType([T.StructField("source_name", T.StringType()), T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType())])
    table = spark.createDataFrame([(s.name, s.size, wanted[s.name]) for s in sources], schema)
    key = F.xxhash64(F.lit(seed), "id", "size")
    rows = (
        sizes.join(F.broadcast(table), sizes["source"].eqNullSafe(table["source_name"]))
        .drop("source_name")
        .withColumns({"key": key, "part": F.pmod(F.shiftrightunsigned(key, 40), F.lit(SHUFFLE_PARTS)).cast("int")})
    )
    # Words before each document in its source's order: those of earlier parts, then those within its part.
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("source", "part")
        .agg(F.sum("size").alias("part_size"))
        .select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("source", "part").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    served = (
        rows.withColumn("within", F.sum("size").over(within))
        .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .withColumn("served", F.col("before") + F.col("within"))
    )
    finish = lambda copy: F.coalesce(F.try_divide(F.col("served") + copy * F.col("source_size"), F.col("target")), F.lit(0.0))
    timed = served.select("id", "source", "size", "source_size", "target", finish(F.lit(0)).alias("finish_time"))
    timed = stored(timed.repartitionByRange("finish_time", "id").sortWithinPartitions("finish_time", "id"), "mixing-order")
    end = _end_of_budget(timed, budget, repeats)
    lap = F.col("source_size") / F.col("target")
    copies = sum((F.when(F.coalesce(F.col("finish_time") + F.lit(n) * lap, F.lit(0.0)) <= end, 1).otherwise(0) for n in range(repeats)), F.lit(0))
    once = (F.col("size") == 0) | (F.col("target") == 0)
    return timed.withColumn("copies", F.when(once, F.least(F.lit(1), F.lit(repeats))).otherwise(copies))


def _end_of_budget(timed: DataFrame, budget: int, repeats: int) -> float:
    """Finish time of the last copy that the budget pays for."""
    lap = F.col("source_size") / F.col("target")
    served = (
        timed.where("size > 0 and target > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .select("size", (F.col("finish_time") + F.col("copy") * lap).alias("time"))
        .where(F.col("time") <= 2)  # the budget ends near time 1
        .withColumn("part", F.floor(F.col("time") * TIME_PARTS / 2).cast("int"))
    )
    used, last = 0, None
    for part in served.groupBy("part").agg(F.sum("size").alias("size")).orderBy("part").collect():
        last = part["part"]
        if used + part["size"] > budget:
            break
        used += part["size"]
    if last is None:
        return 1.0
    order = Window.partitionBy("part").orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    end = served.where(F.col("part") == last).withColumn("used", F.sum("size").over(order) + used).where(F.col("used") <= budget).agg(F.max("time")).first()[0]
    return end if end is not None else last * 2 / TIME_PARTS
