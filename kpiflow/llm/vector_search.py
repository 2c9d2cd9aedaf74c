"""Exact nearest vectors by inner product, with pivots to skip candidates.

Distances from every vector to a set of pivots are computed once. By the
triangle inequality they bound a query's distance to a candidate from below,
and so their inner product from above. A query takes candidates in the order of
these bounds and stops when no bound left can reach its list of best scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import new_folder, stored

#: Candidates that a query scores before it looks at the next bound.
STEP = 256
HITS = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v``, the components times ``scale`` rounded down to whole numbers.

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    ok = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    return vectors.where(F.col(vector_col).isNotNull() & ok).select(F.col(id_col).cast("long").alias("id"), whole.alias("v"))


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one matrix, shorter ones filled up with zeros."""
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows; by floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if largest < 2**53 else a @ b.T


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    x, pivots = x.astype(np.float64), pivots.astype(np.float64)
    return np.sqrt(np.maximum((x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T, 0))


def best_of_block(queries: tuple, ids: np.ndarray, block: np.ndarray, pivots: np.ndarray, k: int) -> Iterator[tuple]:
    """(query, id, score) of each query's ``k`` best rows of a block, ties to smaller ids."""
    query_ids, query_rows, query_norms, query_pivots = queries
    norms, to_pivots = (block.astype(np.float64) ** 2).sum(1), _distances(block, pivots)
    for q, row, norm, to in zip(query_ids, query_rows, query_norms, query_pivots, strict=True):
        apart = np.abs(to_pivots - to).max(axis=1)
        bound = (norm + norms - apart**2) / 2
        bound += 1e-6 * (norm + norms) + 1  # no rounding may lower a bound
        order = np.argsort(-bound)
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        step, done = STEP, 0
        while done < len(order) and not (len(best) == k and bound[order[done]] < best[-1]):
            take = order[done : done + step]
            take = take[ids[take] != q]
            best_ids, best = np.append(best_ids, ids[take]), np.append(best, scores(row[None], block[take])[0])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            done, step = done + step, 2 * step
        yield from ((q, i, s) for i, s in zip(best_ids.tolist(), best.tolist(), strict=True))


def nearest(
    vectors: DataFrame,
    is_query: F.Column,
    k: int = 10,
    scale: int = 1024,
    n_pivots: int = 32,
    queries_at_once: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Queries are the rows of ``vectors`` that ``is_query`` names; every other row is
    a candidate for them. Scores are inner products of components times
    ``scale``, rounded down; ties go to the smaller id. Rows with a null id or an
    unusable vector take no part, and a repeated id counts with each of its rows.

    Queries go out in blocks of ``queries_at_once``, one pass over the vectors
    for each, so the size of what is sent to executors is fixed.
    """
    spark = vectors.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    usable = whole_vectors(vectors.where(F.col(id_col).isNotNull()), scale, id_col, vector_col)
    rows = stored(usable.repartition(tasks, "id"), "whole-vectors")
    asked = rows.where(is_query)
    width = rows.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    pivots = matrix(pd.Series([r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(n_pivots).collect()]), width)
    n_queries = asked.select("id").distinct().count()
    parts = -(-n_queries // queries_at_once) or 1
    found = new_folder(spark, "near-vectors")
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toPandas().drop_duplicates("id")
        q = matrix(block["v"], width)
        sent = spark.sparkContext.broadcast((block["id"].to_numpy(), q, (q.astype(np.float64) ** 2).sum(1), _distances(q, pivots)))

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                best = best_of_block(sent.value, batch["id"].to_numpy(), matrix(batch["v"], width), pivots, k)
                yield pd.DataFrame(best, columns=["query_id", "vec_id", "score"])

        rows.mapInPandas(search, HITS).write.mode("append").parquet(found)
        sent.unpersist()
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    return (
        spark.read.schema(HITS).parquet(found)
        .groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("rank", "hit"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.s")).alias("score"))
    )
