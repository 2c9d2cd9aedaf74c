"""Quality classifier by importance resampling.

Two generative models over hashed n-grams, one of good documents and one of the
raw corpus, give each document a weight: how much likelier the good model makes
it. Documents are then drawn by these weights without repeats, as many as the
labels say are good. Adding Gumbel noise to the log weights and taking the
largest does the drawing in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

BUCKETS = 1 << 16
#: Stands for a word that repeats the one before it.
SAME = np.uint64(1)
#: Characters are hashed in blocks of so many bytes, which bounds the memory of a very long text.
BLOCK = 1 << 20
#: Kind of each byte: 0 white space, 2 ASCII marks, 1 all others.
KINDS = np.array([0 if chr(b).isspace() and b < 128 else 1 if b > 127 or chr(b).isalnum() or b == 95 else 2 for b in range(256)], np.uint8)
#: An odd factor that spreads a hash over its upper bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
with np.errstate(over="ignore"):
    VALUES = np.where(KINDS > 0, (np.arange(256, dtype=np.uint64) + np.uint64(1)) * SPREAD, np.uint64(0))
    #: What a byte's value is multiplied by, by its place in the token; starts over after 1024.
    FACTORS = np.cumprod(np.full(1024, 0x100000001B3, np.uint64))


def token_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash for each word and each run of marks, in order.

    A token on the border of two blocks counts as two.
    """
    found = []
    for start in range(0, len(data), BLOCK):
        block = np.frombuffer(data, np.uint8, min(BLOCK, len(data) - start), start)
        kinds = KINDS[block]
        starts = np.flatnonzero((kinds != np.append(np.uint8(0), kinds[:-1])) & (kinds > 0))
        if len(starts):
            places = np.arange(starts[0], len(block)) - np.repeat(starts, np.diff(starts, append=len(block)))
            values = VALUES[block[starts[0] :]] * FACTORS[places & 1023]
            found.append(np.add.reduceat(values, starts - starts[0]))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def features(text: str | None) -> np.ndarray:
    """Buckets of all words, runs of marks, and pairs of neighbours of a text."""
    one = token_hashes((text or "").lower().encode())
    two = np.where(one[:-1] == one[1:], SAME, (one[:-1] ^ (one[:-1] >> np.uint64(31))) * SPREAD + one[1:])
    both = np.concatenate([one, two])
    return (((both ^ (both >> np.uint64(32))) * SPREAD) >> np.uint64(48)).astype(np.int64)


def fit(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log ratio of each bucket's probability in good documents to that in all ``docs``.

    ``good`` holds the ids (``id``) of good documents; it is sent to all
    executors, so the caller bounds it. All documents are counted, in one pass.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, is_good in zip(batch["text"], batch["good"], strict=True):
                found = features(text)
                np.add.at(raw, found, 1)
                if is_good:
                    np.add.at(target, found, 1)
        used = np.flatnonzero(raw)
        yield pd.DataFrame({"bucket": used, "raw": raw[used], "target": target[used]})

    marked = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")).join(
        F.broadcast(good.select("id", F.lit(True).alias("good")).distinct()), F.col("doc") == F.col("id"), "left"
    )
    counts = (
        marked.select("text", F.coalesce("good", F.lit(False)).alias("good"))
        .mapInPandas(count, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    both = np.zeros((2, BUCKETS))
    both[:, counts["bucket"]] = counts["raw"], counts["target"]
    raw, target = (both + 1) / (both.sum(axis=1, keepdims=True) + BUCKETS)
    return np.log(target / raw)


def score(docs: DataFrame, ratios: np.ndarray, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``log_weight`` and ``drawn_by`` (the weight with its Gumbel noise) of every document."""
    sent = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([float(sent.value[features(t)].sum()) for t in texts], dtype=float)

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 12) + 0.5) / float(1 << 52)
    return (
        docs.select(F.col(id_col).alias("id"), F.pandas_udf(weigh, "double")(F.col(text_col).cast("string")).alias("log_weight"))
        .withColumn("drawn_by", F.col("log_weight") - F.log(-F.log(uniform)))
    )


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a column, found by ever finer histograms."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf")
    values, above = rows.select(F.col(column).alias("x")), 0
    while True:
        width = (high - low) / 4096
        if low + width <= low:
            return low
        bins = values.where(F.col("x").between(low, high)).groupBy(F.least(F.floor((F.col("x") - low) / width), F.lit(4095)).alias("bin"))
        for row in sorted(bins.agg(F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect(), reverse=True):
            low, high = row["low"], row["high"]
            if above + row["n"] >= k:
                break
            above += row["n"]
        if low == high or above + row["n"] == k:
            return low


def classify(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 50_000,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id``, ``log_weight``, ``drawn_by`` and ``kept`` of every document.

    ``labels`` has ``id`` and ``good`` (0 or 1). The good model is fitted on at
    most ``max_labels`` labelled documents, chosen by a hash of their ids; the raw
    model counts all documents. The share of good ones among the labels sets how
    many documents are kept. Rows with equal ids get the same noise. Documents
    without text weigh nothing either way. Without any label all are kept.
    """
    known = docs.select(F.col(id_col).alias("id")).distinct().join(labels.where("good is not null").select("id", "good"), "id")
    sample = stored(known.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(max_labels), "labelled")
    n, n_good = sample.agg(F.count("*"), F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0))).first()
    ratios = fit(docs, sample.where("good = 1"), id_col, text_col) if n_good else np.zeros(BUCKETS)
    scored = stored(score(docs, ratios, seed, id_col, text_col), "document-weights")
    least = kth_largest(scored, "drawn_by", round(scored.count() * n_good / n)) if n else float("-inf")
    return scored.withColumn("kept", F.col("drawn_by") >= least)
