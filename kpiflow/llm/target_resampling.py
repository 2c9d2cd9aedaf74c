"""Draw documents that resemble a target collection, by importance resampling.

Each word, and each short run of words if wanted, falls into one of a fixed
number of buckets. A bucket gains where the target holds more of it than the
documents do. A document's weight is the mean gain of its features; Gumbel noise
on the weights turns "take the highest" into a random draw by weight.

Features of many texts are found at once: the texts are joined with a separator
that is part of no word, one pass of a regular expression finds all words, and
their places say which text each belongs to, so that no run spans two texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import stored, text_blocks

#: Words of a lower-cased text: runs of digits, ASCII letters and all characters beyond ASCII.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"


def run_buckets(texts: list[bytes], longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every feature, ordered by text, and the number of words of each text."""
    joined = SEPARATOR.join(texts).lower()
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    spans = np.fromiter((m.span() for m in WORDS.finditer(joined)), np.dtype((np.int64, 2)))
    text_of = np.searchsorted(starts, spans[:, 0], side="right") - 1
    found, owners = [], []
    for run in range(1, min(longest_run, len(spans)) + 1):
        within = text_of[run - 1 :] == text_of[: len(text_of) - run + 1]
        first, last = spans[: len(spans) - run + 1, 0][within], spans[run - 1 :, 1][within]
        bounds = zip(memoryview(np.ascontiguousarray(first)), memoryview(np.ascontiguousarray(last)), strict=True)
        if run == 1:
            codes = (zlib.crc32(joined[a:b]) for a, b in bounds)
        else:
            codes = (zlib.crc32(b" ".join(WORDS.findall(joined, a, b))) for a, b in bounds)
        found.append(np.fromiter(codes, np.uint32, len(first)) % np.uint32(buckets))
        owners.append(text_of[: len(text_of) - run + 1][within])
    n_words = np.bincount(text_of, minlength=len(texts))
    if not found:
        return np.empty(0, np.uint32), np.empty(0, np.int64), n_words
    feature, owner = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return feature[order], owner[order], n_words


def features(texts: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``features`` (bucket numbers, packed) for a table of ``id`` and ``text``."""
    packed = _packed(buckets)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_blocks(batch):
                found, owner, n_words = run_buckets(rows["text"].tolist(), longest_run, buckets)
                n = np.bincount(owner, minlength=len(rows))
                ends = np.cumsum(n)
                found = found.astype(packed)
                each = [found[a:b].tobytes() for a, b in zip(ends - n, ends, strict=True)]
                yield pd.DataFrame({"id": rows["id"], "n_words": n_words, "n_features": n, "features": each})

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.select("id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).mapInPandas(
        find, f"id {id_type}, n_words long, n_features long, features binary"
    )


def _packed(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def bucket_counts(found: DataFrame, buckets: int) -> list[int]:
    """How many features of all rows fall into each bucket; at most one number per bucket reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["features"]), _packed(buckets)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = [0] * buckets
    for row in found.select("features").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(raw: list[int], target: list[int]) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    all_raw, all_target, n = sum(raw), sum(target), len(raw)
    ratios = [(t + 1) * (all_raw + n) / ((s + 1) * (all_target + n)) for s, t in zip(raw, target, strict=True)]
    return np.floor(1000 * np.log(ratios)).astype(np.int64)


def _noise(seed: int, key: Column) -> Column:
    """Gumbel noise, a thousandfold and rounded down, from a hash of the seed and a row's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest_run: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``target`` is a table with a column ``text``. Of the documents with at least
    ``min_words`` words, ``percent`` in a hundred are drawn: those with the highest
    scores, ties to the smaller id, numbered from 1 in ``rank``. All others have a
    null rank. Null texts are empty; a text without words weighs 0. Rows with
    equal ids get the same noise; null ids count as one id, after all others.
    """
    found = stored(features(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), longest_run, buckets), "run-features")
    wanted = features(target.select(F.lit(0).alias("id"), "text"), longest_run, buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets)))

    def mean_gain(packed: pd.Series) -> pd.Series:
        sums = ((gains.value[np.frombuffer(p, _packed(buckets))].sum(), len(p) // np.dtype(_packed(buckets)).itemsize) for p in packed)
        return pd.Series([int(total) // n if n else 0 for total, n in sums], dtype="int64")

    weighed = found.select("id", "n_words", "n_features", F.pandas_udf(mean_gain, "long")("features").alias("weight"))
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(seed, F.col("id"))), "resampling-scores")
    return _with_ranks(scored, F.col("n_words") >= min_words, percent)


def _with_ranks(scored: DataFrame, may_be_drawn: Column, percent: int) -> DataFrame:
    """Number the highest scores without sorting all rows in one place.

    Scores are whole numbers in a range that the logarithms of counts and of the
    noise bound, so there are some ten thousand different ones however many rows
    there are. How many rows lie above each is a small table; rows are only
    numbered among those with an equal score.
    """
    levels = scored.where(may_be_drawn).groupBy("score").agg(F.count("*").alias("n"))
    downward = Window.orderBy(F.desc("score"))
    levels = stored(levels.select("score", (F.sum("n").over(downward) - F.col("n")).alias("above"), "n"), "score-levels")
    drawn = (levels.agg(F.sum("n")).first()[0] or 0) * percent // 100
    placed = scored.join(levels.select("score", "above"), "score", "left").withColumn("in_reach", may_be_drawn & (F.col("above") < drawn))
    placed = placed.select(*scored.columns, "above", F.coalesce("in_reach", F.lit(False)).alias("in_reach"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("id")))
    high = placed.where("in_reach").select(*scored.columns, place.alias("rank"))
    high = high.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return high.unionByName(placed.where("not in_reach").select(*scored.columns, F.lit(None).cast("long").alias("rank")))
