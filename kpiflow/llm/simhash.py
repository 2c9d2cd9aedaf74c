"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it. Documents whose fingerprints differ in few bits are linked.

The search compares no pairs. Fingerprints are split into segments, and each
fingerprint enters its small Hamming balls, one per segment, into an index: the
codes reached by changing one bit of that segment while the others stay. Two
fingerprints at most two bits apart always share such a code, and those that
share one are at most two bits apart. So all fingerprints at a code are linked
to the smallest there, and a group of thousands of near copies gives as many
links, not their square.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WORD, stored
from .components import connected_components

SEGMENTS = 4
WORDS = re.compile(WORD.encode())
#: Shingles whose hashes are held as bits at a time.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over the XXH64 (seed 42) of all word shingles; 0 for a text without words."""
    words = WORDS.findall((text or "").encode().lower())
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], 42) for a, b in zip(starts[:n], ends[min(shingle, len(words)) - 1 :], strict=True)]
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        block = np.array(hashes[i : i + BLOCK], ">u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (its 64 bits as a long) of every document."""

    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    code = F.pandas_udf(of_texts, "long")
    return docs.select(F.col(id_col).alias("id"), code(F.col(text_col).cast("string")).alias("fingerprint"))


def _balls(fingerprint: str, max_distance: int) -> F.Column:
    """The codes of a fingerprint's balls: itself and, from two bits on, each code with one bit changed."""
    changed = [F.col(fingerprint).bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63))) for bit in range(64)]
    width = 64 // SEGMENTS
    segments = [F.array(*changed[n * width : (n + 1) * width]) for n in range(SEGMENTS)]
    return F.concat(F.array(fingerprint), *segments) if max_distance else F.array(fingerprint)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that links of at most ``max_distance``
    (0 or 2) differing bits reach, the document's own included. Texts without
    words have fingerprint 0 and are linked like others. Rows with equal ids
    share their component's id; a null id is never the smallest unless
    all ids of its component are null.
    """
    if max_distance not in (0, 2):
        raise ValueError("max_distance is 0 or 2")
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    codes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    if not max_distance:
        return prints.join(codes.withColumnRenamed("least_id", "component_id"), "fingerprint").select("id", "fingerprint", "component_id")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = codes.select("fingerprint").repartition(tasks, "fingerprint")  # each row becomes 65
    entries = spread.select("fingerprint", F.explode(_balls("fingerprint", max_distance)).alias("code"))
    heads = entries.groupBy("code").agg(F.min("fingerprint").alias("head"), F.max("fingerprint").alias("last")).where("head != last")
    # Spark sizes the codes as it does the fingerprints that they come from, 65 times too small, and would broadcast them.
    links = (
        entries.hint("merge").join(heads.select("code", "head"), "code")
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("head"))) <= max_distance)
        .select(F.col("fingerprint").alias("a"), F.col("head").alias("b"))
    )
    groups = connected_components(links)
    least = (
        groups.join(codes, F.col("node") == F.col("fingerprint"))
        .groupBy("component")
        .agg(F.min("least_id").alias("smallest"))
    )
    linked = groups.join(least, "component").select("node", "smallest")
    named = codes.join(linked, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", F.coalesce("smallest", "least_id").alias("component_id"))
    named = stored(named, "fingerprint-groups")  # so that Spark can split the join at a very common fingerprint
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id.

    If several rows have that id, or all ids of a group are null, one of them stays.
    """
    found = near_duplicates(docs, shingle, max_distance, id_col, text_col)
    heads = found.where(F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("head")).distinct()
    kept = docs.join(heads, docs[id_col].eqNullSafe(heads["head"]), "left_semi")
    return kept.dropDuplicates([id_col])
