"""Remove lines that many documents share.

Two Bloom filters find the candidates: each task notes the hashes of its lines
in a "seen" filter and, on a second sight, in a "seen again" filter. Merged over
all tasks, the second filter covers every line that stands in two documents or
more. Only lines found in it are shuffled, to be counted exactly; the filters
can let a few more lines through to that count but never lose one. Their size
follows the number of different lines. Where that would pass a bound, the lines
are dealt by hash into several parts, each filtered in a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import stored, unused_name

#: What is stripped from both ends of a line before lines are compared.
BLANKS = b" \t\n\x0b\x0c\r"
#: A filter travels in slices of this many bytes.
SLICE = 1 << 16
#: Bits of filter for each different line. At most one line in six that stands alone is then let through,
#: (1 - exp(-2 / 4)) ** 2 of them; with more bits, added passes would cost more than they save.
BITS_PER_LINE = 4


def line_keys(text: str | None) -> list[bytes]:
    """What each line of a text is compared by: stripped, and with A-Z lower-cased."""
    return [line.strip(BLANKS) for line in (text or "").encode().lower().split(b"\n")]


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars <= 1 or len(key.decode()) >= min_chars)


def filter_size(n_lines: int, max_bits: int) -> tuple[int, int]:
    """Bits of a filter, a power of two, and the number of parts for so many different lines.

    The number is odd, so that the part of a hash says nothing about its places.
    """
    wanted = max(BITS_PER_LINE * n_lines, 8 * SLICE)
    bits = min(1 << (wanted - 1).bit_length(), max_bits)
    return bits, -(-wanted // bits) | 1


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64, len(keys))


def _places(h: np.ndarray, filter_bits: int) -> np.ndarray:
    """Two places in a filter for each hash."""
    return np.stack([h & np.uint64(filter_bits - 1), (h >> np.uint64(32)) & np.uint64(filter_bits - 1)])


def _mark(seen: np.ndarray, again: np.ndarray, places: np.ndarray) -> None:
    """Note the lines of one document, each once."""
    byte, bit = places >> np.uint64(3), np.left_shift(1, places & np.uint64(7)).astype(np.uint8)
    old = ((seen[byte] & bit) != 0).all(axis=0)
    np.bitwise_or.at(again, byte[:, old], bit[:, old])
    np.bitwise_or.at(seen, byte, bit)


def repeated_lines_filter(texts: DataFrame, filter_bits: int, min_chars: int, part: int = 0, parts: int = 1) -> bytes:
    """The "seen again" filter of a one-column table of texts, for the lines of one part.

    A task sends only the slices in which it set a bit. Slices are merged in
    parallel, one pair of arrays each, and come to the driver at the filter's
    fixed size.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, again = np.zeros(filter_bits // 8, np.uint8), np.zeros(filter_bits // 8, np.uint8)
        for batch in batches:
            for text in batch.iloc[:, 0]:
                if keys := [k for k in set(line_keys(text)) if _long_enough(k, min_chars)]:
                    h = _hashes(keys)
                    _mark(seen, again, _places(h[h % np.uint64(parts) == part], filter_bits))
        used = np.flatnonzero(seen.reshape(-1, SLICE).any(axis=1))
        for n in used:
            at = slice(n * SLICE, (n + 1) * SLICE)
            yield pd.DataFrame({"n": [n], "seen": [seen[at].tobytes()], "again": [again[at].tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for n, *both in batch.itertuples(index=False):
                seen, again = (np.frombuffer(x, np.uint8) for x in both)
                if n not in merged:
                    merged[n] = [seen.copy(), again.copy()]
                else:
                    merged[n][1] |= again | (merged[n][0] & seen)
                    merged[n][0] |= seen
        for n, (_, again) in merged.items():
            yield pd.DataFrame({"n": [n], "again": [again.tobytes()]})

    slices = texts.mapInPandas(scan, "n int, seen binary, again binary").repartition("n").mapInPandas(merge, "n int, again binary")
    whole = np.zeros(filter_bits // 8, np.uint8)
    for row in slices.collect():
        whole[row["n"] * SLICE : (row["n"] + 1) * SLICE] = np.frombuffer(row["again"], np.uint8)
    return whole.tobytes()


def suspected_lines(docs: DataFrame, filter_bits: int, min_chars: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``line`` and first ``place`` of all lines that several documents share, and of a few others."""
    lines = docs.select(F.explode(F.split(docs[text_col].cast("string"), "\n")).alias("line"))
    bits, parts = filter_size(lines.agg(F.approx_count_distinct("line")).first()[0], filter_bits)
    return reduce(DataFrame.unionAll, [_suspected_part(docs, bits, min_chars, id_col, text_col, part, parts) for part in range(parts)])


def _suspected_part(docs: DataFrame, filter_bits: int, min_chars: int, id_col: str, text_col: str, part: int, parts: int) -> DataFrame:
    again = docs.sparkSession.sparkContext.broadcast(repeated_lines_filter(docs.select(text_col), filter_bits, min_chars, part, parts))

    def suspects(texts: pd.Series) -> pd.DataFrame:
        bits, found = np.frombuffer(again.value, np.uint8), []
        for text in texts:
            first = {k: n for n, k in reversed(list(enumerate(line_keys(text)))) if _long_enough(k, min_chars)}
            h = _hashes(list(first))
            places = _places(h, filter_bits)
            hit = (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).all(axis=0) & (h % np.uint64(parts) == part)
            lines = [k for k, suspected in zip(first, hit, strict=True) if suspected]
            found.append((lines, [first[k] for k in lines]))
        return pd.DataFrame(found, columns=["line", "place"])

    suspected = F.pandas_udf(suspects, "line array<binary>, place array<int>")(F.col(text_col).cast("string"))
    found = docs.select(F.col(id_col).alias("doc"), suspected.alias("found"))
    seen = stored(found.select("doc", F.inline(F.arrays_zip("found.line", "found.place"))), "suspected-lines")
    again.unpersist()
    return seen


def drop_common_lines(
    docs: DataFrame,
    min_docs: int = 10,
    keep_first: bool = False,
    min_chars: int = 1,
    filter_bits: int = 1 << 29,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` without the lines that stand in ``min_docs`` documents or more.

    Returns the columns of ``docs`` with the new text, then ``n_lines`` and
    ``n_dropped`` (with an underscore added where ``docs`` has such a column). With ``keep_first``, the first line of each kind stays, by id
    and place. Lines are compared by ``line_keys``; those shorter than
    ``min_chars`` code points stay. Every row counts as a document, so a repeated
    row counts again; rows that share an id lose the same lines. A null or empty
    text is one empty line and comes back empty.

    ``filter_bits`` (a power of two) bounds a filter: 64 MB unless told otherwise,
    of which a task holds two. That is enough for 134 million different lines;
    more take several passes over the texts.
    """
    seen = suspected_lines(docs, filter_bits, min_chars, id_col, text_col)
    common = seen.groupBy("line").agg(F.count("*").alias("n"), F.min(F.struct("doc", "place")).alias("first")).where(F.col("n") >= min_docs)
    common = stored(common.select("line", "first"), "common-lines")  # so that Spark can split the join at a very common line
    stays = F.when(F.lit(keep_first) & F.col("first").eqNullSafe(F.struct("doc", "place")), F.col("place"))
    drops = (
        seen.join(common, "line")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("line", stays.alias("stays"))).alias("drops"))
    )
    joined = docs.join(drops, docs[id_col].eqNullSafe(drops["doc"]), "left")
    done = unused_name(docs, "rewritten")
    lines, places = F.col("drops.line"), F.col("drops.stays")
    others = [docs[c] for c in docs.columns]
    joined = joined.select(*others, _rewritten(docs[text_col].cast("string"), lines, places).alias(done))
    kept = [F.col(f"{done}.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*kept, *(F.col(f"{done}.{c}").alias(unused_name(docs, c)) for c in ("n_lines", "n_dropped")))


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]))
def _rewritten(texts: pd.Series, drops: pd.Series, stays: pd.Series) -> pd.DataFrame:
    """Texts without their dropped lines; a line that ``stays`` does so at that place only."""
    rows = []
    for text, gone, kept_at in zip(texts, drops, stays, strict=True):
        lines = (text or "").split("\n")
        kept = lines
        if gone is not None:
            place = dict(zip(map(bytes, gone), kept_at, strict=True))
            kept = [line for n, (line, key) in enumerate(zip(lines, line_keys(text), strict=True)) if key not in place or place[key] == n]
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])
