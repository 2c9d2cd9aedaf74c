"""Pack documents into token sequences of a fixed capacity.

Only the lengths decide what goes together, and there are no more of them than
the capacity. So packing is planned on the count of pieces of each length: two
pieces above a third of the capacity at most fit in a sequence, and these are
matched greedily, the largest with the largest that fits. Smaller ones then go
to the tightest gap. The plan says where the n-th piece of each length goes;
Spark numbers the pieces and looks their places up.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import stored
from .tokens import encoder

#: Pieces of one length are numbered in this many parts side by side.
PARTS = 1024


class Slots(NamedTuple):
    """``n`` pieces of a length, from number ``first`` on: one in each sequence from ``sequence`` on, at ``offset``."""

    length: int
    first: int
    n: int
    sequence: int
    offset: int


class Gap(NamedTuple):
    """``n`` sequences from ``sequence`` on with ``size`` tokens free."""

    size: int
    sequence: int
    n: int


def plan(counts: Mapping[int, int], capacity: int) -> list[Slots]:
    """Places for so many pieces of each length."""
    slots: list[Slots] = []
    placed: Counter[int] = Counter()
    sequences = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        slots.append(Slots(length, placed[length], n, sequence, offset))
        placed[length] += n

    gaps: list[Gap] = []
    large = sorted(x for x in counts if 3 * x > capacity and counts[x])
    left = {x: counts[x] for x in large}
    while large:
        a = large[-1]
        at = bisect_left(large, capacity - a + 1) - 1
        if at >= 0 and large[at] == a and left[a] == 1:
            at -= 1  # the last of its length goes with a shorter one
        b = large[at] if at >= 0 else None
        if b is None:
            n, used = left[a], a
        elif b == a:
            n, used = left[a] // 2, 2 * a
        else:
            n, used = min(left[a], left[b]), a + b
        put(a, n, sequences, 0)
        left[a] -= n
        if used > a:
            put(used - a, n, sequences, a)
            left[used - a] -= n
        insort(gaps, Gap(capacity - used, sequences, n))
        sequences += n
        large = [x for x in large if left[x]]
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(gaps, Gap(length, -1, 0))
            if at < len(gaps):
                gap = gaps.pop(at)
            else:
                gap = Gap(capacity, sequences, -(-n // (capacity // length)))
                sequences += gap.n
            each = min(gap.size // length, n)
            filled = min(gap.n, n // each)
            for i in range(each):
                put(length, filled, gap.sequence, capacity - gap.size + i * length)
            n -= each * filled
            insort(gaps, Gap(gap.size - each * length, gap.sequence, filled))
            if filled < gap.n:
                insort(gaps, Gap(gap.size, gap.sequence + filled, gap.n - filled))
    return slots


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's ids and ``end_id``, cut where longer than ``capacity``.

    Returns ``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked
    for, the ``ids`` themselves (32-bit, little-endian). Pieces are full but for the first. A null text is
    encoded like an empty one: it is just the end id. ``tokenizer`` is the content
    of a tokenizers file.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(texts: pd.Series) -> pd.DataFrame:
        encode, rows = encoder(sent.value).encode, []
        for text in texts:
            ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
            ends = [*range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            starts = [0, *ends[:-1]]
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
            rows.append((starts, ends, sums, ids.tobytes() if with_ids else None))
        return pd.DataFrame(rows, columns=["starts", "ends", "sums", "ids"])

    done = F.pandas_udf(cut, "starts array<long>, ends array<long>, sums array<long>, ids binary")(F.col(text_col).cast("string"))
    pieces = docs.select(F.col(id_col).alias("id"), done.alias("doc")).select(
        "id", "doc.ids", F.posexplode(F.arrays_zip("doc.starts", "doc.ends", "doc.sums")).alias("piece", "at")
    )
    length = F.col("at.ends") - F.col("at.starts")
    ids = [F.substring("ids", (4 * F.col("at.starts") + 1).cast("int"), (4 * length).cast("int")).alias("ids")] if with_ids else []
    return pieces.select("id", "piece", F.col("at.starts").alias("start"), length.alias("length"), F.col("at.sums").alias("ids_crc32"), *ids)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each one goes.

    ``pieces`` has ``id``, ``piece``, ``length`` and ``ids_crc32`` and must not
    change between reads. Lengths are at least 1 and at most ``capacity``.
    Sequences are filled from offset 0 without gaps. Equal rows are told apart
    only by their place, so either may have it.
    """
    key = F.xxhash64("id", "piece", "ids_crc32")
    rows = pieces.withColumn("part", F.pmod(key, F.lit(PARTS)).cast("int"))
    sums = stored(rows.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in sums.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32")
    number = F.col("before") + F.row_number().over(within) - 1
    numbered = rows.join(before, ["length", "part"]).withColumn("place", places("length", number))
    return numbered.select(*pieces.columns, "place.sequence_id", "place.offset")


def _places(slots: list[Slots]):
    """A function from a piece's length and number to its place."""
    by_length: dict[int, list[Slots]] = defaultdict(list)
    for slot in slots:
        by_length[slot.length].append(slot)
    table = {length: np.array([s[1:] for s in sorted(own)], np.int64) for length, own in by_length.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def find(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        length, number = lengths.to_numpy(), numbers.to_numpy()
        for x in np.unique(length):
            at, own = length == x, table[int(x)]
            row = own[np.searchsorted(own[:, 0], number[at], "right") - 1]
            out[at] = np.stack([row[:, 2] + number[at] - row[:, 0], row[:, 3]], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return find


def packed_sequences(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``n_tokens``, ``ids`` (32-bit, little-endian) and their ``parts``.

    ``parts`` has ``doc_id``, ``piece``, ``start``, ``length`` and ``offset`` for
    each piece, in order.
    """
    pieces = token_pieces(docs, tokenizer, end_id, capacity, True, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    pieces = stored(pieces, "token-pieces")
    placed = pack(pieces.drop("ids"), capacity).select("row", "sequence_id", "offset")
    joined = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    part = F.struct("offset", F.col("id").alias("doc_id"), "piece", "start", "length", "ids")
    return (
        pieces.join(placed, "row")
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(part)).alias("parts"), F.sum("length").alias("n_tokens"))
        .select("sequence_id", "n_tokens", joined.alias("ids"), F.transform("parts", lambda p: p.dropFields("ids")).alias("parts"))
    )
