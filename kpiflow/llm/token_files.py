"""Token ids in compact files, by canonical Huffman coding.

Ids that are common in the corpus get short codes, none longer than 16 bits
unless there are too many different ids for that. A
code table holds only each id's code length, from which the codes follow. A
file is a series of blocks that decode on their own. Each block lists its
documents and the bit offset of every 128th id, so that a reader decodes a
block's stretches side by side, and could start at any of them.

A folder of token files has two Parquet tables: ``codes`` (``id``, ``bits``) and
``blocks``, whose files and rows are in order of document ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import new_folder, stored
from .tokens import encoder

#: Limit of a code's bits, as long as there are codes enough.
LONGEST = 16
#: Stands for a null document id; the smallest there is, so null ids come first.
NO_ID = -(1 << 63)
STRETCH = 128
#: A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 19
BLOCK = "part int, block int, start_in_part long, doc_ids array<long>, n_tokens array<long>, offsets binary, bits binary"


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Huffman code lengths; 0 for ids that don't occur.

    None is over ``LONGEST`` bits, or as many as it takes to number all ids. Lengths over the limit are cut to it. The codes that this takes too many
    are won back by lengthening the rarest of the shorter ones.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    parent: dict[int, int] = {}
    nodes = [(int(counts[i]), n) for n, i in enumerate(used)]
    heapq.heapify(nodes)
    new = len(used)
    while len(nodes) > 1:
        (c1, a), (c2, b) = heapq.heappop(nodes), heapq.heappop(nodes)
        parent[a] = parent[b] = new
        heapq.heappush(nodes, (c1 + c2, new))
        new += 1
    depth = {new - 1: 0}
    for node in range(new - 2, -1, -1):
        depth[node] = depth[parent[node]] + 1
    longest = max(LONGEST, (len(used) - 1).bit_length())
    own = np.minimum([depth[n] for n in range(len(used))], longest)
    room = (1 << longest) - int((1 << (longest - own)).sum())
    for n in np.argsort(counts[used], kind="stable"):
        while room < 0 and own[n] < longest:
            own[n] += 1
            room += 1 << (longest - own[n])
    lengths[used] = own
    return lengths


class Codec:
    """Encodes and decodes with the canonical code of these lengths."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        self.longest = max(LONGEST, int(self.lengths.max(initial=0)))
        #: Bytes that hold any code, wherever in a byte it begins.
        self.reach = (self.longest + 14) // 8
        order = np.lexsort((np.arange(len(lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        spans = 1 << (self.longest - self.lengths[order])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = starts >> (self.longest - self.lengths[order])
        self.ids = np.zeros(1 << self.longest, np.int64)
        self.ids[: spans.sum()] = np.repeat(order, spans)
        self.steps = np.ones(1 << self.longest, np.int64)
        self.steps[: spans.sum()] = np.repeat(self.lengths[order], spans)

    def encode(self, ids: np.ndarray) -> bytes:
        """The ids' codes in a row, filled up to whole bytes."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        # Codes that begin in the same byte have no bit in common, so their sum holds them all.
        windows = np.bincount(at >> 3, self.codes[ids] << (8 * self.reach - lengths - (at & 7))).astype(np.int64)
        out = np.zeros(len(windows) + self.reach - 1, np.uint8)
        for n in range(self.reach):
            out[n : n + len(windows)] |= (windows >> 8 * (self.reach - 1 - n)).astype(np.uint8)
        return out[: (int(ends[-1]) + 7) // 8].tobytes()

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Bit offset of every ``STRETCH``-th id."""
        return (np.cumsum(self.lengths[ids]) - self.lengths[ids])[::STRETCH]

    def decode(self, bits: bytes, offsets: np.ndarray) -> np.ndarray:
        """``STRETCH`` ids from each offset on, a row each; past its end a stretch has no meaning."""
        data = np.frombuffer(bits + bytes(self.reach + 1), np.uint8).astype(np.int64)
        wide = sum(data[n : len(data) - self.reach + 1 + n] << 8 * (self.reach - 1 - n) for n in range(self.reach))
        unread, mask = 8 * self.reach - self.longest, (1 << self.longest) - 1
        at, last = offsets.astype(np.int64), (len(wide) - 1) * 8
        out = np.empty((STRETCH, len(at)), np.int64)
        for n in range(STRETCH):
            at = np.minimum(at, last)
            code = (wide[at >> 3] >> (unread - (at & 7))) & mask
            out[n] = self.ids[code]
            at = at + self.steps[code]
        return out.T


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every document's ids and ``end_id`` to token files in ``folder``, in ascending order of document ids.

    Null texts are encoded like empty ones. Null document ids come first. Rows with
    equal ids follow one another in no fixed order. ``tokenizer`` is the content of
    a tokenizers file.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(tokenizer)

    def encode(texts: pd.Series) -> pd.DataFrame:
        own = encoder(sent.value)
        ids = [np.append(own.encode(t), np.uint32(end_id)).astype("<u4") for t in texts]
        return pd.DataFrame({"ids": [_narrow(x).tobytes() for x in ids], "wide": [bool(x.max() >> 16) for x in ids]})

    done = F.pandas_udf(encode, "ids binary, wide boolean")(F.col(text_col).cast("string"))
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    encoded = stored(docs.select(doc.alias("id"), done.alias("done")).select("id", "done.*"), "token-ids")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for wide, ids in batch.groupby("wide")["ids"]:
                for n in range(0, len(ids), 500):
                    found = np.bincount(_widen(b"".join(ids.iloc[n : n + 500]), wide), minlength=len(total))
                    found[: len(total)] += total
                    total = found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counts = encoded.select("ids", "wide").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    total[counts["id"]] = counts["n"]
    codec = Codec(code_lengths(total))
    table = pd.DataFrame({"id": np.arange(len(total)), "bits": codec.lengths})
    spark.createDataFrame(table[table["bits"] > 0], "id long, bits long").coalesce(1).write.parquet(f"{folder}/codes")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = sorted(set(encoded.approxQuantile("id", [n / tasks for n in range(1, tasks)], 0.1 / tasks))) if tasks > 1 else []
    part = F.size(F.filter(F.lit([int(b) for b in borders]), lambda b: F.col("id") > b)) if borders else F.lit(0)
    codes = spark.sparkContext.broadcast(codec)

    def shorten(stored_ids: pd.Series, wide: pd.Series) -> pd.DataFrame:
        docs = [_widen(*x) for x in zip(stored_ids, wide, strict=True)]
        rows = [(len(ids), codes.value.offsets(ids).astype("<u4").tobytes(), codes.value.encode(ids)) for ids in docs]
        return pd.DataFrame(rows, columns=["n", "offsets", "bits"])

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = number = size = 0
        waiting: list[tuple] = []
        part = 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                waiting.append(row)
                size, part = size + row.n, row.part
                if size >= BLOCK_IDS:
                    yield _block(part, number, start, waiting)
                    start, number, size, waiting = start + size, number + 1, 0, []
        if waiting:
            yield _block(part, number, start, waiting)

    short = F.pandas_udf(shorten, "n long, offsets binary, bits binary")("ids", "wide")
    coded = encoded.select("id", part.cast("int").alias("part"), short.alias("short")).select("id", "part", "short.*")
    ordered = coded.repartitionById(tasks, "part").sortWithinPartitions("id")
    ordered.mapInPandas(blocks, BLOCK).write.option("compression", "none").parquet(f"{folder}/blocks")


def _narrow(ids: np.ndarray) -> np.ndarray:
    return ids if ids.max() >> 16 else ids.astype("<u2")


def _widen(ids: bytes, wide: bool) -> np.ndarray:
    return np.frombuffer(ids, "<u4" if wide else "<u2").astype(np.int64)


def _block(part: int, number: int, start: int, docs: list[tuple]) -> pd.DataFrame:
    """One block of coded documents; offsets count from the block's first bit."""
    before = np.cumsum([0, *(len(d.bits) for d in docs)])
    offsets = [np.frombuffer(d.offsets, "<u4").astype("<i8") + 8 * b for d, b in zip(docs, before[:-1], strict=True)]
    row = (part, number, start, [d.id for d in docs], [d.n for d in docs], np.concatenate(offsets).tobytes(), b"".join(d.bits for d in docs))
    return pd.DataFrame([row], columns=["part", "block", "start_in_part", "doc_ids", "n_tokens", "offsets", "bits"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (32-bit, little-endian) from token files."""
    table = spark.read.parquet(f"{folder}/codes").toPandas()
    lengths = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.int64)
    lengths[table["id"]] = table["bits"]
    codes = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")).orderBy("part").collect()
    starts, total = {}, 0
    for row in sizes:
        starts[row["part"]], total = total, total + row["n"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(codes.value)
        for batch in batches:
            for b in batch.itertuples(index=False):
                stretches = codec.decode(b.bits, np.frombuffer(b.offsets, "<i8"))
                first, start, rows = 0, starts[b.part] + b.start_in_part, []
                for doc, n in zip(b.doc_ids, b.n_tokens, strict=True):
                    after = first + -(-n // STRETCH)
                    rows.append((doc, start, n, stretches[first:after].reshape(-1)[:n].astype("<u4").tobytes()))
                    first, start = after, start + n
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])

    found = blocks.mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def token_file_round_trip(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write token files to a new shared folder and return what they hold."""
    folder = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer, end_id, folder)
    return read_token_files(docs.sparkSession, folder)
