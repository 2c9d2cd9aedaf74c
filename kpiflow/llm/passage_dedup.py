"""Remove passages that an earlier document holds too, by recompression.

Recompression shortens a text in rounds. A round first gives each run of one
symbol a name, then each pair of neighbours of which the first is a "left"
symbol and the second a "right" one. A name is a hash of what it stands for, so
all tasks give the same names without a shared list, and so do equal passages,
but for a few symbols at their ends. For every symbol the range of words is
known that decided its name and borders. A passage that holds this range holds
the symbol.

So a passage of a given length can only repeat if every symbol inside it does.
Only symbols are first exchanged between tasks, about one for three words;
passages none of whose symbols stands in one document alone are then compared
by themselves. Those few in which no symbol fits are compared in any case, so
none is missed.

The last symbol of all stands for a whole text. Copies of a text are found by it
first and take no part in the rest, since all they hold is in the first of them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .common import WORD, stored, text_blocks, unused_name

WORDS = re.compile(WORD.encode())
#: Odd factors of the hashes below.
FACTOR, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Range of words behind the border of two texts: more than any passage holds.
ENDLESS = 1 << 40
#: Places are numbers below this; the bits above it tell texts under one id apart.
PLACE_BITS = 40
#: A row names documents that hold something: its hash, if other tasks must still be asked, and its places.
FINDING = "open boolean, shared boolean, key long, check int, doc long, places binary"


def named(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit name for each pair of symbols."""
    mixed = (first ^ (first >> np.uint64(29))) * FACTOR + second
    return (mixed ^ (mixed >> np.uint64(32))) * SPREAD


class Symbols:
    """Symbols of some texts in a row: names, first words, and the ranges of words that decided them."""

    def __init__(self, words: np.ndarray) -> None:
        """``words`` holds a hash for each word, and zero before and after each text."""
        border = words == 0
        self.names, self.starts = words, np.arange(len(words))
        self.low = np.where(border, -ENDLESS, self.starts)
        self.high = np.where(border, ENDLESS, self.starts + 1)

    def name_runs(self) -> None:
        """One symbol for each run. Its neighbours decide where it ends."""
        first = np.flatnonzero(np.append(True, self.names[1:] != self.names[:-1]))
        after = np.append(first[1:], len(self.names))
        length, names = (after - first).astype(np.uint64), self.names[first]
        names[length > 1] = named(names[length > 1], length[length > 1])
        self.low = np.minimum(self.low[first], self.low[np.maximum(first - 1, 0)])
        self.high = np.maximum(self.high[after - 1], self.high[np.minimum(after, len(self.high) - 1)])
        self.names, self.starts = names, self.starts[first]

    def name_pairs(self, number: int) -> None:
        """One symbol for each left symbol with a right one after it; a bit of their hash says which they are."""
        right = named(self.names, np.uint64(number)) >> np.uint64(63) == 1
        pairs = np.flatnonzero(~right[:-1] & right[1:])
        low = np.where(right, np.minimum(self.low, np.append(-ENDLESS, self.low[:-1])), self.low)
        high = np.where(right, self.high, np.maximum(self.high, np.append(self.high[1:], ENDLESS)))
        names = self.names.copy()
        names[pairs] = named(names[pairs], names[pairs + 1])
        stays = np.ones(len(names), bool)
        stays[pairs + 1] = False
        self.names, self.starts, self.low, self.high = names[stays], self.starts[stays], low[stays], high[stays]


def range_hashes(words: np.ndarray, factor: np.uint64 = FACTOR):
    """A function that hashes the words of many ranges (firsts, ends) at once."""
    powers = np.cumprod(np.full(len(words), factor, np.uint64))
    inverse = np.uint64(pow(int(factor), -1, 1 << 64))
    back = np.cumprod(np.append(np.uint64(1), np.full(len(words), inverse, np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(words * powers))
    return lambda first, end: (sums[end] - sums[first]) * back[first]


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and range of words of the symbols for two words or more that fit into a passage of ``window`` words."""
    symbols = Symbols(words)
    for number in range(max(1, window.bit_length() - 2)):
        symbols.name_runs()
        symbols.name_pairs(number)
    fits = (symbols.high - symbols.low <= window) & (np.diff(symbols.starts, append=len(words)) > 1)
    low, high = symbols.low[fits], symbols.high[fits]
    return named(symbols.names[fits], range_hashes(words)(low, high)), low, high


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words in a row, with a zero around each text, and where each text's first word is."""
    found = [np.zeros(1, np.uint64)]
    for text in texts:
        words = np.fromiter((xxhash.xxh3_64_intdigest(m[0]) for m in WORDS.finditer(text)), np.uint64)
        found += [np.maximum(words, np.uint64(1)), np.zeros(1, np.uint64)]
    lengths = np.array([len(f) for f in found[1:]], np.int64).reshape(-1, 2).sum(axis=1)
    return np.concatenate(found), 1 + np.cumsum(lengths) - lengths


def _findings(key: np.ndarray, check: np.ndarray, doc: np.ndarray, place: np.ndarray, by_order: bool) -> Iterator[pa.RecordBatch]:
    """What a task can tell by itself about hashes found in its documents, and what it must ask.

    A hash found in two documents is shared. If ``by_order``, this is settled for
    all of them but the first. The first one's is left open, so that a hash
    costs one row for each block of texts, however many documents hold it.
    """
    order = np.lexsort((place, doc, check, key))
    key, check, doc, place = key[order], check[order], doc[order], place[order]
    first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (check[1:] != check[:-1]))[: len(key)])
    n = np.diff(first, append=len(key))
    shared = doc[first] != doc[first + n - 1]
    is_open = doc == np.repeat(doc[first], n)
    settled = np.repeat(shared, n) & (~is_open if by_order else True)
    for rows, opens in ((np.flatnonzero(is_open), True), (np.flatnonzero(settled), False)):
        if not opens:
            rows = rows[np.argsort(doc[rows], kind="stable")]
        if not len(rows):
            continue
        group = np.repeat(np.arange(len(first)), n)[rows] if opens else doc[rows]
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        heads, size = rows[starts], len(starts)
        ends = (8 * np.append(starts, len(rows))).astype(np.int32)
        places = pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer(ends), pa.py_buffer(place[rows].astype("<i8"))])
        columns = [np.full(size, opens), shared[group[starts]] if opens else np.full(size, True)]
        columns += [key[heads].view(np.int64) if opens else doc[heads], check[heads], doc[heads]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), places], ["open", "shared", "key", "check", "doc", "places"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield from text_blocks(batch.to_pandas())


def _shared_symbols(texts: DataFrame, window: int) -> DataFrame:
    """``doc`` and ``found``: places of the symbols that stand in other documents too."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            words, starts = word_hashes(rows["text"].tolist())
            key, low, _ = anchors(words, window)
            owner = np.searchsorted(starts, low, side="right") - 1
            yield from _findings(key, np.zeros(len(key), np.int32), rows["doc"].to_numpy()[owner], low - starts[owner], by_order=False)

    same = Window.partitionBy("open", "key")
    asked = texts.mapInArrow(find, FINDING).withColumn("shared", F.max("shared").over(same) | (F.min("doc").over(same) != F.max("doc").over(same)))
    return asked.where("shared").groupBy("doc").agg(F.collect_list("places").alias("found"))


def _repeated_passages(texts: DataFrame, window: int) -> DataFrame:
    """``doc`` and ``spans``: ranges of words that stand in passages of documents with smaller ids.

    ``texts`` has the places of shared symbols in ``found``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            words, starts = word_hashes(rows["text"].tolist())
            ends = np.append(starts[1:], len(words)) - 1
            _, low, high = anchors(words, window)
            alone = ~np.isin(low, np.concatenate([starts[n] + _places(found) for n, found in enumerate(rows["found"])]))
            ruled_out = np.zeros(len(words) + 1, np.int64)
            np.add.at(ruled_out, np.maximum(high[alone] - window, 0), 1)
            np.add.at(ruled_out, low[alone] + 1, -1)
            begins = np.flatnonzero(np.cumsum(ruled_out)[:-1] == 0)
            owner = np.maximum(np.searchsorted(starts, begins, side="right") - 1, 0)
            fits = (begins >= starts[owner]) & (begins + window <= ends[owner])
            begins, owner = begins[fits], owner[fits]
            key = range_hashes(words)(begins, begins + window)
            check = (range_hashes(words ^ (words >> np.uint64(31)), SPREAD)(begins, begins + window) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            marks = np.array([_mark(t) for t in rows["text"]], np.int64)
            yield from _findings(key, check, rows["doc"].to_numpy()[owner], marks[owner] + begins - starts[owner], by_order=True)

    same = Window.partitionBy("open", "key", "check")
    asked = texts.mapInArrow(find, FINDING).withColumn("earlier", ~F.col("open") | (F.min("doc").over(same) < F.col("doc")))
    found = asked.where("earlier").groupBy("doc").agg(F.collect_list("places").alias("found"))

    def spans(found: pd.Series) -> pd.Series:
        return pd.Series([_spans(_places(f), window).tobytes() for f in found], dtype=object)

    return found.select("doc", F.pandas_udf(spans, "binary")("found").alias("spans"))


def _spans(places: np.ndarray, window: int) -> np.ndarray:
    """First places and lengths of the ranges that passages of ``window`` words at these places cover."""
    places = np.unique(places)
    first = np.flatnonzero(np.append(True, np.diff(places) > window))
    last = np.append(first[1:], len(places)) - 1
    return np.stack([places[first], places[last] - places[first] + window], axis=1).astype("<i8")


def _places(found: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(found), "<i8") if found is not None else np.empty(0, np.int64)


def _mark(text: bytes) -> int:
    """Upper bits that tell the places of one text from those of another with the same id."""
    return (zlib.crc32(text) & 0x7FFFFF) << PLACE_BITS


def drop_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of passages that a document with a smaller id holds too.

    A passage is ``window`` words in a row. All of them are judged on the texts as
    given, so what is removed in one document has no effect on another. Returns
    the columns of ``docs`` with the words left, joined by a space, as text, then
    ``n_words`` (before) and ``n_removed``, with an underscore added where ``docs``
    has such a column. Null texts are empty. Ids are whole
    numbers below 2 ** 62. Rows that share an id count as one document. Rows without
    an id come after all others, in the order of a hash of their texts.
    """
    text = F.coalesce(docs[text_col].cast("binary"), F.lit(b""))
    doc = F.coalesce(docs[id_col].cast("long"), F.shiftrightunsigned(F.xxhash64(text), 2).bitwiseOR(F.lit(1 << 62)))
    texts = docs.select(doc.alias("doc"), text.alias("text"))
    firsts = texts.groupBy(F.md5("text").alias("whole")).agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first != last")
    firsts = stored(firsts.select("whole", "first"), "first-copies")
    several = texts.join(firsts, F.md5("text") == F.col("whole"), "left").where("first is null or first = doc").select("doc", "text")
    symbols = stored(_shared_symbols(several, window), "shared-symbols")
    passages = stored(_repeated_passages(several.join(symbols, "doc", "left"), window), "repeated-passages")

    def rewrite(texts: pd.Series, is_copy: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, copy, found in zip(texts, is_copy, spans, strict=True):
            words = WORDS.findall(text)
            kept = np.full(len(words), not copy or len(words) < window)
            for first, n in np.frombuffer(found or b"", "<i8").reshape(-1, 2).tolist():
                if first >> PLACE_BITS == _mark(text) >> PLACE_BITS:
                    first &= (1 << PLACE_BITS) - 1
                    kept[first : first + n] = False
            rows.append((b" ".join(words[n] for n in np.flatnonzero(kept)).decode(), len(words), len(words) - int(kept.sum())))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    result = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    done, key, whole = (unused_name(docs, name) for name in ("rewritten", "document", "whole_text"))
    joined = docs.withColumns({key: doc, whole: F.md5(text)}).join(firsts.withColumnRenamed("whole", whole), whole, "left")
    joined = joined.join(passages.withColumnRenamed("doc", key), key, "left")
    is_copy = F.coalesce(firsts["first"] < F.col(key), F.lit(False))
    joined = joined.select(*(docs[c] for c in docs.columns), F.pandas_udf(rewrite, result)(text, is_copy, passages["spans"]).alias(done))
    kept = [F.col(f"{done}.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*kept, *(F.col(f"{done}.{c}").alias(unused_name(docs, c)) for c in ("n_words", "n_removed")))
