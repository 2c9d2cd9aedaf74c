"""Audit how far the wording of each source of a language is from the others.

How much two sources differ is a sum over all terms of a price that depends only
on how often each of the two uses the term. So it is enough to know, for every
pair of such counts, how many terms have it: the joint table of two sources. All
joint tables of a block of terms come from one matrix product. Its columns say
for each source and count whether a term occurs so often there; the matrix
multiplied by its transpose counts the terms for each pair of columns. Each
table is then priced once, cell by cell, in whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import stored

#: Terms of a lower-cased text: runs of ASCII letters and all characters beyond ASCII.
TERMS = re.compile(rb"[a-z\x80-\xff]+")
#: Different terms that a task counts before it passes its counts on.
HELD = 200_000
#: A block of terms is halved until its matrix has so few columns, or one row.
COLUMNS = 1024
#: Sources whose joint tables are held at a time.
SOURCES = 256
UNIT = 1_000_000_000


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term by group, and documents that hold it, over a task's texts."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def release() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, n_docs) in held.items():
            if n:
                columns = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
                columns += [pa.array(list(n), pa.binary()), pa.array(list(n.values()), pa.int64()), pa.array([n_docs[t] for t in n], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "n_docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
            n, n_docs = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            size -= len(n)
            here = Counter(map(itemgetter(0), TERMS.finditer(text.as_py().lower())))
            n.update(here)
            n_docs.update(here.keys())
            size += len(n)
            if size > HELD:
                yield from release()
                size = 0
    yield from release()


def kept_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """``lang``, ``term``, ``sources`` and ``counts`` of the terms that enough documents of their language hold."""
    partial = texts.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        _partial_counts, "lang string, source string, term binary, n long, n_docs long"
    )
    by_source = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("found")
    )
    return by_term.where(F.col("n_docs") >= min_docs).select("lang", "term", F.col("found.source").alias("sources"), F.col("found.n").alias("counts"))


def shares(counts: np.ndarray, totals: Iterable[int]) -> np.ndarray:
    """Smoothed share of each count in its total, in billionths, exact for counts of any size."""
    return np.array([1 + UNIT * (int(c) + 1) // total for c, total in zip(counts, totals, strict=False)], np.int64)


def _blocks(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows with their different (source, count) columns and each entry's column."""
    todo = [rows for rows in np.array_split(counts, -(-len(counts) // 4096) or 1) if len(rows)]
    while todo:
        rows = todo.pop()
        source = np.broadcast_to(np.arange(rows.shape[1]), rows.shape)
        levels, level = np.unique(rows, return_inverse=True)
        columns, column = np.unique(source * len(levels) + level.reshape(rows.shape), return_inverse=True)
        if len(columns) > COLUMNS and len(rows) > 1:
            todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        else:
            yield np.stack([columns // len(levels), levels[columns % len(levels)]]), column.reshape(rows.shape), rows


def pair_sums(left: np.ndarray, right: np.ndarray, left_totals: list[int], right_totals: list[int]) -> np.ndarray:
    """Summed price of the left sources' terms against the right ones', one row for each left source.

    ``left`` and ``right`` hold the terms' counts, a column for each source.
    """
    sums = np.zeros((left.shape[1], right.shape[1]), np.int64)
    n_left, totals = left.shape[1], left_totals + right_totals
    for (source, count), column, rows in _blocks(np.concatenate([left, right], axis=1)):
        share = shares(count, (totals[s] for s in source))
        is_in = np.zeros((len(rows), len(source)), np.float32)  # exact: no block has 2 ** 24 terms
        is_in[np.arange(len(rows))[:, None], column] = 1
        border = int(np.searchsorted(source, n_left))
        tables = is_in[:, :border].T @ is_in[:, border:]
        a, b = np.nonzero(tables)
        p, q = share[a], share[border + b]
        np.add.at(sums, (source[a], source[border + b] - n_left), tables[a, b].astype(np.int64) * ((p - q) * (p - q) // q))
    return sums


def divergence(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of a language.

    Part ``pair`` has a row for each other source of the language: how far this
    one's wording is from it. Part ``term`` has the terms that the source uses more
    than its language does, the most telling first, ``top_terms`` at most. Only
    terms in ``min_docs`` documents of the language or more count. Ranks start at
    1 and go by falling value, then by item. A null language, source or text is
    an empty one; every row counts as a document, repeated ones too. A source
    without terms has its pairs, and a language with one source has none.

    The sources' names and totals are sent to all tasks. The result has a row for
    each pair of them, so they are few against it.
    """
    spark = docs.sparkSession
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    kept = stored(kept_terms(texts, min_docs), "kept-terms")
    groups = stored(texts.select("lang", "source").distinct(), "sources")
    n_terms = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    sizes = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x")).groupBy("lang", F.col("x.sources").alias("source"))
    size = {(r["lang"], r["source"]): int(r["n"]) for r in sizes.agg(F.sum(F.col("x.counts").cast("decimal(38,0)")).alias("n")).collect()}
    totals: dict[str, dict[str, int]] = {}
    for lang, source in sorted(map(tuple, groups.collect())):
        totals.setdefault(lang, {})[source] = size.get((lang, source), 0) + n_terms.get(lang, 0)
    sent = spark.sparkContext.broadcast((totals, n_terms))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_lang = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in dict.fromkeys(of_lang):
                yield from _priced(batch.filter(pa.array(of_lang == lang)), lang, *(x[lang] for x in sent.value), top_terms)

    priced = stored(kept.mapInArrow(price, "lang string, source string, part string, item string, value long"), "priced-terms")
    sums = priced.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source != item")  # one for each row of the result
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = priced.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms)


def _priced(terms: pa.RecordBatch, lang: str, totals: dict[str, int], n_terms: int, top_terms: int) -> Iterator[pa.RecordBatch]:
    """A batch's share of all pairs of sources, and each source's best terms of the batch."""
    names, sizes = list(totals), list(totals.values())
    found = terms.column("sources")
    row = np.repeat(np.arange(len(terms)), found.value_lengths().to_numpy())
    coded = found.flatten().dictionary_encode()
    place = {name: n for n, name in enumerate(names)}
    column = np.array([place[x] for x in coded.dictionary.to_pylist()], np.int64)[coded.indices.to_numpy()]
    counts = terms.column("counts").flatten().to_numpy()
    sort = np.argsort(np.argsort(-np.maximum.reduceat(counts, np.flatnonzero(np.diff(row, prepend=-1)))))  # like counts together
    row = sort[row]
    order = np.argsort(row, kind="stable")
    row, column, counts = row[order], column[order], counts[order]

    def dense(first: int) -> np.ndarray:
        here = (column >= first) & (column < first + SOURCES)
        matrix = np.zeros((len(terms), min(SOURCES, len(names) - first)), np.int64)
        matrix[row[here], column[here] - first] = counts[here]
        return matrix

    def rows(part: str, source: list[str], item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
        fixed = [pa.array([x] * len(value), pa.string()) for x in (lang, part)]
        return pa.RecordBatch.from_arrays([fixed[0], pa.array(source, pa.string()), fixed[1], item, pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])

    of_lang = np.zeros(len(terms), np.int64)
    np.add.at(of_lang, row, counts)
    levels, level = np.unique(of_lang, return_inverse=True)
    usual = shares(levels, repeat(sum(sizes) - (len(sizes) - 1) * n_terms))[level]
    texts = terms.column("term").cast(pa.string()).take(pa.array(np.argsort(sort)))
    for a in range(0, len(names), SOURCES):
        left = dense(a)
        for b in range(0, len(names), SOURCES):
            right = left if a == b else dense(b)
            sums = pair_sums(left, right, sizes[a : a + SOURCES], sizes[b : b + SOURCES])
            i, j = np.nonzero(sums)
            yield rows("pair", [names[a + n] for n in i], pa.array([names[b + n] for n in j], pa.string()), sums[i, j])
        for n in range(left.shape[1]):
            used = np.flatnonzero(left[:, n])
            levels, level = np.unique(left[used, n], return_inverse=True)
            p, q = shares(levels, repeat(sizes[a + n]))[level], usual[used]
            above = p > q
            value, used = ((p - q) * (p - q) // q)[above], used[above]
            if len(value) > top_terms:  # all that may be among the best, ties included
                enough = np.partition(value, -top_terms)[-top_terms]
                value, used = value[value >= enough], used[value >= enough]
            yield rows("term", [names[a + n]] * len(value), texts.take(pa.array(used)), value)
