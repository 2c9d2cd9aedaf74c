"""Passage dedup, source audit and target resampling against plain Python readings of the same rows."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kpiflow.llm import passage_dedup, source_audit, target_resampling
from kpiflow.llm.common import read_table
from kpiflow.llm.queries import benchmark_like_documents, repeated_passage_removal, source_divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Words made up for the tests.
WORDS = [f"w{n * n % 97}" for n in range(400)]


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def without_repeats(rows, window):
    words = {n: WORD.findall(text or "") for n, text in rows}
    first = {}
    for n in sorted(words):
        for i in range(len(words[n]) - window + 1):
            first.setdefault(tuple(words[n][i : i + window]), n)
    found = {}
    for n, all_words in words.items():
        gone = {j for i in range(len(all_words) - window + 1) if first[tuple(all_words[i : i + window])] < n for j in range(i, i + window)}
        found[n] = (" ".join(w for j, w in enumerate(all_words) if j not in gone), len(all_words), len(gone))
    return found


#: Made-up texts that share passages of many lengths, at their starts, ends and inside, with runs of one word.
SHARING = [
    None, "", " \n ", "one", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS[5:18]), " ".join(["x", *WORDS[5:18], "y"]),
    " ".join(["x", *WORDS[5:17], "y"]), "a " * 12, "a " * 13, "b a " + "a " * 40, "a b " * 30, "a b " * 9, " ".join(WORDS[200:260] + WORDS[100:150]),
    "\t".join(["é", "😀", "\x00", *WORDS[300:330]]), "\n".join(["É", *WORDS[300:320], "z"]), "z " * 13 + "a " * 13, " ".join(WORDS[:7] + WORDS[:20]),
]


@pytest.mark.parametrize("window", [2, 5, 13, 40])
def test_passages_of_earlier_documents_go(documents, window):
    docs = documents(SHARING).repartition(5)
    got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in passage_dedup.drop_repeated_passages(docs, window).collect()}
    assert got == without_repeats(list(enumerate(SHARING)), window)


def test_passages_with_missing_and_repeated_ids(documents):
    text = " ".join(WORDS[:30])
    docs = documents([(None, text, "a"), (7, text, "a"), (7, text, "b"), (7, "other", "b"), (9, text + " end", None)]).withColumnRenamed("lang", "n_words_")
    done = passage_dedup.drop_repeated_passages(docs)
    assert done.columns == [*docs.columns, "n_words", "n_removed"]
    assert sorted((r["doc_id"] or 99, r["text"]) for r in done.collect()) == [(7, "other"), (7, text), (7, text), (9, "end"), (99, "")]
    assert passage_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_passages_of_whole_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = [(r["doc_id"], r["text"]) for r in read_table(spark, folder, "documents").collect()]
    wanted = {n: (all_words, gone, hashlib.sha256(text.encode()).hexdigest()) for n, (text, all_words, gone) in without_repeats(rows, 13).items()}
    assert {r["doc_id"]: tuple(r)[1:] for r in repeated_passage_removal(spark, folder).collect()} == wanted


def audited(rows, min_docs, top):
    """Rows are (lang, source, text)."""
    counts, n_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        n_docs[lang or ""].update(set(terms))
    found = set()
    for lang in n_docs:
        kept = sorted(t for t, n in n_docs[lang].items() if n >= min_docs)
        sources = sorted(s for la, s in counts if la == lang)

        def share(n, kept=kept):
            total = sum(n[t] for t in kept) + len(kept)
            return [1 + 10**9 * (n[t] + 1) // total for t in kept]

        p = {s: share(counts[lang, s]) for s in sources}
        usual = share(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum((a - b) ** 2 // b for a, b in zip(p[s], p[o], strict=True)), o) for o in sources if o != s]
            terms = [((a - b) ** 2 // b, t) for a, b, t in zip(p[s], usual, kept, strict=True) if a > b and counts[lang, s][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[: top if part == "term" else None]
                found |= {(lang, s, part, item, value, n) for n, (value, item) in enumerate(ranked, 1)}
    return found


def test_small_source_audit(spark):
    rows = [
        ("en", "a", "The cat, the Dog"), ("en", "b", "the cat the cat"), ("en", None, "dog É dog"), (None, "a", "lone"), (None, "b", None),
        ("en", "c", "the " * 5000 + "cat"), ("en", "b", "the cat the cat"), ("fr", "a", "é É x1x"), ("fr", "b", "x é"), ("fr", "b", ""),
    ]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4)
    for least, top in ((1, 2), (2, 200), (9, 200)):
        assert {tuple(r) for r in source_audit.divergence(docs, least, top).collect()} == audited(rows, least, top)
    assert source_audit.divergence(docs.limit(0)).count() == 0


def test_source_audit_in_small_blocks(spark, monkeypatch):
    """Blocks of rows and of sources, and early release of counts, change nothing."""
    rows = [("en", f"s{n % 7}", " ".join(chr(97 + n * k % 23) * (k % 3 + 1) for k in range(n))) for n in range(60)]
    batches = spark.createDataFrame(rows, "lang string, source string, text string").coalesce(1)
    kept = source_audit.kept_terms(batches, 2).toArrow().to_batches()[0]
    totals = {f"s{n}": 1000 + n for n in range(7)}
    whole = _summed(source_audit._priced(kept, "en", totals, 10, 5))
    monkeypatch.setattr(source_audit, "SOURCES", 3)
    monkeypatch.setattr(source_audit, "COLUMNS", 8)
    assert _summed(source_audit._priced(kept, "en", totals, 10, 5)) == whole


def _summed(batches):
    found = Counter()
    for batch in batches:
        for r in batch.to_pylist():
            found[r["source"], r["part"], r["item"]] += r["value"]
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_source_audit_of_whole_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = [(r["lang"], r["source"], r["text"]) for r in read_table(spark, folder, "documents").collect()]
    assert {tuple(r) for r in source_divergence(spark, folder).collect()} == audited(rows, 3, 200)


def resampled(rows, target, longest=1, buckets=10_000, percent=10, least=20, seed=2024):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    docs = {n: features(text) for n, text in rows}
    raw, wanted = Counter(b for _, f in docs.values() for b in f), Counter(b for text in target for b in features(text)[1])
    n_raw, n_wanted = raw.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (n_raw + buckets) / ((raw[b] + 1) * (n_wanted + buckets)))) for b in range(buckets)]
    found = {}
    for n, (_, f) in docs.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{n}".encode()).hexdigest()[:8], 16)
        found[n] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((n for n in docs if docs[n][0] >= least), key=lambda n: (-found[n][2], n))
    for rank, n in enumerate(able[: percent * len(able) // 100], 1):
        found[n][3] = rank
    return {n: tuple(x) for n, x in found.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_small_resampling(documents, longest):
    docs, target = documents(SHARING * 4).repartition(3), documents([" ".join(WORDS[5:50]), None, "a b a"])
    got = target_resampling.resample(docs, target, percent=50, longest_run=longest, buckets=500, min_words=5)
    wanted = resampled(list(enumerate(SHARING * 4)), [" ".join(WORDS[5:50]), None, "a b a"], longest, 500, 50, 5)
    assert {r["id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in got.collect()} == wanted
    assert target_resampling.resample(docs.limit(0), target).count() == 0


def test_resampling_without_ids(documents):
    docs = documents([(None, " ".join(WORDS), "a")] * 3 + [(1, " ".join(WORDS), "a"), (1, None, None)])
    got = target_resampling.resample(docs, docs.where(F.lit(False)), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_resampling_of_whole_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = [(r["doc_id"], r["text"]) for r in read_table(spark, folder, "documents").collect()]
    target = [r["text"] for r in read_table(spark, folder, "benchmark").collect()]
    assert {r["doc_id"]: tuple(r)[1:] for r in benchmark_like_documents(spark, folder).collect()} == resampled(rows, target)
