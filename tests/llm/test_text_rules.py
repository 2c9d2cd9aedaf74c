"""Line dedup, quality rules and source mixing against plain Python readings of the same rows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kpiflow.llm import line_dedup, mixing, quality_rules
from kpiflow.llm.common import read_table
from kpiflow.llm.queries import common_line_removal, quality_verdicts, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Made-up texts with blank, very long, repeated and odd contents.
ODD_TEXTS = [
    None, "", " \n\t", "one", "a b c a b c a b c", "x\n\nx\n X \nY", "é É # $ <tag>", "A B C " * 4000,
    "same line\nother 1", "Same Line \nother 2", "\tsame line\r\nother 3", "\x0bwords\x0c in\x0b odd\x0d spaces", "😀 😀 😀 😀 😀",
]


def read_rows(spark, folder):
    return {r["doc_id"]: r for r in read_table(spark, folder, "documents").collect()}


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})


def without_common(texts, least):
    docs = [(t or "").split("\n") for t in texts]
    n = Counter(k for lines in docs for k in {key(x) for x in lines} if k)
    kept = [[x for x in lines if n[key(x)] < least] for lines in docs]
    return [("\n".join(k), len(a), len(a) - len(k)) for a, k in zip(docs, kept, strict=True)]


@pytest.mark.parametrize("least", [2, 3])
def test_common_lines_go_everywhere(documents, least):
    got = sorted(line_dedup.drop_common_lines(documents(ODD_TEXTS), min_docs=least, filter_bits=1 << 20).collect())
    assert [(r["text"], r["n_lines"], r["n_dropped"]) for r in got] == without_common(ODD_TEXTS, least)


def test_first_line_of_each_kind_can_stay(documents):
    got = sorted(line_dedup.drop_common_lines(documents(["a\nb\nA", "b\nc", "c \na"]), min_docs=2, keep_first=True, filter_bits=1 << 20).collect())
    assert [r["text"] for r in got] == ["a\nb", "c", ""]


def test_few_single_lines_are_suspected_however_many_there_are(documents):
    """With three times the lines that one filter of the allowed size is good for."""
    texts = ["\n".join(["shared", *(f"{doc} {n}" for n in range(5000))]) for doc in range(80)]
    docs = documents(texts).repartition(8)
    found = [bytes(r["line"]) for r in line_dedup.suspected_lines(docs, filter_bits=1 << 19, min_chars=1).collect()]
    assert found.count(b"shared") == 80
    assert len(found) - 80 < 80 * 5000 / 6
    got = sorted(line_dedup.drop_common_lines(docs, filter_bits=1 << 19).collect())
    assert [(r["text"], r["n_lines"], r["n_dropped"]) for r in got] == without_common(texts, 10)


def test_line_dedup_keeps_other_columns(documents):
    docs = documents([(None, "p\nq", None), (None, "p\nr", "s"), (1, "p", "s"), (1, "p", "s")]).withColumnRenamed("lang", "rewritten")
    got = line_dedup.drop_common_lines(docs, min_docs=4, filter_bits=1 << 20)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted(r["text"] for r in got.collect()) == ["", "", "q", "r"]
    assert line_dedup.drop_common_lines(docs.limit(0), filter_bits=1 << 20).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_common_lines_of_whole_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = read_rows(spark, folder)
    wanted = dict(zip(rows, without_common([r["text"] for r in rows.values()], 10), strict=True))
    for r in common_line_removal(spark, folder).collect():
        text, n, dropped = wanted[r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"], r["kept_sha256"]) == (n, dropped, hashlib.sha256(text.encode()).hexdigest())


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    at = defaultdict(list)
    for i in range(len(words) - 2):
        at[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measurements_of_odd_texts(documents):
    got = quality_rules.measure(documents(ODD_TEXTS)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in got] == list(map(measured, ODD_TEXTS))


def test_quality_of_whole_table(spark, sf001):
    rows = read_rows(spark, sf001)
    got = quality_verdicts(spark, sf001).collect()
    assert len(got) == len(rows)
    for r in got:
        n, chars, symbols, lines, repeated = measured(rows[r["doc_id"]]["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (n, chars, symbols, lines, repeated)
        assert r["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
        assert not (r["base_failed"] and r["kept"])


def test_rules_keep_good_documents(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    judged = quality_verdicts(spark, sf001).where("not base_failed").join(labels, "doc_id")
    rows = judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r["quality"]: r["kept"] for r in rows}
    assert kept[1] >= 0.99
    assert kept[0] <= 0.2


def test_ablation_counts_what_only_one_rule_rejects(documents):
    rows = quality_rules.ledger(documents(["w", " ".join(map(str, range(60))), " ".join(f"{i}#" for i in range(60))]))
    got = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablation(rows, "v1").collect()}
    assert got["few_words"] == (1, 1)
    assert got["many_symbols"] == (1, 1)
    assert got["repeated_lines"] == (0, 0)


def test_targets_share_out_what_small_sources_lack():
    sources = [mixing.Source("a", 10, 1), mixing.Source("b", 100, 1), mixing.Source(None, 190, 2)]
    assert mixing.targets(sources, 300, 3) == {"a": 30.0, "b": 90.0, None: 180.0}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mix_meets_its_targets(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = read_rows(spark, folder)
    got = source_mix(spark, folder).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(rows)
    taken, target, largest = Counter(), {}, Counter()
    for r in got:
        source = rows[r["doc_id"]]["source"]
        assert r["size"] == len(WORD.findall(rows[r["doc_id"]]["text"] or ""))
        assert r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
        largest[source] = max(largest[source], r["size"])
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    for source in target:
        assert abs(taken[source] - target[source]) <= 1.5 * largest[source] + 1


def test_mix_of_odd_rows(documents):
    docs = documents([(1, "a b", "x"), (1, "a b", "x"), (2, None, None), (None, "c", None), (3, "", "y")])
    got = mixing.mix(mixing.document_sizes(docs), (1, 2, 3)).collect()
    assert len(got) == 5
    assert mixing.mix(mixing.document_sizes(docs.limit(0)), (1, 2)).count() == 0
