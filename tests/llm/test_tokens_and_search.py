"""Packing, token files, SimHash, vector search and the classifier against brute force."""

import json
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kpiflow.llm import packing, quality_classifier, simhash, token_files, tokens, vector_search
from kpiflow.llm.common import read_table
from kpiflow.llm.components import connected_components
from kpiflow.llm.queries import near_duplicate_groups, nearest_vectors, packed_documents, quality_selection, token_file_contents
from kpiflow.llm.tokens import Encoder, tokenizer_json

#: Made-up texts with all kinds of white space, marks and special strings.
TEXTS = [
    None, "", " ", "  ", "a  b", "a   b ", " a\n b \n c\n", "x\n\n  y \t z", "it's we'll 's", "é 😀 ß x  y", "a<|endoftext|> b", "nul\0 here",
    "long " * 5000, "The 12 cats, 3.5% of\r\n them!", " ́ combining", "x" * 3000,
]


def reference_tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_whole_text(name):
    own, whole, rnd = Encoder(tokenizer_json(name)), reference_tokenizer(name), random.Random(1)
    mixed = ["".join(rnd.choices([" ", "\n", "\t", "a", "Bc", "'s", "7", "é", "!?", " "], k=12)) for _ in range(3000)]
    for text in TEXTS + mixed:
        assert own.encode(text).tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_go_straight_to_the_model(name, monkeypatch):
    own, whole, sent = Encoder(tokenizer_json(name)), reference_tokenizer(name), []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    monkeypatch.setattr(own, "tokenizer", Watched())
    for text in ["Some plain words, été; Straße!?\nNext LINE: (no) end.", "it's 3 words\n\nand more", "don't 'tis x'\ns J\u030c ...a"]:
        assert own.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert {"it's", " words\n\nand", " 3", " (no)"} <= set(sent)
    assert not {" plain", " words,", " été;", " Straße!?\nNext", " LINE:", " end."} & set(sent)


def test_tokenizer_that_cuts_words_gets_whole_parts():
    rules = json.loads(tokenizer_json("byte_bpe_50k.json"))
    cut = {"type": "Split", "pattern": {"Regex": "[A-Z]?[a-z]+"}, "behavior": "Isolated", "invert": False}
    rules["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [cut, rules["pre_tokenizer"]]}
    own = Encoder(json.dumps(rules))
    assert not own.takes_words
    assert own.encode("someWords here, camelCase").tolist() == own.tokenizer.encode("someWords here, camelCase", add_special_tokens=False).ids


def check_packing(rows, texts, capacity, end_id):
    tokenizer = reference_tokenizer("byte_bpe_50k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4")
        own = sorted(pieces[doc], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // capacity)))
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
        assert all(r["length"] == capacity for r in own[1:])
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in own]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), sum(r["length"] for r in rows)


def test_packing_of_whole_table(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, sf001, "documents").collect()}
    n, tokens = check_packing(packed_documents(spark, sf001).collect(), texts, 2048, 0)
    assert n <= 1.03 * tokens / 2048 + 1


def test_packing_of_odd_texts(spark, documents):
    docs = documents(TEXTS)
    pieces = packing.token_pieces(docs, tokenizer_json("byte_bpe_50k.json"), 7, capacity=64)
    check_packing(packing.pack(pieces, 64).withColumnRenamed("id", "doc_id").collect(), dict(enumerate(TEXTS)), 64, 7)
    made = packing.packed_sequences(docs.union(docs), tokenizer_json("byte_bpe_50k.json"), 7, capacity=64).collect()
    assert all(len(r["ids"]) == 4 * r["n_tokens"] <= 4 * 64 for r in made)
    assert sum(r["n_tokens"] for r in made) == 2 * pieces.agg(F.sum("length")).first()[0]
    assert packing.packed_sequences(docs.limit(0), tokenizer_json("byte_bpe_50k.json"), 7).count() == 0


def test_plan_places_every_piece_once():
    rnd = random.Random(3)
    for _ in range(200):
        capacity = rnd.randint(1, 60)
        counts = Counter(rnd.randint(1, capacity) for _ in range(rnd.randint(0, 80)))
        taken, numbers = defaultdict(list), defaultdict(list)
        for s in packing.plan(counts, capacity):
            numbers[s.length] += range(s.first, s.first + s.n)
            for i in range(s.n):
                taken[s.sequence + i].append((s.offset, s.length))
        assert {x: sorted(n) for x, n in numbers.items()} == {x: list(range(n)) for x, n in counts.items()}
        for parts in taken.values():
            parts.sort()
            assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
            assert sum(n for _, n in parts) <= capacity


def test_last_piece_of_a_length_goes_with_a_shorter_one():
    for counts, wanted in [({1000: 1, 900: 1}, 1), ({1000: 3, 900: 1}, 2), ({1000: 1, 900: 2, 800: 1}, 2), ({1000: 1}, 1)]:
        assert max(s.sequence + s.n for s in packing.plan(counts, 2048)) == wanted


def test_token_files_of_whole_table(spark, sf001):
    tokenizer, start = reference_tokenizer("word_bpe_49k.json"), 0
    got = {r["doc_id"]: r for r in token_file_contents(spark, sf001).collect()}
    for r in read_table(spark, sf001, "documents").orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        own = got.pop(r["doc_id"])
        assert (own["start"], own["n_tokens"], own["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not got


def test_token_files_of_odd_rows(spark, documents):
    docs = documents([(None, "a b", None), (1 << 60, "c", None), ((1 << 60) + 1, None, None), (1 << 60, "c", None)])
    got = token_files.token_file_round_trip(docs, tokenizer_json("word_bpe_49k.json"), 2).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, 1 << 60, 1 << 60, (1 << 60) + 1]
    assert [r["n_tokens"] for r in got] == [3, 2, 2, 1]
    assert [np.frombuffer(r["ids"], "<u4")[-1] for r in got] == [2] * 4
    assert token_files.token_file_round_trip(docs.limit(0), tokenizer_json("word_bpe_49k.json"), 2).count() == 0


def test_codes_have_a_limit_and_round_trip():
    counts = np.array([0, *(2**n for n in range(40)), 0, 1])
    codec = token_files.Codec(token_files.code_lengths(counts))
    assert codec.lengths.max() == token_files.LONGEST
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 1000)
    back = codec.decode(codec.encode(ids), codec.offsets(ids)).reshape(-1)[:1000]
    assert back.tolist() == ids.tolist()


@pytest.mark.parametrize("n_ids", [1, 2, 1 << 16, 100_000, 300_000])
def test_codes_for_any_number_of_ids(n_ids):
    codec = token_files.Codec(token_files.code_lengths(np.ones(n_ids, np.int64)))
    ids = np.random.default_rng(0).permutation(n_ids)[:5000]
    assert codec.decode(codec.encode(ids), codec.offsets(ids)).reshape(-1)[: len(ids)].tolist() == ids.tolist()


def test_token_files_in_many_partitions(spark, documents):
    docs, before = documents([f"text {n}" for n in range(50)]), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        got = token_files.token_file_round_trip(docs, tokenizer_json("word_bpe_49k.json"), 2)
        spark.conf.set("spark.sql.shuffle.partitions", before)
        assert [r["doc_id"] for r in got.orderBy("start").collect()] == list(range(50))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_forgotten_words_are_encoded_again(monkeypatch):
    own = Encoder(tokenizer_json("word_bpe_49k.json"))
    monkeypatch.setattr(tokens, "REMEMBERED", 5)
    for n in range(30):
        text = f"some words of text {n} and {n % 7}"
        assert own.encode(text).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(own.known) < 30


def brute_fingerprint(text, n=3):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = [w for w in low.translate({c: 32 for c in range(9, 14)}).split(" ") if w]
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(codes):
    found = {d: d for d in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            least = min(found[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 2)
            changed, found[a] = changed or least < found[a], min(least, found[a])
    return found


def test_near_duplicates_of_whole_table(spark, sf001):
    codes = {r["doc_id"]: brute_fingerprint(r["text"]) for r in read_table(spark, sf001, "documents").collect()}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicate_groups(spark, sf001).collect()}
    groups = smallest_reachable(codes)
    assert got == {d: (f"{c:016x}", groups[d]) for d, c in codes.items()}


def test_near_duplicates_of_odd_texts(spark, documents):
    docs = documents([(5, None, None), (3, " ", None), (9, "A b", None), (9, "a  B", None), (None, "a b", None), (12, "q " * 30000, None)])
    got = Counter((r["id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert got == {(5, 3): 1, (3, 3): 1, (9, 9): 2, (None, 9): 1, (12, 12): 1}
    assert sorted(r["doc_id"] for r in simhash.without_near_duplicates(docs).collect()) == [3, 9, 12]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_need_no_broadcast_of_all_codes(spark, documents):
    """A thousand fingerprints have 65,000 codes, more than the limit set here allows to broadcast."""
    texts = [f"made up text{n} word{n * 7} end{n * 13}" for n in range(1000)]
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1500k")
    try:
        found = {r["id"]: r["component_id"] for r in simhash.near_duplicates(documents([*texts, texts[5]])).collect()}
    finally:
        spark.conf.unset(limit)
    assert len(found) == 1001
    assert found[1000] == found[5]


def test_long_chains_are_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(spark.createDataFrame([(900, 901), (901, 902)], "a long, b long"))).collect()
    assert len(found) == 304
    assert {(r["component"]) for r in found if r["node"] <= 300} == {0}
    assert {(r["component"]) for r in found if r["node"] >= 900} == {900}


def best(vectors, query, k=10):
    whole = lambda v: [int(np.floor(1024 * float(x))) for x in v]
    q = whole(vectors[query])
    scored = sorted((-sum(a * b for a, b in zip(q, whole(v), strict=False)), i) for i, v in vectors.items() if i != query)
    return [(i, -s) for s, i in scored[:k]]


def test_nearest_of_whole_table(spark, sf001):
    vectors = {r["vec_id"]: r["embedding"] for r in read_table(spark, sf001, "embeddings").collect()}
    vectors = {i: v for i, v in vectors.items() if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    got = defaultdict(dict)
    for r in nearest_vectors(spark, sf001).collect():
        got[r["query_id"]][r["rank"]] = (r["vec_id"], r["score"])
    assert {q: [hits[n + 1] for n in range(10)] for q, hits in got.items()} == {q: best(vectors, q) for q in vectors if q % 100 == 0}


def test_nearest_of_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [1.0, 2.0]), (5, [1.0, 2.0]), (None, [9.0, 9.0]), (6, [-1.5, 0.0]), (7, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest(vectors, F.col("id") == 0, k=3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(4, 5 << 20), (5, 5 << 20), (7, 0)]
    assert vector_search.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_classifier_on_held_out_labels(spark, sf001):
    """Fitted on half of the labels, it must be right on the other half."""
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    known = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    found = quality_classifier.classify(docs, known.where("id % 2 = 0")).join(known.where("id % 2 = 1"), "id")
    kept = {r["good"]: r["kept"] for r in found.groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97
    assert kept[0] < 0.2


def test_classifier_on_odd_rows(spark, documents):
    assert quality_selection.__doc__
    docs, labels = documents([(1, None, None), (None, "", None), (2, "a a a", None), (2, "a a a", None)]), spark.createDataFrame([(1, 1), (7, 0), (2, None)], "id long, good int")
    assert quality_classifier.classify(docs, labels).where("kept").count() == 4
    assert quality_classifier.classify(docs, labels.limit(0)).where("kept").count() == 4
    assert quality_classifier.classify(docs.limit(0), labels).count() == 0


def test_kth_largest(spark):
    rows = spark.createDataFrame([(float(x),) for x in [5, 5, 5, 1, 2, 9, -3, 1e9]], "x double")
    assert [quality_classifier.kth_largest(rows, "x", k) for k in range(1, 9)] == [1e9, 9, 5, 5, 5, 2, 1, -3]


def test_classifier_hashes_each_word_and_run_of_marks():
    found = quality_classifier.token_hashes("hé, wörld  hé\n... a_1 a_1, ".encode()).tolist()
    assert len(found) == 8
    assert found[0] == found[3]
    assert found[1] == found[7]
    assert found[5] == found[6]
    assert len(set(found)) == 5
    long = quality_classifier.token_hashes(b"word " * 500_000)
    assert np.unique(long, return_counts=True)[1].max() >= len(long) - 4, "only tokens on block borders may differ"
