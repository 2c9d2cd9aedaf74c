"""Quality rules over a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured
and one bit per failed rule, so a policy is only a set of rules: applying a new
version, or asking what one rule costs, reads the ledger and never the texts.
All of it runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACES, text_or_empty, words_of

#: Rule name -> when a document fails it, given its measurements. A rule's bit
#: is its place in this list, so new rules go to the end.
RULES: Mapping[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_windows": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "many_symbols": lambda: 10 * F.col("n_symbols") > F.col("word_chars"),
    "symbol_per_word": lambda: 2 * F.col("n_symbols") > F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 20 * F.col("n_words"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_text_lines"),
    "capitals": lambda: 2 * F.col("n_capitals") > F.col("word_chars"),
}

#: Policy version -> the rules that reject a document.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines"),
    "v2": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_text_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _window_hashes(words: Column) -> Column:
    """A hash for each window of three consecutive words, in order."""
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + F.lit(k)) for k in range(3))))


def _repeated_starts(hashes: Column) -> Column:
    """Places of the windows that occur twice or more, in order."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda o, x, i: F.coalesce(F.get(o, i)["h"] == x["h"], F.lit(False))
    twice = lambda o: F.filter(o, lambda x, i: same(o, x, i + F.lit(1)) | same(o, x, i - F.lit(1)))
    return F.sort_array(F.transform(_bound(ordered, twice), lambda x: x["i"]))


def _covered_words(starts: Column) -> Column:
    """Words that stand in a window at one of these places, each counted once."""
    new = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + F.lit(1)) - p, F.lit(3))))
    return F.aggregate(new, F.lit(0), lambda total, x: total + x)


def _repeat_words(words: Column) -> Column:
    any_twice = lambda h: F.size(F.array_distinct(h)) < F.size(h)
    return _bound(_window_hashes(words), lambda h: F.when(any_twice(h), _bound(_repeated_starts(h), _covered_words)).otherwise(0))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and the measurements that the rules need.

    A null text measures like an empty one. Windows of three words are compared
    by 64-bit hashes. ``n_repeat_words`` counts each word once, however many
    repeated windows it stands in.
    """
    text = text_or_empty(F.col(text_col))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    of_words = _bound(words_of(text), lambda w: F.struct(F.size(w).alias("n_words"), _repeat_words(w).alias("n_repeat_words")))
    of_lines = _bound(lines, lambda x: F.struct(F.size(x).alias("n_text_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    measured = docs.select(
        F.col(id_col),
        of_words.alias("of_words"),
        of_lines.alias("of_lines"),
        (F.length(text) - count(SPACES)).alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"\p{Lu}").alias("n_capitals"),
    )
    return measured.select(id_col, "of_words.*", "of_lines.*", "word_chars", "n_symbols", "n_capitals").select(id_col, *(F.col(m).cast("long") for m in MEASURES))


def mask_of(rules: tuple[str, ...]) -> int:
    """The failure bits of these rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every document and ``failed_rules``, one bit per failed rule.

    Rows with equal or null ids stay separate rows. Other columns are left out.
    """
    bits = sum((F.when(fails(), F.lit(1 << n)).otherwise(F.lit(0)) for n, fails in enumerate(r for r in RULES.values())), F.lit(0))
    return measure(docs, id_col, text_col).withColumn("failed_rules", bits.cast("long"))


def fails_policy(version: str) -> Column:
    """True for ledger rows that this policy rejects."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask_of(POLICIES[version]))) != 0


def ablation(rows: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: documents it fails, and those that only it rejects.

    ``n_only`` is what dropping the rule would win back. One pass over the
    ledger's bits; an empty ledger gives zeros.
    """
    policy = mask_of(POLICIES[version])
    hit = F.col("failed_rules").bitwiseAND(F.lit(policy))
    counts = rows.agg(
        *(F.count_if(hit.bitwiseAND(F.lit(mask_of((r,)))) != 0).alias(f"{r}_any") for r in POLICIES[version]),
        *(F.count_if(hit == mask_of((r,))).alias(f"{r}_only") for r in POLICIES[version]),
    )
    each = [F.struct(F.lit(r).alias("rule"), F.col(f"{r}_any").alias("n_failed"), F.col(f"{r}_only").alias("n_only")) for r in POLICIES[version]]
    return counts.select(F.inline(F.array(*each)))
