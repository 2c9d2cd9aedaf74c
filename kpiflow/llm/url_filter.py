"""Judge URLs by rules and by the reputation of their hosts.

Labelled pages say how often a host's pages were bad. Few hosts have many
labels, so each host's rate is shrunk towards its registered domain's, that one
towards its suffix's, and the suffix's towards the rate of all pages: at each
level a beta prior with the parent's mean, updated with the level's own counts.
How much a prior weighs is estimated from the labels too: much where the members
of a parent are alike, little where they differ by more than chance. As usual in
empirical Bayes, a host's own pages take part in both estimates.
A host without labels so has the rate of the nearest level
with some. A host is blocked when even the lower bound of its posterior bad rate
is above a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Suffixes of more than one label under which names are registered. For other data, pass those of a full list.
SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.nz", "com.cn", "co.in", "co.za")
#: Least and greatest weight of a prior, in pages.
WEIGHTS = (1.0, 1000.0)
#: IPv4 addresses, and IPv6 addresses in their brackets.
ADDRESS = r"^([0-9]{1,3}([.][0-9]{1,3}){3}|\[.*\])$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, else null."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    told = lambda r: F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
    return F.coalesce(*(F.when(fits(r), told(r)) for r in ordered)) if ordered else F.lit(None).cast("struct<rule:string,verdict:string>")


def owner_of(host: Column, suffixes: Sequence[str] = SUFFIXES) -> tuple[Column, Column]:
    """The registered domain of a host, and the suffix under which it is registered.

    User names and ports don't count. A numeric address is its own domain, and all of them share the suffix ``''``.
    """
    name = F.regexp_replace(host, "^.*@|:[0-9]*$", "")
    tail = lambda labels: F.substring_index(name, ".", -labels)
    suffix, domain = tail(1), tail(2)
    for labels in sorted({s.count(".") + 1 for s in suffixes} - {1}):  # the longest one that fits wins
        fits = tail(labels).isin([s for s in suffixes if s.count(".") + 1 == labels])
        suffix, domain = F.when(fits, tail(labels)).otherwise(suffix), F.when(fits, tail(labels + 1)).otherwise(domain)
    address = name.rlike(ADDRESS)
    return F.when(address, name).otherwise(domain), F.when(address, "").otherwise(suffix)


def prior_weight(members: DataFrame, n: str, bad: str, parent_n: str, parent_bad: str, default: float) -> Column:
    """How many pages the parent's rate is worth as a prior for its members, by the method of moments.

    Under a beta-binomial model, members' counts spread around the parent's rate by
    more than chance alone, the more so the less the prior weighs. Only parents
    with several labelled members tell; without any, the weight is ``default``.
    """
    size, rate = F.col(n).cast("double"), F.col(parent_bad) / F.col(parent_n)
    chance = rate * (1 - rate)
    likeness = F.try_divide(F.sum((F.col(bad) - size * rate) ** 2 - size * chance), F.sum(size * (size - 1) * chance))
    weight = F.when(likeness <= 0, F.lit(WEIGHTS[1])).otherwise(F.try_divide(F.lit(1.0), likeness) - 1)
    told = members.where((F.col(n) > 0) & (F.col(parent_n) > F.col(n)))
    bounded = F.least(F.greatest(weight, F.lit(WEIGHTS[0])), F.lit(WEIGHTS[1]))
    return told.agg(F.when(weight.isNull(), F.lit(default)).otherwise(bounded)).scalar()


def host_reputation(
    outcomes: DataFrame, default_weight: float = 20.0, deviations: float = 2.0, unlabelled: bool = False, suffixes: Sequence[str] = SUFFIXES
) -> DataFrame:
    """Posterior bad rate of every labelled host, and its lower bound.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1; null counts nowhere). With
    ``unlabelled``, hosts that have only nulls are rated too, from no counts of
    their own; without any label at all, rates are null. ``default_weight`` is the
    weight of a prior where the labels cannot tell it. Counts
    are summed per host first, so a host with very many pages is one row before
    the levels above are summed. The bound lies ``deviations`` standard
    deviations of the posterior below its mean.
    """
    domain, suffix = owner_of(F.col("host"), suffixes)
    hosts = stored(
        outcomes.where(F.lit(unlabelled) | F.col("bad").isNotNull())
        .groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
        .withColumns({"domain": domain, "suffix": suffix}),
        "host-outcomes",
    )
    # Each level's table is stored, so that Spark can split the joins at a domain or suffix with very many hosts.
    every = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    all_n, all_bad = every.select("n").scalar(), every.select("bad").scalar()
    level = lambda rows, keys, name, n, bad: rows.groupBy(*keys).agg(F.sum(n).alias(f"{name}_n"), F.sum(bad).alias(f"{name}_bad"))
    shrunk = lambda bad, n, prior, weight: (F.col(bad) + weight * prior) / (F.col(n) + weight)
    domains = stored(level(hosts, ["domain", "suffix"], "domain", "n", "bad"), "domain-outcomes")
    suffixes_rated = stored(level(domains, ["suffix"], "suffix", "domain_n", "domain_bad").withColumns({"all_n": all_n, "all_bad": all_bad}), "suffix-outcomes")
    weight = prior_weight(suffixes_rated, "suffix_n", "suffix_bad", "all_n", "all_bad", default_weight)
    suffixes_rated = suffixes_rated.withColumn("suffix_rate", shrunk("suffix_bad", "suffix_n", F.try_divide("all_bad", "all_n"), weight))
    domains = stored(domains.join(suffixes_rated, "suffix"), "rated-suffixes")
    weight = prior_weight(domains, "domain_n", "domain_bad", "suffix_n", "suffix_bad", default_weight)
    domains = domains.withColumn("domain_rate", shrunk("domain_bad", "domain_n", F.col("suffix_rate"), weight)).drop("suffix")
    members = stored(hosts.drop("suffix").join(domains, "domain"), "rated-domains")
    members = members.withColumn("weight", prior_weight(members, "n", "bad", "domain_n", "domain_bad", default_weight))
    rated = members.withColumn("bad_rate", shrunk("bad", "n", F.col("domain_rate"), F.col("weight")))
    spread = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("n") + F.col("weight") + 1))
    return rated.select("host", "n", "bad_rate", (F.col("bad_rate") - deviations * spread).alias("bad_rate_low"))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``host``, ``path``, ``rule``, ``verdict`` and the host's bad rate for every page.

    ``outcomes`` has a page id in ``id`` and ``bad``. The longest fitting rule
    decides; else the page is blocked if its host's lower bound is above
    ``max_bad_rate``. Hosts without labels are judged by their domain's, suffix's
    or the overall rate. Urls without a host are allowed.
    A null url or one without ``://`` has an empty host and path.
    """
    urls = pages.select(F.col(id_col).alias("page"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    known = urls.where("host != ''").join(outcomes.select("id", "bad"), F.col("page") == F.col("id"), "left").select("host", "bad")
    reputation = host_reputation(known, unlabelled=True).select(F.col("host").alias("rated"), "bad_rate", "bad_rate_low")
    ruled = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")
    return (
        urls.join(reputation, F.col("host") == F.col("rated"), "left")
        .withColumn("ruled", ruled)
        .select(F.col("page").alias(id_col), "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", learned).alias("verdict"), "bad_rate", "bad_rate_low")
    )
