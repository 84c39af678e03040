"""Allow or block addresses by host and path rules, and by the company that hosts keep.

Where no rule fits, trust flows from hosts with allowed pages along links, and
distrust flows from hosts with blocked pages against them: whoever links to a
blocked host shares its distrust. A host is linked with its parent domain both
ways.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonerank.llm.common import stored

#: (host, path, verdict): each fits the host and all hosts below it, for paths that start so.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Rounds of spreading after which the ranks are stored and compared.
ROUNDS = 5
#: Trust and distrust are final once that many rounds change them by less than this, summed over all hosts.
TOLERANCE = 1e-4
DAMPING = 0.85
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``; both are empty for a null url or one without ``://``."""
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, ADDRESS, 2)})


def apply_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``verdict`` to distinct (``host``, ``path``) rows; null where no rule fits.

    ``rules`` has ``host``, ``path`` and ``verdict``. Hosts meet rules by equal
    names of the host and the domains above it; the longest rule wins.
    """
    rules = rules.select(F.col("host").alias("above"), F.col("path").alias("start"), F.col("verdict").alias("says"))
    labels = F.split("host", r"\.")
    above = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    hit = F.struct(F.length(F.concat("above", "start")), F.concat("above", "start").alias("rule"), F.col("says").alias("verdict"))
    best = (addresses.select("host", "path", F.explode(above).alias("above")).join(rules, "above")
            .where(F.startswith("path", "start")).groupBy("host", "path").agg(F.max(hit).alias("hit")))
    return addresses.join(best, ["host", "path"], "left").select("host", "path", "hit.rule", "hit.verdict")


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``a`` to ``b`` between hosts: those in ``html`` and those of parent domains."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1)))
    named = pages.select(F.col("host").alias("a"), targets.alias("url"))
    named = host_and_path(named.withColumn("url", F.regexp_replace("url", "^//", "http://"))).select("a", F.col("host").alias("b"))
    names = pages.select("host").distinct()
    labels = F.split("host", r"\.")
    chain = F.transform(F.sequence(F.lit(1), F.size(labels) - 1),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = names.where(F.size(labels) > 2).select(F.explode(F.arrays_zip(
        F.slice(chain, 1, F.size(chain) - 1).alias("low"), F.slice(chain, 2, F.size(chain)).alias("high"))).alias("s"))
    up = steps.select(F.col("s.low").alias("a"), F.col("s.high").alias("b"))
    return named.union(up).union(up.select("b", "a")).where("a != b and a != '' and b != ''").distinct()


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: ``rank`` of each ``host`` that the seeds' weight ``seed`` reaches along ``links``.

    Each ``kind`` of links and seeds has ranks of its own. Rounds are repeated
    until they reach no further host and change the ranks by less than
    TOLERANCE in sum.
    """
    shares = links.join(links.groupBy("kind", "a").agg((DAMPING / F.count("*")).alias("share")), ["kind", "a"])
    shares = stored(shares.withColumnRenamed("a", "host"), "host-links")
    totals = seeds.groupBy("kind").agg(F.sum("seed").alias("total"))
    start = seeds.where("seed > 0").join(totals, "kind").select("kind", "host", (F.col("seed") / F.col("total")).alias("rank"))
    start = ranks = stored(start, "host-seeds")
    while True:
        before = ranks
        for _ in range(ROUNDS):
            flow = shares.join(ranks, ["kind", "host"]).select("kind", F.col("b").alias("host"), F.col("rank") * F.col("share"))
            ranks = (start.withColumn("rank", (1 - DAMPING) * F.col("rank")).union(flow)
                     .groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        ranks = stored(ranks, "host-ranks")
        both = ranks.union(before.withColumn("rank", -F.col("rank"))).groupBy("kind", "host")
        change, reached = both.agg(F.abs(F.sum("rank")).alias("change"), F.count("*").alias("n")).agg(
            F.coalesce(F.sum("change"), F.lit(0.0)), F.count_if(F.col("n") == 1)).first()
        if change < TOLERANCE and not reached:
            return ranks


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to ``pages`` (``url``, ``html``).

    The verdict is that of the longest rule that fits. Elsewhere, a host is
    blocked if more distrust than trust reaches it, else allowed. Pages without
    a host are allowed unless a rule fits. Null and repeated rows stay as they
    are; columns of the new names are replaced.
    """
    pages = host_and_path(pages.drop("host", "path", "rule", "verdict", "trust", "distrust"))
    counts = pages.groupBy("host", "path").agg(F.count("*").alias("pages"))
    ruled = stored(apply_rules(counts.select("host", "path"), rules).join(counts, ["host", "path"]), "ruled-addresses")
    links = stored(host_links(pages), "host-graph")

    kind = F.when(F.col("verdict") == "allow", "trust").when(F.col("verdict") == "block", "distrust").alias("kind")
    seeds = ruled.where("host != ''").groupBy(kind, "host").agg(F.sum("pages").cast("double").alias("seed")).where("kind is not null")
    ways = links.select(F.lit("trust").alias("kind"), "a", "b").union(links.select(F.lit("distrust"), "b", "a"))
    hosts = spread(ways, seeds).groupBy("host").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")])
    ruled = ruled.drop("pages").join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    own = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return pages.join(ruled.withColumn("verdict", F.coalesce("verdict", own)), ["host", "path"])
