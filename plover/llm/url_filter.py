"""URL filter: rules first, and the standing of the host in the link graph for the rest.

Trust spreads from hosts that rules allow along links, distrust from hosts that
rules block against them, each as a personalised PageRank. A host whose distrust
outweighs its trust by more than a threshold is blocked.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.joins import if_small

#: A rule is a host, with all its subdomains, and the start of a path.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
#: A link with a host; the scheme may be left out.
LINK = r"""(?i)\bhref\s*+=\s*+["']?(?:[a-z][a-z0-9+.-]{0,20}:)?//([^/?#"'\s<>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct of the longest fitting rule and its verdict, or null; of equally long ones that with the longer host."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0].index("/"))):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``n``: links between different hosts, and from each subdomain to its parent where that has pages too.

    ``pages`` has ``host`` and ``html``.
    """
    parts = F.split(F.col("html"), "(?i)<a\\s")  # a page without links costs no search
    linked = pages.where(F.size(parts) > 1).select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("dst"))
    links = linked.select("src", F.translate("dst", string.ascii_uppercase, string.ascii_lowercase).alias("dst"))
    hosts = pages.select("host").distinct()
    up = hosts.select(F.col("host").alias("src"), F.regexp_replace("host", r"^[^.]*\.?", "").alias("dst"))
    up = up.join(hosts.select(F.col("host").alias("dst")), "dst", "left_semi").select("src", "dst")
    return links.unionByName(up).where("src <> dst and src <> '' and dst <> ''").groupBy("src", "dst").agg(F.count("*").alias("n"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank from ``seeds`` with ``host`` and ``weight``; returns ``host`` and ``rank``.

    Ranks are in units of the weights: a seed without incoming links keeps its
    weight. Each step passes on what the step before it added, until it adds
    less than ``tolerance`` to any host.
    """
    start = seeds.select("host", F.col("weight").alias("rank")).where("rank > 0")
    outgoing = links.groupBy("src").agg(F.sum("n").alias("total"))
    shares = links.join(outgoing, "src").select(F.col("src").alias("host"), "dst", (F.col("n") / F.col("total")).alias("share")).checkpoint()
    ranks, added = start, start
    while shares.take(1):
        moved = added.join(shares, "host").select(F.col("dst").alias("host"), (damping * F.col("rank") * F.col("share")).alias("rank"))
        added = moved.groupBy("host").agg(F.sum("rank").alias("rank")).checkpoint()
        if (added.agg(F.max("rank")).first()[0] or 0) < tolerance:
            break
        ranks = ranks.unionByName(added).groupBy("host").agg(F.sum("rank").alias("rank")).checkpoint()
    return ranks


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page row.

    ``pages`` has ``page_id``, ``url`` and ``html``. Without a fitting rule,
    ``rule`` is null and the host's standing decides. A host is a seed of trust
    and of distrust to the extent that rules allow and block its own pages; it
    is blocked if its distrust exceeds its trust by more than ``threshold``.
    Hosts that neither reaches are allowed, as are URLs without a host.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    ruled = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    counts = ruled.groupBy("host").agg(*[F.count_if(F.col("found.verdict") == v).alias(v) for v in ("allow", "block")], F.count("*").alias("pages")).checkpoint()
    links = host_links(pages.select(host.alias("host"), "html")).checkpoint()
    seeds = lambda verdict: counts.where(F.col(verdict) > 0).select("host", (F.col(verdict) / F.col("pages")).alias("weight"))
    against = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    trust, distrust = spread(links, seeds("allow")), spread(against, seeds("block"))
    bad = (
        distrust.withColumnRenamed("rank", "distrust").join(trust, "host", "left")
        .where(F.col("distrust") - F.coalesce("rank", F.lit(0.0)) > threshold).select("host", F.lit("block").alias("standing")).checkpoint()
    )
    return ruled.join(if_small(bad), "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "standing", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by its host's links."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
