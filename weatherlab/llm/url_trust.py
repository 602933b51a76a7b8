"""Allow or block web addresses by rules, and hosts without a rule by their links.

Trust spreads from hosts with allowed pages along links, distrust from hosts
with blocked pages against them: who links to a blocked host is suspect. Both
are personalised PageRanks, each taken as a share of the PageRank that all hosts
together would give. So it doesn't matter how many others link to the same
host. One whose distrust exceeds its trust by the threshold is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlab.llm.common import ASCII_UPPER, stored

#: A host passes on this part of its score.
DAMPING = 0.5
#: The ranks are final when none grows by a larger part of itself.
TOLERANCE = 1e-4
#: Blocks a host if more than this share of its pages is blocked, less the allowed ones; neighbours speak for pages without a rule.
LIMIT = 0.5
#: Finds a link's host and path.
LINK = r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>][^?#"'\s>]*)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return F.endswith(F.concat(F.lit("."), host), F.lit("." + self.host)) & F.startswith(path, F.lit(self.path))


def _lower(text: Column) -> Column:
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for an address that is NULL or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.char_length(url))).otherwise("")
    return _lower(F.regexp_extract(rest, "^([^/?#]*)", 1)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_and_verdict(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; NULL without one."""
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    none = F.lit(None).cast("string")
    return tuple(F.coalesce(*[F.when(r.fits(host, path), F.lit(getattr(r, part))) for r in ranked], none) for part in ("name", "verdict"))


def pagerank_share(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``host`` and ``share``: how much of the PageRank that reaches a host comes from the seeds, from 0 to 1.

    ``links`` hold ``n`` links by which a host ``a`` takes from a host ``b``; ``b``
    splits its score over all of them. Each host starts with as much as it has
    such links, and with the part of that which ``seed`` says for the seeds. What a
    host starts with itself doesn't count for its own share. Hosts that take from none are absent.
    """
    gives = links.groupBy(F.col("b").alias("host")).agg(F.sum("n").alias("every"))
    start = stored(gives.join(seeds, "host").select("host", "every", (F.col("every") * F.col("seed")).alias("own")), "rank_starts")
    parts = links.join(gives.withColumnRenamed("host", "b"), "b").select("a", "b", (DAMPING * F.col("n") / F.col("every")).alias("part"))
    parts = stored(parts, "link_parts")
    ranks = start.select("host", *[F.lit(0.0).alias(name) for name in ("every", "own")])
    change = 1.0
    while change > TOLERANCE:
        before = ranks.select("host", F.col("every").alias("every_before"), F.col("own").alias("own_before"))
        has = [(F.col(name) + F.coalesce(f"{name}_before", F.lit(0.0))).alias(name) for name in ("every", "own")]
        given = start.join(before, "host", "left").select(F.col("host").alias("b"), *has)
        taken = [F.sum(F.col("part") * F.col(name)).alias(name) for name in ("every", "own")]
        ranks = stored(parts.join(given, "b").groupBy(F.col("a").alias("host")).agg(*taken), "host_ranks")
        step = F.max((F.col("every") - F.coalesce("every_before", F.lit(0.0))) / F.col("every"))
        change = ranks.join(before, "host", "left").agg(step).first()[0] or 0.0
    return ranks.select("host", (F.col("own") / F.col("every")).alias("share"))


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides. Without one, the host's links do;
    a host that nothing speaks against is allowed, and so is a page without
    a host. Links are those in ``html`` that name another host. A host without
    pages is known by the addresses that links name.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rule, own = rule_and_verdict(F.col("host"), F.col("path"), rules)
    targets = F.when(F.contains("html", F.lit("//")), F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    judged = stored(judged.select("page_id", "host", "path", rule.alias("rule"), own.alias("own"), targets.alias("targets")), "judged_pages")

    target, at = host_and_path(F.concat(F.lit("://"), F.col("target")))
    linked = judged.where("host <> ''").select(F.col("host").alias("a"), F.explode("targets").alias("target")).select("a", target.alias("b"), at.alias("at"))
    # A link to a host alone leads to its front page.
    _, said = rule_and_verdict(F.col("b"), F.when(F.col("at") == "", "/").otherwise(F.col("at")), rules)
    n_said = [F.count(F.when(said == v, 1)).alias(v) for v in ("allow", "block")]
    links = stored(linked.where("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), *n_said), "host_links")
    by_host = judged.where("host <> ''").groupBy("host")
    shares = {v: F.avg(F.coalesce((F.col("own") == v).cast("int"), F.lit(0))) for v in ("allow", "block")}
    seeds = by_host.agg(*[share.alias(v) for v, share in shares.items()])
    named = links.groupBy(F.col("b").alias("host")).agg(*[(F.sum(v) / F.sum("n")).alias(v) for v in ("allow", "block")])
    seeds = stored(seeds.union(named.join(seeds, "host", "anti")).withColumn("open", 1 - F.col("allow") - F.col("block")), "host_seeds")
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"), "n")
    trust = pagerank_share(seeds.select("host", F.col("allow").alias("seed")), back).withColumnRenamed("share", "trust")
    distrust = pagerank_share(seeds.select("host", F.col("block").alias("seed")), links).withColumnRenamed("share", "distrust")
    # Links speak for those of a host's pages that no rule is about.
    surplus = F.col("block") - F.col("allow") + F.col("open") * (F.coalesce("distrust", F.lit(0.0)) - F.coalesce("trust", F.lit(0.0)))
    blocked = seeds.join(distrust, "host", "left").join(trust, "host", "left").where(surplus > LIMIT).select("host", F.lit("block").alias("by_links"))
    blocked = stored(blocked, "blocked_hosts")
    verdict = F.coalesce("own", "by_links", F.lit("allow"))
    return judged.join(blocked, "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
