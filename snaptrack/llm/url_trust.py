"""Allow or block urls by rules, and hosts without a rule by the links between hosts.

Trust flows from the hosts whose pages the rules allow, along links; distrust flows from the
hosts whose pages they block, against the links, since a page answers for what it links to.
Both are personalised PageRank over distinct host-to-host edges. A host with more distrust than
trust is blocked; one that neither reaches is allowed.

Everything is a DataFrame operation. A null url, or one without ``://``, has an empty host and
path and is allowed; a null page has no links.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrack.llm.storage import stored

DAMPING = 0.85
TOLERANCE = 1e-6     # the steps end when no score changes by a larger part of itself
STEPS_PER_TABLE = 4  # joins in one plan before the scores are written
# The host of an absolute link in a page.
LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """A url's host, with A-Z in lower case, and its path; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    authority = F.regexp_extract(rest, "^[^/?#]*", 0)
    tail = F.substring(rest, F.length(authority) + 1, F.length(rest))
    return _lower(authority), F.regexp_extract(tail, "^[^?#]*", 0)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain))
                           & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_scores(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of every host that either reaches: ``host, trust, distrust``.

    ``edges``: distinct ``source, target`` hosts. ``seeds``: ``host, trusted`` (boolean).
    """
    ways = (edges.select(F.lit(True).alias("trusted"), F.col("source").alias("host"),
                         F.col("target").alias("next"))
            .union(edges.select(F.lit(False), "target", "source")))
    degree = ways.groupBy("trusted", "host").agg(F.count("*").alias("degree"))
    ways = stored(ways.join(degree, ["trusted", "host"]), "host-edges")
    total = seeds.groupBy("trusted").agg(F.count("*").alias("total"))
    start = stored(seeds.join(F.broadcast(total), "trusted")
                   .select("trusted", "host", (1 / F.col("total")).alias("score")), "host-seeds")
    scores, moving = start, not ways.isEmpty()
    while moving:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(STEPS_PER_TABLE):
            moved = (scores.join(ways, ["trusted", "host"])
                     .select("trusted", F.col("next").alias("host"),
                             (DAMPING * F.col("score") / F.col("degree")).alias("score")))
            scores = (moved.union(start.withColumn("score", (1 - DAMPING) * F.col("score")))
                      .groupBy("trusted", "host").agg(F.sum("score").alias("score")))
        scores = stored(scores, "host-scores")
        # A host that was just reached has no score before, so the steps go on behind it.
        change = F.abs(F.col("score") - F.coalesce("before", F.lit(0.0)))
        moving = not (scores.join(before, ["trusted", "host"], "left")
                      .filter(change > TOLERANCE * F.col("score")).isEmpty())
    return scores.groupBy("host").agg(
        F.sum(F.when(F.col("trusted"), F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(~F.col("trusted"), F.col("score")).otherwise(0.0)).alias("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Every page (``page_id, url, html``) with ``host, path, rule, verdict, trust, distrust``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. The verdict is the rule's, else the
    one that the links give to the host.
    """
    host, path = url_parts(F.coalesce("url", F.lit("")))
    judged = (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    blocked = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "block"])
    seeds = (judged.filter("rule is not null").select("host", (~blocked).alias("trusted"))
             .distinct())
    edges = (pages.select(host.alias("source"),
                          F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1))
                          .alias("target"))
             .withColumn("target", _lower(F.col("target")))
             .filter("source != target and source != ''").distinct())
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return (judged.join(host_scores(edges, seeds), "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.when(F.col("rule").isNull(), by_host)
                    .otherwise(F.when(blocked, "block").otherwise("allow")).alias("verdict"),
                    "trust", "distrust"))
