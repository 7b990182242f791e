"""Verdicts on URLs: host and path rules, carried over redirects and canonical links.

URLs that redirect to each other or name the same canonical URL are one document.  A URL
without a rule of its own takes the verdict of such aliases: allowed if any of them is
explicitly allowed, else blocked if any is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.phrases import LOWER, UPPER
from tidepool.llm.store import saved

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """From behind the host to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, verdict)`` for the distinct ``urls(url)`` that a rule fits.

    A rule fits its host and all hosts below it, if the URL's path starts with the rule's.
    The longest rule wins; of equally long ones that with the longer host.
    """
    labels = F.split(host(F.col("url")), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    candidates = urls.select("url", path(F.col("url")).alias("at"), F.explode(above).alias("host"))
    fits = candidates.join(rules.select("host", "path", "verdict"), "host").where(F.col("at").startswith(F.col("path")))
    rule = F.struct((F.length("host") + F.length("path")).alias("n"), F.length("host").alias("h"),
                    F.concat("host", "path").alias("rule"), "verdict")
    return fits.groupBy("url").agg(F.max(rule).alias("r")).select("url", "r.rule", "r.verdict")


def url_verdicts(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages(page_id, url)``.

    ``links(source, target)`` are redirects and canonical links; ``rules(host, path, verdict)``
    say ``allow`` or ``block``.  URLs that neither a rule nor an alias decides are allowed, as are
    null URLs and texts without ``://``.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"))
    urls = pages.select("url").union(links.select("source")).union(links.select("target")).where("url is not null").distinct()
    own = saved(ruled(urls, rules), "ruled-urls")
    aliases = connected_components(links.select(F.col("source").alias("a"), F.col("target").alias("b")))
    aliases = saved(aliases.withColumnRenamed("node", "url"), "url-aliases")
    groups = (aliases.join(own, "url").groupBy("component")
              .agg(F.min("verdict").alias("inherited")))  # "allow" sorts before "block"
    inherited = saved(aliases.join(groups, "component").select("url", "inherited"), "url-aliases")
    return (pages.join(own, "url", "left").join(inherited, "url", "left")
            .select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule",
                    F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict")))
