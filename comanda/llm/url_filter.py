"""URL block and allow rules that also reach redirects and canonical addresses.

An address may be known under several names: a page that redirects, or names
its canonical address, stands for the same document as the target.  Connected
components over those links carry a rule's decision to every alias.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.components import connected_components

#: Verdict, host and path prefix.  A rule holds for the host and all its subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
_LINK = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
_TARGET = r"""(?i)\burl\s*=\s*['"]?([^"'\s>]+)"""


def _ascii_lower(text: Column) -> Column:
    """A-Z to a-z; other letters stay, unlike with ``lower``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (after the first ``://``, lower-cased) and path of an address; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (
        _ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)),
        F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1),
    )


def best_rule(host: str, path: str, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    # The last condition that is tested first is the longest one.
    for verdict, domain, prefix in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        inside = (F.col(host) == domain) | F.col(host).endswith(f".{domain}")
        fits = F.when(
            inside & F.col(path).startswith(prefix),
            F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict")),
        ).otherwise(fits)
    return fits


def address(url: Column) -> Column:
    """An address without scheme and fragment, its host lower-cased; a host alone gets the path ``/``."""
    rest = F.regexp_replace(F.regexp_replace(url, r"^[^:/?#]*://", ""), r"(?s)#.*$", "")
    host = F.regexp_extract(rest, r"^[^/?]*", 0)
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    return F.concat(_ascii_lower(host), F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source`` and ``target`` addresses of canonical links and refresh redirects in the pages."""
    found = pages.where(F.col(url).isNotNull()).select(
        url,
        F.explode(F.array(
            F.regexp_extract(F.regexp_extract(html, _LINK, 0), _HREF, 1),
            F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), _TARGET, 1),
        )).alias("to"),
    ).where("to != ''")
    site = F.regexp_extract(url, r"^[^:/?#]*://[^/?#]*", 0)
    target = (
        F.when(F.col("to").rlike("^[^:/?#]+://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
        .when(F.col("to").startswith("/"), F.concat(site, "to"))
        .otherwise(F.concat(F.regexp_extract(F.regexp_replace(url, r"(?s)[?#].*$", ""), r"(?s)^.*/", 0), "to"))
    )
    return found.select(address(F.col(url)).alias("source"), address(target).alias("target"))


def judge_urls(
    pages: DataFrame, links: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES
) -> DataFrame:
    """Append ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``links`` holds pairs of aliases as ``page_links`` gives them.  A page's own
    longest rule decides.  A page without one takes its aliases' decision: an
    explicit allow wins over a block, and no decision at all means allow.
    Alias addresses count whether or not a page was fetched for them.  Null
    and malformed addresses have an empty host and are allowed.
    """
    host, path = host_and_path(url)
    rows = (
        pages.withColumn("host", host).withColumn("path", path)
        .withColumn("__rule", best_rule("host", "path", rules))
        .withColumn("__address", address(F.col(url)))
    )
    members = connected_components(links).withColumn("__url", F.concat(F.lit("x://"), "node"))
    host, path = host_and_path("__url")
    members = members.withColumn("__host", host).withColumn("__path", path)
    decided = members.select("component", best_rule("__host", "__path", rules)["verdict"].alias("v"))
    # "allow" sorts before "block", so the least decision is the one that takes precedence.
    decisions = decided.groupBy("component").agg(F.min("v").alias("__alias_verdict"))
    aliases = members.join(decisions, "component").select(F.col("node").alias("__address"), "__alias_verdict")
    return (
        rows.join(aliases, "__address", "left")
        .withColumn("rule", F.col("__rule.rule"))
        .withColumn("verdict", F.coalesce("__rule.verdict", "__alias_verdict", F.lit("allow")))
        .drop("__rule", "__address", "__alias_verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every fetched page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    judged = judge_urls(pages.select("page_id", "url"), page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")
