"""URL filters: path rules first, then a list of blocked canonical URLs.

The list may hold billions of URLs. A blocked Bloom filter of bounded size lets
only possible hits through to an exact hash join, which removes the filter's
false positives; all other pages are decided without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bloom import build_filter, may_contain

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host, path prefix, verdict); the longest rule that fits a URL decides.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Site names (the label before the registered domain) whose pages go on the block list.
BLOCKED_SITES = ["ads-track", "casino-win", "spam-farm", "adult-x", "cheap-pills", "free-bets"]

# Query parameters that track visitors and do not select a page.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL. The host runs from the first ``://`` to ``/``, ``?``,
    ``#`` or the end, with A-Z lower-cased; the path from there to ``?``, ``#`` or the
    end. Both are empty for null and for text without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def canonical_url(url: Column) -> Column:
    """One spelling for URLs of the same page: no scheme, ``www.``, ``m.``, fragment,
    tracking parameters or final slash, and the host in lower case."""
    host, path = url_parts(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, rf"(^|&)(?:{TRACKING})=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    page = F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, "/+$", ""))
    return F.when(host != "", F.concat(page, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _rule_fits(host: Column, path: Column, rule_host: str, rule_path: str) -> Column:
    on_host = (host == rule_host) | host.endswith("." + rule_host)
    return on_host & path.startswith(rule_path)


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: list[tuple[str, str, str]],
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every row of ``pages``: ``id_col``, host, path, rule, verdict, listed.

    ``rules`` are (host, path prefix, verdict). A rule fits its host and all its
    subdomains; the longest that fits gives the verdict. Without one, a page is
    blocked when its canonical URL is in the ``url`` column of ``blocked``
    (canonical URLs, repeats allowed) and allowed otherwise. ``listed`` tells whether
    it was found there; pages with a rule are not looked up (null).

    Null or malformed URLs have an empty host and path, no rule, and are allowed.
    Repeated rows are judged one by one; other columns of ``pages`` are not read.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    ordered = sorted(rules, key=lambda rule: len(rule[0] + rule[1]), reverse=True)
    pick = lambda value: F.coalesce(
        *[F.when(_rule_fits(F.col("host"), F.col("path"), h, p), F.lit(value(h, p, v))) for h, p, v in ordered],
        F.lit(None).cast("string"))
    parsed = pages.select(F.col(id_col), F.col(url_col).alias("url")).select(
        id_col, host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("canonical"))
    ruled = parsed.withColumns({"rule": pick(lambda h, p, v: h + p), "ruled": pick(lambda h, p, v: v)})

    listed = blocked.select(F.col("url").alias("listed_url")).where("listed_url IS NOT NULL").distinct()
    table = build_filter(listed.select(F.xxhash64("listed_url").alias("key")), "key")
    key = F.when(F.col("ruled").isNull(), F.xxhash64("canonical"))
    probed = ruled.withColumn("possible", may_contain(spark, table, key))

    clear = probed.where("NOT possible").withColumn(
        "listed", F.when(F.col("ruled").isNull(), F.lit(False)))
    checked = (
        probed.where("possible").join(listed, F.col("canonical") == F.col("listed_url"), "left")
        .withColumn("listed", F.col("listed_url").isNotNull()).drop("listed_url"))
    verdict = F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow"))
    return clear.unionByName(checked).select(id_col, "host", "path", "rule", verdict.alias("verdict"), "listed")


def urls_of_sites(pages: DataFrame, sites: list[str], url_col: str = "url") -> DataFrame:
    """A block list (column ``url``): the canonical URLs in ``pages`` of the named sites."""
    host, _ = url_parts(F.col(url_col))
    site = F.element_at(F.split(F.regexp_replace(host, r"^(www|m|blog)\.", ""), r"\."), 1)
    return pages.where(site.isin(sites)).select(canonical_url(F.col(url_col)).alias("url")).distinct()


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every crawled page by the path rules and the URLs of blocked sites."""
    pages = read_table(spark, root, "pages")
    return judge_urls(pages, urls_of_sites(pages, BLOCKED_SITES), RULES)
