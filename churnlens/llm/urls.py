"""Block and allow decisions for urls, carried over redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import ascii_lower, components, table

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

#: Host, path prefix and action.
EXAMPLE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
                 ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def address(url: Column) -> Column:
    """What servers answer alike: host, path without a last slash, and query; neither scheme nor fragment."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), query))


def unescaped(value: Column) -> Column:
    """An attribute's value with ``&amp;``, ``&lt;``, ``&gt;``, ``&quot;``, ``&apos;`` and numeric references as signs."""
    named = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}

    def sign(part: Column) -> Column:
        digits = F.regexp_extract(part, r"^&#[xX]?0*([0-9a-fA-F]{1,7});$", 1)
        code = F.conv(digits, 16, 10).cast("long")
        code = F.when(part.rlike("^&#[xX]"), code).otherwise(F.conv(digits, 10, 10).cast("long"))
        out = F.when(~part.startswith("&") | ~part.endswith(";"), part)
        for name, meant in named.items():
            out = out.when(ascii_lower(part) == name, F.lit(meant))
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        return out.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(part)

    parts = F.regexp_extract_all(value, F.lit(r"&(?:[a-zA-Z]+|#[0-9]+|#[xX][0-9a-fA-F]+);|&|[^&]+"), F.lit(0))
    return F.when(value.contains("&"), F.array_join(F.transform(parts, sign), "")).otherwise(value)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source, target) for each page that names a canonical url or refreshes to another one."""
    url, to = F.col("source"), F.col("href")
    base = F.concat(F.substring_index(url, "://", 1), F.lit("://"), host_of(url))
    target = (F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), to)
              .when(to.startswith("//"), F.concat(F.substring_index(url, "://", 1), F.lit(":"), to))
              .when(to.startswith("/"), F.concat(base, to))
              .otherwise(F.concat(base, F.regexp_replace(path_of(url), "[^/]*$", ""), to)))
    html = F.col(html_col)
    hrefs = F.array(F.regexp_extract(html, _CANONICAL, 1), F.regexp_extract(html, _REFRESH, 1))
    return (pages.where(html.isNotNull() & F.col(url_col).contains("://"))
            .select(F.col(url_col).alias("source"), F.explode(hrefs).alias("href"))
            .where(F.col("href") != "").withColumn("href", unescaped(F.col("href"))).select("source", target.alias("target")))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, action) for each distinct url that a rule fits; the longest one wins, and allow before block.

    ``rules`` has host, path and action. Each url looks up its host and the
    domains above it, so the lookup is an equality join for any number of rules.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    looked = (urls.select("url").where("url is not null").distinct()
              .select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
              .where("host != ''").select("url", "path", F.explode(domains).alias("domain")))
    rules = rules.select(F.col("host").alias("domain"), F.col("path").alias("prefix"), "action")
    best = F.max(F.struct((F.length("domain") + F.length("prefix")).alias("size"), F.col("action") == "allow",
                          F.concat("domain", "prefix").alias("rule"), "action"))
    return (looked.join(rules, "domain").where(F.col("path").startswith(F.col("prefix")))
            .groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.action"))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, url_col: str = "url",
               html_col: str | None = "html", default: str = "allow") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    A url that a rule fits follows the rule. Others follow their aliases: urls
    that are connected over ``redirects`` (source, target; optional), over
    canonical links and refreshes in the pages, or that differ in scheme,
    fragment or a last slash only. One allowed alias allows them, else one
    blocked alias blocks them, else ``default`` holds.

    Null urls and those without ``://`` have an empty host and path, no rule
    and no alias. Repeated rows are judged alike. Columns named like a result
    are replaced.
    """
    links = [page_links(pages, url_col, html_col)] if html_col else []
    links += [redirects.select("source", "target")] if redirects is not None else []
    urls = pages.select(F.col(url_col).alias("url")).where(F.col("url").contains("://"))
    groups = None
    if links:
        linked = links[0] if len(links) == 1 else links[0].unionByName(links[1])
        groups = components(linked.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")))
        urls = urls.unionByName(linked.select(F.explode(F.array("source", "target")).alias("url")))
    ruled = match_rules(urls, rules)
    # a url's alias group: its component, or the address alone
    known = ruled.select(address(F.col("url")).alias("node"), (F.col("action") == "allow").alias("allowed"))
    out = pages.drop("host", "path", "rule", "verdict", "_url", "_node", "_group").withColumns(
        {"_url": F.col(url_col), "_node": address(F.col(url_col))})
    if groups is not None:
        known = known.join(groups, "node", "left").select(F.coalesce("component", "node").alias("node"), "allowed")
        groups = groups.select(F.col("node").alias("_node"), F.col("component").alias("_group"))
        out = out.join(groups, "_node", "left").withColumn("_node", F.coalesce("_group", "_node")).drop("_group")
    aliases = known.groupBy("node").agg(F.max("allowed").alias("_alias")).withColumnRenamed("node", "_node")
    ruled = ruled.select(F.col("url").alias("_url"), "rule", F.col("action").alias("_action"))
    verdict = F.coalesce("_action", F.when(F.col("_alias"), "allow").when(~F.col("_alias"), "block"), F.lit(default))
    return (out.join(ruled, "_url", "left").join(aliases, "_node", "left")
            .withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col)), "verdict": verdict})
            .drop("_url", "_node", "_action", "_alias"))


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(a).alias("action"))
        for h, p, a in EXAMPLE_RULES])))
    judged = judge_urls(table(spark, data_dir, "pages").select("page_id", "url", "html"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")
