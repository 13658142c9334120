"""URL filter whose block decisions follow redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased;
    empty for null or without ``://``."""
    return F.translate(F.regexp_extract(_rest(url), "^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (host, path, verdict) that fits, as a struct
    (chars, rule, verdict), or null.  A rule fits its host and all subdomains if
    the path starts with the rule's."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("chars"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in rules]
    return F.greatest(*fits, F.lit(None).cast("struct<chars:int,rule:string,verdict:string>"))


def _address(url: Column) -> Column:
    """A url as a node of the link graph: without fragment, host lower-cased."""
    plain = F.regexp_replace(url, "#.*$", "")
    return F.concat(F.substring_index(plain, "://", 1), F.lit("://"), host_of(plain),
                    F.regexp_extract(_rest(plain), "(?s)^[^/?#]*(.*)", 1))


def _absolute(link: Column, base: Column) -> Column:
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    scheme, root = F.substring_index(base, "://", 1), F.regexp_extract(base, "^[^/?#]*://[^/?#]*", 0)
    folder = F.regexp_extract(path_of(base), "^.*/", 0)
    return (F.when(F.instr(link, "://") > 0, link)
            .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
            .when(link.startswith("/"), F.concat(root, link))
            .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), link)))


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b): addresses that pages name as their canonical address or redirect to."""
    found = F.explode(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1)))
    return (pages.where(F.instr("url", "://") > 0).select("url", found.alias("link")).where("link <> ''")
            .select(_address(F.col("url")).alias("a"), _address(_absolute(F.col("link"), F.col("url"))).alias("b"))
            .where("a <> b"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]],
               redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) per row of ``pages`` (page_id, url, html).

    A url that a rule fits gets that rule's verdict.  The others follow their
    aliases: addresses connected by redirects (``redirects``: a, b) and canonical
    links of pages.  If a rule allows one of them, the url is allowed; else, if a
    rule blocks one, it is blocked; else it is allowed.  Null urls, urls without
    ``://`` and null html have no aliases.  Rows are returned as often as they occur."""
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(_address(F.col("a")).alias("a"), _address(F.col("b")).alias("b")))
    linked = connected_components(links, "a", "b")
    nodes = linked.unionByName(linked.select(F.col("component").alias("node"), "component").distinct())
    known = nodes.withColumn("said", matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"])
    # "allow" sorts before "block", so the least verdict of a component decides.
    decided = known.groupBy("component").agg(F.min("said").alias("by_alias")).where("by_alias = 'block'")
    blocked = nodes.join(decided, "component").select(F.col("node").alias("address"), "by_alias")
    own = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                       _address(F.col("url")).alias("address"))
    return (own.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
            .join(blocked, "address", "left")
            .select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", "by_alias", F.lit("allow")).alias("verdict")))
