"""Allow and block pages by URL rules that also reach their aliases.

Pages that redirect to each other or name the same canonical page are one page
under several addresses.  A page that no rule fits takes the decision of its
aliases.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsift.operators.components import connected_components
from panelsift.session import materialize

_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_HREF = r"(?is)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)"
_TARGET = r"(?is)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """Lower-case host with its port, empty if ``url`` is null or has no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to the query or fragment, empty if ``url`` is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_address(url: Column) -> Column:
    """Hash of all but scheme and fragment, null if ``url`` is null or has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.xxhash64(url_host(url), rest))


def _without_dots(url: Column) -> Column:
    """The URL with ``.`` and ``..`` in its path resolved."""
    path = url_path(url)
    steps = F.split(F.when(path.rlike(r"/\.\.?$"), F.concat(path, F.lit("/"))).otherwise(path), "/")
    kept = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda kept, step: F.when(step == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1))))
        .when(step == ".", kept)
        .otherwise(F.concat(kept, F.array(step))),
    )
    start = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    rest = F.regexp_extract(url, r"(?s)^[^?#]*(.*)$", 1)
    return F.when(path.contains("/."), F.concat(start, F.array_join(kept, "/"), rest)).otherwise(url)


def alias_links(pages: DataFrame) -> DataFrame:
    """``url, target`` for canonical links and redirects in ``pages(url, html)``.

    Relative targets are resolved against the page's URL.  Those with a scheme
    but no ``://``, such as ``mailto:``, are left out.
    """
    targets = F.array(
        F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), _HREF, 1),
        F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), _TARGET, 1),
    )
    target = F.col("target")
    own = F.regexp_extract("url", r"(?s)^(.*?:)//[^/?#]*", 0)
    absolute = (
        F.when(target.startswith("//"), F.concat(F.regexp_extract("url", r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(own, target))
        .when(target.rlike("^[a-zA-Z][a-zA-Z0-9+.-]*:"), F.when(target.rlike("^[^:]*://"), target))
        .when(target.startswith("?"), F.concat(own, url_path(F.col("url")), target))
        .when(target.startswith("#"), F.col("url"))
        .when(target != "", F.concat(own, F.regexp_extract(url_path(F.col("url")), "(?s)^(.*)/", 1), F.lit("/"), target))
    )
    links = pages.where("url LIKE '%://%' AND html IS NOT NULL").select("url", F.explode(targets).alias("target"))
    links = links.withColumn("target", F.regexp_replace("target", "(?i)&(amp|#38|#x26);", "&"))
    return links.select("url", absolute.alias("target")).where("target <> ''").select("url", _without_dots(F.col("target")).alias("target"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` of the longest rule that fits, for distinct ``urls(host, path)``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the path starts with the rule's.  Of two fitting rules of
    the same length, one that allows wins.
    """
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    listed = rules.select(F.col("host").alias("end"), F.col("path").alias("start"), F.col("verdict"))
    rule = F.concat("end", "start")
    return (
        urls.select("host", "path", F.explode(ends).alias("end"))
        .join(listed, "end")
        .where(F.col("path").startswith(F.col("start")))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length(rule).alias("n"), (F.col("verdict") == "allow").alias("allows"), rule.alias("rule"), "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url, html)``.

    Without a fitting rule, ``rule`` is null and the verdict comes from the
    aliases that redirects and canonical links connect: ``block`` if a rule
    blocks one of them and none allows one, else ``allow``.  Scheme and
    fragment do not tell aliases apart, the query does.  A URL without ``://``
    has no aliases.
    """

    def parts(url: str) -> list[Column]:
        return [url_address(F.col(url)).alias("address"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")]

    links = materialize(alias_links(pages).distinct())
    rows = pages.select("page_id", *parts("url"))
    ends = links.select(*parts("url")).unionByName(links.select(*parts("target"))).distinct()
    fits = materialize(fitting_rules(rows.select("host", "path").unionByName(ends.select("host", "path")).distinct(), rules))
    members = connected_components(links.select(url_address(F.col("url")).alias("a"), url_address(F.col("target")).alias("b")))
    known = ends.join(fits, ["host", "path"]).select(F.col("address").alias("node"), "verdict")
    decided = (
        members.join(known, "node")
        .groupBy("component")
        .agg(F.max((F.col("verdict") == "allow").cast("int")).alias("allowed"))
        .select("component", F.when(F.col("allowed") == 1, "allow").otherwise("block").alias("shared"))
    )
    aliases = members.join(decided, "component").select(F.col("node").alias("address"), "shared")
    return (
        rows.join(fits, ["host", "path"], "left")
        .join(aliases, "address", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"))
    )
