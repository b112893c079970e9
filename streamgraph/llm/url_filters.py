"""Allow and block rules for addresses, and their spread to aliases.

A redirect or canonical link says that two addresses lead to one page. The
connected components of these links are such pages; a block decision about one
of a page's addresses holds for all of them, unless a rule allows the address
or one of its aliases.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgraph.operators.components import connected_components
from streamgraph.session import materialize

#: Rule sets up to this many rules are sent to all executors.
MAX_BROADCAST_RULES = 1_000_000
#: Query parameters that don't change what a page shows.
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\s\"'>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\bcontent\s*=\s*[\"']?[^\"'>]*?url\s*=\s*[\"']?([^\s\"'>]+)"
_BASE = r"(?is)<base\b[^>]*\bhref\s*=\s*[\"']?([^\s\"'>]+)"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)//([^/?#]*)([^?#]*)(\??[^#]*)(.*)"


def host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, ``?`` or ``#``, A-Z
    lower-cased; empty without ``://`` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def page_key(url: Column) -> Column:
    """One string for addresses that differ only in scheme, fragment, a final
    slash or tracking parameters; null for what has no host."""
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, _ADDRESS, 3), TRACKING + "&?", ""), "[?&]$", "")
    return F.when(host(url) != "", F.concat(host(url), F.regexp_replace(path(url), "/$", ""), query))


def _once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), function), 1)


def _parts(url: Column) -> Column:
    """Scheme, host, path, query and fragment, each with its own marks."""
    return F.array(*[F.regexp_extract(url, _PARTS, i) for i in range(1, 6)])


def _without_dots(url: Column) -> Column:
    """``url`` with the segments ``.`` and ``..`` of its path carried out."""
    step = lambda kept, s: F.when(s == "..", F.slice(kept, F.lit(1), F.greatest(F.lit(1), F.size(kept) - 1))).when(s == ".", kept).otherwise(F.concat(kept, F.array(s)))
    fold = lambda segments: F.array_join(F.aggregate(F.slice(segments, F.lit(2), F.size(segments)), F.array(F.lit("")), step), "/")
    path_of = lambda p: _once(F.split(F.regexp_replace(p[2], r"/(\.\.?)$", "/$1/"), "/"), fold)
    return F.when(url.rlike(r"^[^?#]*/\.\.?(?:[/?#]|$)"), _once(_parts(url), lambda p: F.concat(p[0], F.lit("//"), p[1], path_of(p), p[3], p[4]))).otherwise(url)


def resolve(target: Column, base: Column) -> Column:
    """The absolute address that ``target`` means on a page at ``base``."""

    def join(p: Column) -> Column:
        root = F.concat(p[0], F.lit("//"), p[1])
        return (
            F.when(target.rlike(_SCHEME), target)
            .when(F.startswith(target, F.lit("//")), F.concat(p[0], target))
            .when(F.startswith(target, F.lit("/")), F.concat(root, target))
            .when(F.startswith(target, F.lit("?")), F.concat(root, p[2], target))
            .when(F.startswith(target, F.lit("#")), F.concat(root, p[2], p[3], target))
            .otherwise(F.concat(root, F.lit("/"), F.regexp_extract(p[2], "(?s)^/(.*/)", 1), target))
        )

    return _once(_once(_parts(base), join), _without_dots)


def links_in_pages(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source, target``: each page's address with the absolute address of
    its canonical link and of its immediate redirect, if it has them. Relative
    ones start from the page's address, or from its ``base`` element."""
    html, url = F.col(html_col), F.col(url_col)
    within = lambda word, pattern: F.when(F.contains(F.lower(html), F.lit(word)), F.regexp_extract(html, pattern, 1))
    found = pages.select(url.alias("source"), html.alias("html"), F.explode(F.array(within("canonical", _CANONICAL), within("refresh", _REFRESH))).alias("target")).where("target != ''")
    base = F.regexp_extract("html", _BASE, 1)
    target = F.regexp_replace("target", "(?i)&(?:amp|#38|#x26);", "&")
    start = F.when(base != "", resolve(base, F.col("source"))).otherwise(F.col("source"))
    return found.select("source", resolve(target, start).alias("target")).where(F.col("target").rlike(_SCHEME + "//"))


def _apply_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path`` with the longest rule that fits, its string and verdict."""
    known = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict")
    )
    if known.count() <= MAX_BROADCAST_RULES:
        known = F.broadcast(known)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    tried = addresses.select("host", "path", F.explode(suffixes).alias("rule_host")).join(known, "rule_host")
    fits = tried.where(F.startswith("path", F.col("rule_path")))
    # of equally long rules (one listed with both verdicts) allow wins
    rank = F.struct(F.length("rule").alias("length"), (F.col("rule_verdict") == "allow").alias("allowed"), F.col("rule").alias("rule"), F.col("rule_verdict").alias("verdict"))
    return fits.groupBy("host", "path").agg(F.max(rank).alias("best")).select("host", "path", "best.rule", F.col("best.verdict").alias("rule_verdict"))


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id, url, host, path, rule, verdict`` for each row of ``pages``.

    ``rules`` has ``host, path, verdict`` (allow or block): a rule fits its
    host and all subdomains if the path starts with its path, and the longest
    fitting rule decides. Addresses that no rule fits are blocked if they are
    an alias, through ``links`` (``source, target``), of a blocked address and
    of no allowed one, and allowed otherwise. Null addresses and those without
    a host are allowed; repeated rows are judged each.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    edges = links.select(page_key(F.col("source")).alias("a"), page_key(F.col("target")).alias("b")).where("a != b")
    classes = connected_components(edges)
    # linked addresses count even where pages lack them
    ends = links.select(F.explode(F.array("source", "target")).alias("url"))
    urls = rows.select("url").unionByName(ends).select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    decided = materialize(_apply_rules(urls.where("host != ''").distinct(), rules), "url-rules")

    explicit = rows.select("url").unionByName(ends).distinct().select(page_key(F.col("url")).alias("node"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    members = explicit.join(classes, "node").join(decided, ["host", "path"])
    blocked = members.groupBy("component").agg(F.max(F.col("rule_verdict") == "block").alias("any_block"), F.max(F.col("rule_verdict") == "allow").alias("any_allow"))
    bad = classes.join(blocked.where("any_block and not any_allow"), "component").select("node", F.lit(True).alias("alias_blocked"))

    own = rows.select("id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), page_key(F.col("url")).alias("node"))
    judged = own.join(decided, ["host", "path"], "left").join(bad, "node", "left")
    method = F.when(F.col("alias_blocked"), "block").otherwise("allow")
    return judged.select("id", "url", "host", "path", "rule", F.coalesce("rule_verdict", method).alias("verdict"))
