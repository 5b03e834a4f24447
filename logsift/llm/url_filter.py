"""Allow and block lists for URLs, with block decisions carried over to aliases.

A rule names a host (it also fits every subdomain) and a path prefix; the longest
fitting rule decides.  Pages that declare another address as their own, through a
canonical link, an ``og:url`` property or a refresh redirect, are aliases of it.
All addresses linked that way form one component.  An address without a rule is
blocked when any address of its component is blocked; a page that a rule allows
stays allowed whatever its aliases are.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.llm.tables import free_names


class UrlRule(NamedTuple):
    """``verdict`` is ``allow`` or ``block``; ``path`` starts with ``/``."""

    verdict: str
    host: str
    path: str


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case, all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as a struct (length, allowed, rule), or null.

    Of rules of equal length an allowing one wins.  The rules are part of the plan,
    so keep them to a few thousand.
    """
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(
                F.lit(len(r.host + r.path)).alias("length"),
                F.lit(r.verdict == "allow").alias("allowed"),
                F.lit(r.host + r.path).alias("rule"),
            ),
        )
        for r in rules
    ]
    none = F.lit(None).cast("struct<length:int,allowed:boolean,rule:string>")
    return F.greatest(none, none, *fits)


def _address(url: Column) -> Column:
    """What identifies a page: host, path without a last slash, and query."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.concat(url_host(url), F.regexp_replace(url_path(url), "/+$", ""), query))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments carried out."""
    segments = F.split(path, "/")

    def step(so_far: Column, segment: Column) -> Column:
        up = F.slice(so_far, F.lit(1), F.greatest(F.size(so_far) - 1, F.lit(1)))
        return F.when(segment == ".", so_far).when(segment == "..", up).otherwise(F.concat(so_far, F.array(segment)))

    ends_open = F.element_at(segments, -1).isin(".", "..")
    kept = F.aggregate(segments, F.array().cast("array<string>"), step)
    return F.concat(F.array_join(kept, "/"), F.when(ends_open, "/").otherwise(""))


def resolve(base: Column, reference: Column) -> Column:
    """The absolute address of a link on page ``base``, as RFC 3986 resolves it.

    A link of another kind, such as ``mailto:``, stays as it is.
    """
    scheme, host, path = F.regexp_extract(base, r"(?s)^(.*?)://", 1), url_host(base), url_path(base)
    own = F.regexp_extract(reference, r"(?s)^([^?#]*)", 1)
    rest = F.regexp_extract(reference, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^(.*/)", 1))
    site = F.concat(scheme, F.lit("://"), host)
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, F.lit(":"), reference))
        .when((reference == "") | reference.startswith("#"), base)
        .when(reference.startswith("?"), F.concat(site, path, reference))
        .when(reference.startswith("/"), F.concat(site, _without_dots(own), rest))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, own)), rest))
    )


def _declared(html: Column) -> Column:
    """The addresses that a page's mark-up gives as its own."""

    def attribute(tags: Column, pattern: str) -> Column:
        return F.transform(tags, lambda tag: F.regexp_extract(tag, pattern, 1))

    href = r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)"""
    return F.concat(
        attribute(F.regexp_extract_all(html, F.lit(r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""), F.lit(0)), href),
        attribute(
            F.regexp_extract_all(html, F.lit(r"""(?i)<meta\b[^>]*\bproperty\s*=\s*["']?og:url\b[^>]*>"""), F.lit(0)),
            r"""(?i)\scontent\s*=\s*["']?([^"'\s>]+)""",
        ),
        attribute(
            F.regexp_extract_all(html, F.lit(r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""), F.lit(0)),
            r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""",
        ),
    )


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(url, target) for every address that a page declares as its own, made absolute."""
    found = pages.select(F.col(url).alias("url"), F.explode(_declared(F.col(html))).alias("to"))
    to = F.regexp_replace("to", "&(?:amp|#38|#x26);", "&")
    return found.where("to <> '' and instr(url, '://') > 0").select("url", resolve(F.col("url"), to).alias("target"))


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], links: DataFrame | None = None, url: str = "url", html: str = "html"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``links`` gives further alias pairs (url, target), such as redirects seen by a
    crawler; those in the pages' own mark-up are always used.  A null url, or one
    without ``://``, has an empty host and path and no aliases; no rule can fit it, so
    it is allowed.  Repeated rows get the same verdict each.  Columns of ``pages``
    with the names of the four new ones are replaced.
    """
    edges = alias_links(pages, url, html)
    if links is not None:
        edges = edges.unionByName(links.select("url", "target"))
    groups = connected_components(edges.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b")), "a", "b")
    # Each address is judged by its path as it stands in the link.
    ends = edges.select(F.explode(F.array("url", "target")).alias("end"))
    judged = rule_for(url_host(F.col("end")), url_path(F.col("end")), rules)
    condemned = ends.where(~judged["allowed"]).select(_address(F.col("end")).alias("node")).distinct()
    blocked = groups.join(condemned, "node").select("component").distinct()
    address, alias = free_names(pages, "_address", "_blocked")
    aliases = groups.join(blocked, "component").select(F.col("node").alias(address), F.lit(True).alias(alias))

    out = pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    out = out.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    out = out.withColumn(address, F.when(F.col("rule").isNull(), _address(F.col(url))))
    verdict = F.when(F.coalesce(F.col("rule.allowed"), F.col(alias).isNull()), "allow").otherwise("block")
    return out.join(aliases, address, "left").withColumn("verdict", verdict).withColumn("rule", F.col("rule.rule")).drop(address, alias)
