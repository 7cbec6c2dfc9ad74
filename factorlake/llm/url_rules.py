"""URL rules that also reach the aliases of a page.

A rule names a host, with all its subdomains, and the beginning of a path; the
longest rule that fits a url decides. Addresses that redirect to each other or
name each other as canonical are the same page: their classes are the connected
components of these links, and a url without a rule of its own takes the
decision of its class. If the class has both decisions, an explicit allow goes
before a block; without any decision a url is allowed.

Everything is a DataFrame operation. Rules are a policy list and become one
expression; the links are joined, so their number is not bounded.

A null url, and one without "://", has an empty host and path, fits no rule and
is allowed. Rows that share an id or a url are judged one by one.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.components import components
from factorlake.llm.storage import stored


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host(url: Column) -> Column:
    """From "://" to the next / ? or #, A-Z as a-z."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """From behind the host to ? or #."""
    return _part(url, 2)


def matched_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct of the longest fitting rule, like `example.com/en/`, and its
    verdict; null where none fits. `rules` has pairs of rule and verdict."""
    found = []
    for rule, verdict in sorted(rules, key=lambda pair: (-len(pair[0]), pair)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def address(url: Column) -> Column:
    """A url without its fragment, which never reaches a server."""
    return F.substring_index(url, "#", 1)


def _without_dots(path: Column) -> Column:
    """A path that begins with /, its segments "." and ".." carried out."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), lambda found, part: (
        F.when(part == "..", F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0)))).when(part == ".", found).otherwise(F.concat(found, F.array(part)))))
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def resolved(target: Column, url: Column) -> Column:
    """The full address that `target` means on the page at `url` (RFC 3986)."""
    site = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*", 0)
    folder = F.regexp_extract(F.concat(F.lit("/"), F.substring(path(url), 2, 1 << 30)), r"(?s)\A.*/", 0)
    full = (F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.substring_index(url, "//", 1), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("?"), F.concat(site, path(url), target))
            .when(target.startswith("#"), F.concat(address(url), target))
            .otherwise(F.concat(site, folder, target)))
    parts = r"(?s)\A([^/?#]*://[^/?#]*)(/[^?#]*)(.*)\z"
    dotted = full.rlike(r"\A[^/?#]*://[^?#]*/\.\.?([/?#]|\z)")
    return F.when(dotted, F.concat(F.regexp_extract(full, parts, 1), _without_dots(F.regexp_extract(full, parts, 2)), F.regexp_extract(full, parts, 3))).otherwise(full)


def canonical_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(from_url, to_url) for pages whose html names a canonical address or
    refreshes to another one; relative addresses start from the page's own."""
    html = F.col(html_column)
    tag = F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    named = F.regexp_extract(tag, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    moved = F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    marked = pages.where(F.lower(html).rlike("canonical|http-equiv"))
    targets = marked.select(F.col(url_column).alias("from_url"), F.explode(F.array(named, moved)).alias("to"))
    return targets.where("to != '' and from_url is not null").select("from_url", resolved(F.col("to"), F.col("from_url")).alias("to_url"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], links: DataFrame, url_column: str = "url") -> DataFrame:
    """`pages` with host, path, rule and verdict. `links` has (from_url, to_url)."""
    nodes = components(links.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b")))
    decided = matched_rule(host(F.col("node")), path(F.col("node")), rules)["verdict"]
    classes = (nodes.groupBy("component").agg(F.max(decided == "allow").alias("allowed"), F.max(decided == "block").alias("blocked"))
               .where("blocked and not allowed"))
    # Only the urls that a class blocks are needed: all others are allowed.
    blocked = stored(nodes.join(classes, "component", "left_semi").select(F.col("node").alias("__blocked")), "blocked-aliases")

    url = F.col(url_column)
    parts = pages.withColumns({"host": host(url), "path": path(url)})
    ruled = parts.withColumn("__rule", matched_rule(F.col("host"), F.col("path"), rules))
    joined = ruled.join(blocked, address(url) == F.col("__blocked"), "left")
    verdict = F.coalesce("__rule.verdict", F.when(F.col("__blocked").isNotNull(), "block"), F.lit("allow"))
    return joined.withColumns({"rule": F.col("__rule.rule"), "verdict": verdict}).drop("__rule", "__blocked")
