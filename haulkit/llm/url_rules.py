"""Allow and block decisions for URLs, carried over redirects and canonical links.

A rule names a host and a path prefix and fits that host and its subdomains;
the longest fitting rule decides.  A URL that no rule fits takes the decision
of its aliases: pages that redirect to each other or name the same canonical
address form a connected component.  An allowed member keeps its component's
undecided members allowed even if another member is blocked; otherwise one
blocked member blocks them.  With no decided alias a URL is allowed.

Defined results: a null URL or one without ``://`` has an empty host and path,
fits no rule and is allowed; repeated rows are judged row by row; null pages and
empty tables work; further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkit.llm.components import connected_components
from haulkit.llm.storage import keep, read_table


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

#: Tags that send a reader, or a crawler, to another address.
LINK_TAGS = (
    r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
)


def _part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; A-Z lower-cased."""
    return _lower(_part(url, r"(?s)^.*?://([^/?#]*)"))


def path_of(url: Column) -> Column:
    return _part(url, r"(?s)^.*?://[^/?#]*([^?#]*)")


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of name and verdict; null if none does."""
    fitting = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fitting = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
                         ).otherwise(fitting)
    return fitting


def address_of(url: Column) -> Column:
    """``url`` without its fragment, scheme and host lower-cased; empty without ``://``."""
    return F.concat(_lower(_part(url, r"(?s)^(.*?://[^/?#]*)")), _part(url, r"(?s)^.*?://[^/?#]*([^#]*)"))


def resolve(url: str, target: str) -> str:
    """The address that ``target``, as written in the page at ``url``, leads to."""
    target = unescape(target)
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", target):
        return target
    try:
        return urljoin(url, target)
    except ValueError:  # a malformed host
        return ""


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b): a page's address and the one its redirect or canonical link names."""
    named = F.array(*[F.regexp_extract(F.coalesce("html", F.lit("")), tag, 1) for tag in LINK_TAGS])
    links = pages.select("url", F.explode(named).alias("to")).filter((F.col("to") != "") & F.col("url").contains("://"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            to = map(resolve, batch["url"].to_pylist(), batch["to"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["url"], pa.array(to, pa.string())], names=["url", "to"])

    return links.mapInArrow(run, "url string, to string").select(
        address_of(F.col("url")).alias("a"), address_of(F.col("to")).alias("b")).filter("b != ''")


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url, html)."""
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    members = connected_components(keep(alias_links(pages), "alias-links"))
    ruled = members.withColumn("fit", fitting_rule(host_of(F.col("node")), path_of(F.col("node")), rules))
    allowed, blocked = (F.max((F.col("fit.verdict") == v).cast("int")) for v in ("allow", "block"))
    decided = (ruled.groupBy("component").agg(allowed.alias("allowed"), blocked.alias("blocked"))
               .filter("blocked = 1 and coalesce(allowed, 0) = 0").select("component"))
    aliases = members.join(decided, "component").select(F.col("node").alias("alias"))  # one row per address
    return judged.join(aliases, address_of(F.col("url")) == F.col("alias"), "left").select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("alias").isNotNull(), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
