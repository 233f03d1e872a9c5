"""Boilerplate lines of web sites: lines that a large share of a site's pages repeat.

For every host the pages that contain a line are counted and divided by the host's pages.
Lines above a ratio are dropped from all its pages. On a site of few pages, only lines that all
its pages hold are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslayers.llm.columns import body, settle

MAX_RATIO = 0.05
MIN_PAGES = 5
# Fewest pages of a site that show what repeats.
MIN_SITE = 3
_HIDDEN = r"(?is)<(script|style|noscript)\b.*?</\1\s*>|<!--.*?-->"
_BREAK = (r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|"
          r"html|head|body|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")


def host_of(url: Column) -> Column:
    """Host of an address in lower case, without user, port and a leading ``www.``; '' if none."""
    host = F.regexp_extract(body(url), r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.regexp_replace(F.lower(host), r"^www\.", "")


def visible_lines(html: Column) -> Column:
    """Lines of a page's text: block elements end a line, blank lines are left out."""
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace(body(html), _HIDDEN, ""), _BREAK, "\n"), "<[^>]*>", "")
    plain = F.regexp_replace(plain, r"[ \t\x0B\f\r]+", " ")
    return F.filter(F.transform(F.split(plain, "\n"), lambda x: F.trim(x)), lambda x: x != "")


def drop_boilerplate(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``key``, ``host``, ``text`` of the lines that stay, ``n_lines`` and ``n_dropped``.

    A line goes if more than ``max_ratio`` of the host's pages and at least ``min_pages`` of them
    hold it. On a host of fewer than ``min_pages`` pages, but at least ``MIN_SITE``, a line goes if
    all pages hold it. Pages without a host are one group. A missing page has no lines.

    A host has at most (lines per page / ``max_ratio``) such lines, so its list stays small.
    """
    # Stored once: finding the lines takes far longer than reading them again.
    split = settle(pages.select(F.col(key), host_of(F.col(url)).alias("host"), visible_lines(F.col(html)).alias("lines")))
    totals = split.groupBy("host").agg(F.count("*").alias("pages"))
    holding = (split.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
               .groupBy("host", "line").agg(F.count("*").alias("holding")).where(F.col("holding") >= min(min_pages, MIN_SITE)))
    common = (holding.join(totals, "host").where(
        (F.col("holding") > max_ratio * F.col("pages"))
        & (F.col("holding") >= F.least(F.lit(min_pages), F.col("pages"))))
              .groupBy("host").agg(F.collect_list("line").alias("common")))
    stays = F.filter("lines", lambda x: ~F.array_contains(F.coalesce("common", F.array().cast("array<bigint>")), F.xxhash64(x)))
    return split.join(common, "host", "left").select(
        key, "host", "lines", stays.alias("stays")).select(
        key, "host", F.array_join("stays", "\n").alias("text"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("stays")).alias("n_dropped"))
