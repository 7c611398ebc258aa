"""URL allow and block rules, applied by a sorted sweep over reversed-host keys.

A rule names a host and a path prefix. Written as `com.example#/de/` (labels reversed,
then the path), everything it covers on that host is one interval of sorted keys, and
two rules are either nested or disjoint. The sweep sorts rule starts, rule ends and URLs
together. The number of open rules at a URL is the height of the stack there, and the
last rule that opened at this height is the innermost one that still covers the URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.slices import ordered_slices, small_side

_START, _URL, _END = 0, 1, 2
_URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Text between the first `://` and the next `/`, `?` or `#`, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL_PARTS, 1), F.lit("")), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Text from the end of the host up to `?` or `#`; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("#"), path).cast("binary")


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every row of `pages` by the most specific rule that covers its URL.

    `rules` has the columns host, path and verdict. A rule covers its host and all
    subdomains where the URL's path starts with the rule's path. The rule with the most
    host labels wins, then the one with the longest path; of rules that are equal in host
    and path, the greatest verdict counts (`block` before `allow`). Rules with a null are ignored.

    Returns the columns of `pages` with host, path, rule (host and path joined, null if no
    rule fits) and verdict (`default` if no rule fits) in place of any that bear these names.
    A null URL, or one without `://`, has an empty host and path. Repeated rows stay.
    """
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    rules = (
        rules.dropna(subset=["host", "path", "verdict"])
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .withColumn("labels", _labels(F.col("host")))
    )
    # At most one number for each possible count of host labels, of which DNS allows 127.
    depths = sorted(r[0] for r in rules.select(F.size("labels")).distinct().collect())
    rule = F.struct(F.concat("host", "path").alias("rule"), "verdict")
    nothing = F.lit(None)
    urls = (
        pages.select("host", "path").distinct()
        .withColumn("labels", _labels(F.col("host")))
        .withColumn("depth", F.explode(F.array(*map(F.lit, depths)).cast("array<int>")))
        .where(F.col("depth") <= F.size("labels"))
    )
    start = _key(F.col("labels"), F.col("path"))
    events = (
        rules.select(start.alias("key"), F.lit(_START).alias("kind"), F.lit(1).alias("opens"), rule.alias("found"),
                     nothing.cast("string").alias("host"), nothing.cast("string").alias("path"), nothing.cast("int").alias("depth"))
        # No UTF-8 text holds the byte FF, so this sorts after all that begins with the key.
        .unionByName(rules.select(F.concat(start, F.lit(b"\xff")).alias("key"), F.lit(_END).alias("kind"), F.lit(-1).alias("opens")), allowMissingColumns=True)
        .unionByName(urls.select(_key(F.slice("labels", 1, F.col("depth")), F.col("path")).alias("key"), F.lit(_URL).alias("kind"),
                                 F.lit(0).alias("opens"), "host", "path", "depth"), allowMissingColumns=True)
    )
    found = _innermost(ordered_slices(events, "key", "kind"))
    best = found.groupBy("host", "path").agg(F.max_by("found", "depth").alias("found"))
    return (
        pages.join(best, ["host", "path"], "left")
        .select(*(pages[c] for c in pages.columns), best["found"]["rule"].alias("rule"),
                F.coalesce(best["found"]["verdict"], F.lit(default)).alias("verdict"))
    )


def _innermost(events: DataFrame) -> DataFrame:
    """URL rows under at least one rule, with the innermost such rule in `found`."""
    earlier_slices = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("slice").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    is_start = F.col("kind") == _START

    opened = events.groupBy("slice").agg(F.sum("opens").alias("n"))
    opened = opened.select("slice", F.coalesce(F.sum("n").over(earlier_slices), F.lit(0)).alias("before"))
    stacked = (
        events.join(small_side(opened), "slice")
        .withColumn("height", F.col("before") + F.sum("opens").over(so_far))
        .where((F.col("kind") != _END) & (F.col("height") > 0))
    )
    # The rule on top of each height when a slice begins, from the slices before it.
    tops = stacked.groupBy("slice", "height").agg(F.max_by("found", F.when(is_start, F.col("key"))).alias("top"))
    above = Window.partitionBy("height").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select("slice", "height", F.last("top", ignorenulls=True).over(above).alias("top"))
    level = Window.partitionBy("slice", "height").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        stacked.join(small_side(tops), ["slice", "height"])
        .withColumn("found", F.coalesce(F.last("found", ignorenulls=True).over(level), F.col("top")))
        .where(F.col("kind") == _URL)
    )
