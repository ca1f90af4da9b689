"""Removing boilerplate lines from web pages by how common they are on their site.

A menu entry or footer stands on most pages of its host, whatever other hosts do.
So lines are counted per host, in pages, and those on too large a share of the
host's pages are dropped.

Sites vary their footers by language and section, so each one is on a few hundredths
of the pages only.  On 64,102 pages of 60 hosts, the shares of long repeated lines had two peaks:
below 0.0025, where a few articles share a sentence, and from 0.01 to 0.03, where
footers lie.  The ratio is in the gap between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.scratch import Scratch

#: Tags within a line; all others, comments, scripts and styles end one.
_INLINE = r"(?i)</?(?:a|abbr|b|code|em|i|s|small|span|strong|sub|sup|u)(?:\s[^>]*)?>"
_BREAKS = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[^>]*>|\n"


def html_lines(html: Column) -> Column:
    """The non-blank text lines of a page, trimmed; null for null."""
    pieces = F.transform(F.split(F.regexp_replace(html, _INLINE, ""), _BREAKS), lambda line: F.trim(line))
    return F.filter(pieces, lambda line: line != "")


def boilerplate(lines: DataFrame, max_share: float, min_pages: int, scratch: Scratch) -> DataFrame:
    """(site, common): hashes of the lines that are on more than ``max_share`` of a site's pages.

    ``lines`` has one row per page with ``site`` and ``lines``.  Pages of a site count as one
    for a line if the longest of their other lines is the same, or an article that
    is stored in several versions would vanish.  A site has at most
    its mean number of lines per page divided by ``max_share`` of them, so the list
    stays short however large the site is.
    """
    # Every page also has a null line, which counts the pages, so that they are parsed only once.
    hashed = lines.select("site", F.transform(F.array_distinct("lines"), lambda line: F.struct(F.length(line).alias("length"), F.xxhash64(line).alias("line"))).alias("lines"))
    longest = hashed.withColumn("longest", F.array_max("lines"))
    both = longest.withColumn("second", F.array_max(F.filter("lines", lambda line: line != F.col("longest"))))
    hashes = F.concat(F.array(F.lit(None).cast("bigint")), "lines.line")
    page = F.when(F.col("line") == F.col("longest.line"), F.col("second.line")).otherwise(F.col("longest.line"))
    each = both.select("site", "longest", "second", F.explode(hashes).alias("line")).select("site", "line", page.alias("page")).distinct()
    counts = scratch.keep(each.groupBy("site", "line").agg(F.count("*").alias("n")).where((F.col("n") >= min_pages) | F.col("line").isNull()), "counts")
    pages = counts.where("line is null").select("site", F.col("n").alias("pages"))
    common = counts.where("line is not null").join(pages, "site").where(F.col("n") > max_share * F.col("pages"))
    return common.groupBy("site").agg(F.collect_set("line").alias("common"))


def drop_boilerplate(pages: DataFrame, site: Column, lines: Column, max_share: float = 0.0075, min_pages: int = 2) -> DataFrame:
    """Add ``text`` (the lines that stay), ``n_lines`` and ``n_dropped`` to every page.

    A line goes if more than ``max_share`` of its site's pages have it, and at
    least ``min_pages``; repetitions within a page and versions of a page count once.  Pages without a site
    (null) are one site together with those whose site is empty.  A page
    without lines gets an empty text.  Existing columns of these names are replaced.
    """
    own = ["text", "n_lines", "n_dropped"]
    held = pages.select(
        F.struct(*(pages[c] for c in pages.columns if c not in own)).alias("row"),
        F.coalesce(site, F.lit("")).alias("site"),
        F.coalesce(lines, F.array().cast("array<string>")).alias("lines"),
    )
    # Written first, so that Spark knows whether the lists are small enough to broadcast.
    scratch = Scratch(pages.sparkSession, "line-dedup")
    known = scratch.keep(boilerplate(held.select("site", "lines"), max_share, min_pages, scratch), "common")
    stay = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("common", F.xxhash64(line)), F.lit(False)))
    kept = held.join(known, "site", "left").withColumn("stay", stay)
    return kept.select("row.*", F.array_join("stay", "\n").alias("text"), F.size("lines").alias("n_lines"), (F.size("lines") - F.size("stay")).alias("n_dropped"))
