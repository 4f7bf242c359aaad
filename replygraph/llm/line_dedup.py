"""Dropping a site's boilerplate lines, in built-in functions only.

A line is boilerplate where it stands on more than a given share of its site's pages.
Menus, banners and licence notes are common on their own site however rare they are
elsewhere, and an ordinary sentence that a few sites share is left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replygraph.operators.iteration import materialize_observed, sized_broadcast
from replygraph.sources.tables import read_table

MAX_SHARE = 0.05
# On a small site two pages with a line may be copies of one page; three mean repetition.
MIN_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``site, line`` with the hash of each line on more than ``max_share`` of its site's
    pages and on ``min_pages`` at least. A site has at most its mean number of lines per
    page divided by ``max_share``. Blank lines are none."""
    filled = F.filter(_lines(F.col(text_col)), lambda line: F.trim(line) != "")
    pages = docs.select(F.col(site_col).alias("site"), F.array_distinct(F.transform(filled, _line_hash)).alias("lines"))
    counts = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
    totals = docs.groupBy(F.col(site_col).alias("site")).agg(F.count(F.lit(1)).alias("pages"))
    return counts.where(F.col("n") >= min_pages).alias("c").join(totals.alias("t"), F.expr("c.site <=> t.site")).where(
        F.col("n") > F.col("pages") * max_share).select("c.site", "line")


def drop_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text", dropped_col: str = "dropped_lines",
                     max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` without its sites' boilerplate lines, and how many each row lost in ``dropped_col``.

    A page that would lose all its text stays as it is: its lines are frequent because
    the whole page is copied, which is for near-duplicate removal to judge. Null texts
    stay null, rows without a site form a site of their own, and repeated rows count as
    pages. A column named ``dropped_col`` is replaced.
    """
    docs = docs.drop(dropped_col)
    found, seen = materialize_observed(boilerplate(docs, site_col, text_col, max_share, min_pages), n=F.count(F.lit(1)))
    by_site = found.groupBy("site").agg(F.collect_list("line").alias("lines")).select(F.struct("*").alias("_boilerplate"))
    joined = docs.join(sized_broadcast(by_site, seen["n"] or 0), F.col(site_col).eqNullSafe(F.col("_boilerplate.site")), "left")
    text = F.col(text_col)
    rest = F.when(F.col("_boilerplate").isNotNull(), F.array_join(F.filter(
        _lines(text), lambda line: ~F.array_contains("_boilerplate.lines", _line_hash(line))), "\n"))
    joined = joined.withColumn("_rest", rest).withColumn("_rest", F.when(F.trim(F.translate("_rest", "\n", "")) != "", F.col("_rest")))
    dropped = F.coalesce(F.size(_lines(text)) - F.size(_lines(F.col("_rest"))), F.lit(0))
    kept = {text_col: F.coalesce("_rest", text)}
    return joined.select(*[kept.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns],
                         F.when(F.col("_rest").isNull(), 0).otherwise(dropped).alias(dropped_col))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the boilerplate lines of their source."""
    return drop_boilerplate(read_table(spark, data_dir, "documents")).select("doc_id", "source", "text", "dropped_lines")
