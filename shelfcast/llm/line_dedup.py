"""Removal of boilerplate lines, told by the number of sites that they occur on.

For each distinct line a HyperLogLog sketch of its sites is aggregated. Where
the estimate is near the threshold, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.shared import cut, text_of

#: Lines on at least so many sites are boilerplate.
LEAST_SITES = 8
SKETCH_BITS = 10
#: Estimates this close to the threshold are checked; the sketch's standard error is 3 %.
MARGIN = 0.15


def line_key(line: Column) -> Column:
    """Two independent 64-bit hashes of the line without the white space around it."""
    line = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.struct(F.xxhash64(F.lit(0), line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def boilerplate(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """``key, sites`` of the lines in ``key, site`` that occur on enough sites; a null site counts for none."""
    spread = cut(lines.groupBy("key").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
                 .select("key", F.hll_sketch_estimate("sketch").alias("sites"))
                 .where(F.col("sites") >= least_sites * (1 - MARGIN)))
    near = F.col("sites") <= least_sites * (1 + MARGIN)
    exact = (lines.join(spread.where(near).select("key"), "key", "left_semi").distinct()
             .groupBy("key").agg(F.count("site").alias("sites")).where(F.col("sites") >= least_sites))
    return spread.where(~near).unionByName(exact)


def remove_boilerplate(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """``doc_id, text, n_lines, n_removed`` for every row, with the lines that many sites share taken out.

    Lines end with a line feed; the white space around them does not matter,
    and blank lines always stay. A null text stays null and has no lines. Rows
    that share a ``doc_id`` keep their own texts. Other columns are ignored; an
    empty table gives no rows.
    """
    lines = (docs.select("doc_id", F.col(site).alias("site"), F.explode(F.split(text_of(docs), "\n")).alias("line"))
             .where(F.col("line").rlike(r"\S")).select("doc_id", "site", line_key(F.col("line")).alias("key")))
    common = cut(boilerplate(lines.select("key", "site"), least_sites))
    removed = (lines.select("doc_id", "key").join(common.select("key"), "key", "left_semi")
               .groupBy("doc_id").agg(F.collect_set("key").alias("removed")))
    kept = F.when(F.col("removed").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("removed", line_key(line))))
    return (docs.select("doc_id", F.split("text", "\n").alias("lines")).join(removed, "doc_id", "left")
            .select("doc_id", "lines", kept.alias("kept"))
            .select("doc_id", F.array_join("kept", "\n").alias("text"),
                    F.coalesce(F.size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("bigint").alias("n_removed")))
