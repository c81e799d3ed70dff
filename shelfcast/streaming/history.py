"""Order history and series profiles kept up to date while files of both feeds land.

Each batch leaves what later steps need of it; the tables are then built from
all batches by the same rules as from whole feeds. So they always equal a full
recompute, whatever the order in which files land: a primary line that comes
late still removes the supplementary record that it blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.history import SERIES, series_lines
from shelfcast.operators.orders import (
    MATCH_KEYS, MERGED_COLUMNS, PRIMARY, SUPPLEMENT, feed_rank, positive_orders, tag_primary, tag_supplement, unseen_orders,
)
from shelfcast.sources.schemas import ORDER_LINES, ORDER_RECORDS
from shelfcast.streaming.batches import store_batches


def _receive(spark: SparkSession, lines: str, records: str, folder: str, prepare) -> DataFrame:
    """What ``prepare`` leaves of every positive row that has landed in either folder so far."""
    feeds = {PRIMARY: (lines, ORDER_LINES, tag_primary), SUPPLEMENT: (records, ORDER_RECORDS, tag_supplement)}
    for feed, (source, schema, tag) in feeds.items():
        store_batches(spark.readStream.schema(schema).parquet(source), lambda rows, tag=tag: prepare(tag(positive_orders(rows))),
                      f"{folder}/received/{feed}", f"{folder}/progress/{feed}")
    received = [spark.read.parquet(f"{folder}/received/{feed}").drop("batch") for feed in feeds]
    return received[0].unionByName(received[1])


def merge_received(rows: DataFrame) -> DataFrame:
    """The merged history of all received rows, which has every row once per feed and id.

    Copies block the same records, so they are dropped once, at the end. Rows are
    dealt out by id first; otherwise each task sorts all that it has read.
    """
    primary = rows.where(F.col("feed") == PRIMARY)
    merged = primary.unionByName(unseen_orders(rows.where(F.col("feed") == SUPPLEMENT), primary)).select(*MERGED_COLUMNS)
    return merged.repartition("feed", "source_id").dropDuplicates(["feed", "source_id"])


def update_order_history(spark: SparkSession, lines: str, records: str, folder: str) -> DataFrame:
    """Take in newly landed files and renew the merged history."""
    merge_received(_receive(spark, lines, records, folder, lambda batch: batch)).write.mode("overwrite").parquet(f"{folder}/history")
    return spark.read.parquet(f"{folder}/history")


def _earliest(column: str) -> F.Column:
    order = F.struct("order_date", feed_rank(F.col("feed")).alias("rank"), "source_id", F.col(column).alias("value"))
    return F.min(F.when(F.col(column).isNotNull(), order))


def _by_order_time(lines: DataFrame) -> DataFrame:
    """Lines added up by feed, series and order time, which is as fine as the feeds are compared."""
    return series_lines(lines).groupBy("feed", *MATCH_KEYS).agg(
        F.count("*").alias("n"), F.sum("qty").alias("total"), _earliest("sku_name").alias("name"), _earliest("unit").alias("unit"))


def update_series_profiles(spark: SparkSession, lines: str, records: str, folder: str) -> DataFrame:
    """Take in newly landed files and renew the profile of every series: first name and unit, mean quantity and lines."""
    parts = _receive(spark, lines, records, folder, _by_order_time)
    ordered = parts.where(F.col("feed") == PRIMARY)
    unseen = parts.where(F.col("feed") == SUPPLEMENT).join(ordered.select(*MATCH_KEYS), list(MATCH_KEYS), "left_anti")
    profiles = ordered.unionByName(unseen).groupBy(*SERIES).agg(
        F.min("name")["value"].alias("sku_name"), F.min("unit")["value"].alias("unit"),
        (F.sum("total") / F.sum("n")).alias("mean_qty"), F.sum("n").alias("n_lines"))
    profiles.write.mode("overwrite").parquet(f"{folder}/profiles")
    return spark.read.parquet(f"{folder}/profiles")
