"""Order-feed jobs: scans, cleaning, merging, ingestion and the quality report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import local_day_bounds, local_midnight
from shelfcast.functions.calendar import normalize_dates as add_iso_day
from shelfcast.operators import orders as ops
from shelfcast.operators.orders import CLEAN_COLUMNS, line_problem
from shelfcast.plans.common import MERGED_HISTORY_CTE, latest_order_day, merged_history, tables, write_table
from shelfcast.sources import orders as src
from shelfcast.sources.schemas import ORDER_KEY_COLUMNS


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    """The primary feed as delivered, typed by name."""
    return src.read_orders(spark, tables(spark, root).path("order_lines"))


def read_optional_orders(spark: SparkSession, root: str) -> DataFrame:
    """The supplementary feed as delivered; empty when the source is missing."""
    return src.read_optional_orders(spark, tables(spark, root).path("order_records"))


def positive_orders(spark: SparkSession, root: str) -> DataFrame:
    return ops.positive_orders(read_orders(spark, root))


def unseen_orders(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    sup = t.order_records().select("record_id", *ORDER_KEY_COLUMNS)
    return ops.unseen_orders(sup, t.order_lines().select(*src.PRIMARY_COLUMNS))


def merge_orders(spark: SparkSession, root: str) -> DataFrame:
    return merged_history(tables(spark, root))


def merged_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds read with declared schemas and merged; a missing supplement counts as empty."""
    return merged_history(tables(spark, root))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    merged = merged_history(tables(spark, root))
    return add_iso_day(merged).select("feed", "source_id", "order_day", "day_text")


def order_quality_report(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Row counts of each feed by reason, written as the quality report of ``run``, by default named for the time.

    Reports of other runs stay; one that is repeated under its name is replaced.
    """
    t = tables(spark, root)
    run = run or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    report = ops.order_quality_report(t.order_lines(), t.order_records())
    return write_table(report.coalesce(1), t, f"order_quality_report/run={run}").select("feed", "reason", "rows", "qty")


def clean_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of primary lines: one row per line_id; invalid rows with a reason.

    Re-delivered copies of a line_id are identical, so both parts drop their
    own copies. The clean lines come in ranges of ``order_day``, in which copies
    meet as well: they are shuffled once, also when the day partitions the table.
    """
    tagged = lines.withColumn("problem", line_problem())
    clean = tagged.where(F.col("problem").isNull()).withColumn("order_day", F.to_date("order_date")).select(*CLEAN_COLUMNS)
    key = ["order_day", "line_id"]
    return clean.repartitionByRange(*key).dropDuplicates(key), tagged.where(F.col("problem").isNotNull()).dropDuplicates(["line_id"])


def order_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the primary feed into a clean table partitioned by order day, bad rows quarantined.

    Both outputs are fully overwritten, so a rerun or a restart after a
    failure gives the same table.
    """
    t = tables(spark, root)
    clean, quarantine = clean_order_lines(t.order_lines())
    write_table(quarantine, t, "order_lines_quarantine")
    out = write_table(clean, t, "order_lines_clean", partition_by=("order_day",), in_ranges=True)
    return out.select(*CLEAN_COLUMNS)


def order_records_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the optional supplementary records: one row per record_id, positive quantities only."""
    t = tables(spark, root)
    recs = t.order_records().dropDuplicates(["record_id"])
    keep = ops.is_positive(F.col("qty"))
    write_table(recs.where(~keep).withColumn("problem", F.lit("qty_not_positive_or_missing")),
                t, "order_records_quarantine")
    out = write_table(recs.where(keep).select("record_id", *ORDER_KEY_COLUMNS), t, "order_records_clean")
    return out.select("record_id", *ORDER_KEY_COLUMNS)


def late_affected_series(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Series needing a feature refresh because lines for earlier days arrived after ``cutoff``.

    The default cutoff is the store-local start of the last order day.
    """
    t = tables(spark, root)
    if cutoff is None:
        cutoff = local_day_bounds(latest_order_day(t))[0]
    return ops.late_affected_series(t.order_lines(), t.order_records(), cutoff, local_midnight(cutoff))


# Reference SQL (DuckDB) of the order jobs.
POSITIVE_ORDERS_SQL = """
SELECT line_id, store_id, sku_id, sku_name, unit, order_date, qty
FROM order_lines WHERE qty > 0 AND NOT isnan(qty)
"""

UNSEEN_ORDERS_SQL = f"""
WITH {MERGED_HISTORY_CTE}
SELECT record_id, store_id, sku_id, sku_name, unit, order_date, qty FROM pos_records s
WHERE NOT EXISTS (
  SELECT 1 FROM pos_lines p
  WHERE p.store_id IS NOT DISTINCT FROM s.store_id AND p.sku_id IS NOT DISTINCT FROM s.sku_id
    AND p.order_date IS NOT DISTINCT FROM s.order_date)
"""

MERGED_ORDER_HISTORY_SQL = f"WITH {MERGED_HISTORY_CTE} SELECT * FROM merged"

NORMALIZE_DATES_SQL = f"""
WITH {MERGED_HISTORY_CTE}
SELECT feed, source_id, CAST(order_date AS DATE) AS order_day,
       strftime(CAST(order_date AS DATE), '%Y-%m-%d') AS day_text
FROM merged
"""

ORDER_QUALITY_REPORT_SQL = """
WITH blocking AS (
  SELECT DISTINCT store_id, sku_id, order_date FROM order_lines WHERE qty > 0 AND NOT isnan(qty)),
rows_ AS (
  SELECT 'primary' AS feed, line_id AS id, store_id, sku_id, order_date, qty, FALSE AS blocked,
         row_number() OVER (PARTITION BY line_id) AS copy_no
  FROM order_lines
  UNION ALL
  SELECT 'supplement', record_id, store_id, sku_id, order_date, qty,
         EXISTS (SELECT 1 FROM blocking b WHERE b.store_id IS NOT DISTINCT FROM r.store_id
                 AND b.sku_id IS NOT DISTINCT FROM r.sku_id AND b.order_date IS NOT DISTINCT FROM r.order_date),
         row_number() OVER (PARTITION BY record_id)
  FROM order_records r),
reasons AS (
  SELECT feed, qty,
    CASE WHEN copy_no > 1 THEN 'duplicate'
         WHEN qty IS NULL OR isnan(qty) THEN 'qty_missing'
         WHEN qty <= 0 THEN 'qty_not_positive'
         WHEN store_id IS NULL OR sku_id IS NULL OR order_date IS NULL THEN 'key_missing'
         WHEN blocked THEN 'blocked'
         ELSE 'kept' END AS reason
  FROM rows_)
SELECT feed, reason, count(*) AS rows,
       sum(CASE WHEN qty IS NOT NULL AND NOT isnan(qty) THEN qty END) AS qty
FROM reasons GROUP BY feed, reason
"""

ORDER_LINES_INGEST_SQL = """
SELECT DISTINCT line_id, store_id, sku_id, sku_name, unit, order_date, CAST(order_date AS DATE) AS order_day,
       qty, loaded_at
FROM order_lines
WHERE qty > 0 AND NOT isnan(qty) AND store_id IS NOT NULL AND sku_id IS NOT NULL AND order_date IS NOT NULL
"""

ORDER_RECORDS_INGEST_SQL = """
SELECT DISTINCT record_id, store_id, sku_id, sku_name, unit, order_date, qty
FROM order_records WHERE qty > 0 AND NOT isnan(qty)
"""

LATE_AFFECTED_SERIES_SQL = """
WITH cut AS (
  SELECT max(CAST(order_date AS DATE)) AS d FROM order_lines),
bounds AS (
  SELECT CAST(d AS TIMESTAMP) - INTERVAL 8 HOUR AS cutoff_utc, CAST(d AS TIMESTAMP) AS local_midnight FROM cut),
p AS (SELECT DISTINCT line_id, store_id, sku_id, order_date, qty, loaded_at
      FROM order_lines WHERE qty > 0 AND NOT isnan(qty)),
r AS (SELECT DISTINCT record_id, store_id, sku_id, order_date, qty, recorded_at
      FROM order_records s WHERE qty > 0 AND NOT isnan(qty)
        AND NOT EXISTS (SELECT 1 FROM p WHERE p.store_id IS NOT DISTINCT FROM s.store_id
          AND p.sku_id IS NOT DISTINCT FROM s.sku_id AND p.order_date IS NOT DISTINCT FROM s.order_date)),
arrived AS (
  SELECT store_id, sku_id, order_date, qty, epoch_us(loaded_at) AS at_us FROM p
  UNION ALL SELECT store_id, sku_id, order_date, qty, epoch_us(recorded_at) FROM r)
SELECT store_id, sku_id, count(*) AS late_lines, sum(qty) AS late_qty, min(order_date) AS earliest_order_date
FROM arrived, bounds
WHERE at_us > epoch_us(cutoff_utc) AND order_date < local_midnight
  AND store_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY store_id, sku_id
"""
