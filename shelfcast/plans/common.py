"""Inputs shared by the jobs: the merged order history, its day span, decoded weather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.orders import merge_orders
from shelfcast.sources.orders import PRIMARY_COLUMNS
from shelfcast.session import ensure_checkpoint_dir
from shelfcast.sources.tables import TableSet
from shelfcast.sources.weather import decode_weather_archive


def tables(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)


def merged_history(t: TableSet) -> DataFrame:
    """Positive primary lines plus unseen supplementary records (feed, source_id, key columns)."""
    return merge_orders(t.order_lines().select(*PRIMARY_COLUMNS), t.order_records())


def reused_history(t: TableSet) -> DataFrame:
    """The merged history checkpointed to the shared folder, for jobs that read it several times.

    The series numbering, the lagged means and the global mean each consume
    the merged lines; without the cut every consumer would rescan both feeds
    and redo the anti join that merges them.
    """
    ensure_checkpoint_dir(t.spark)
    return merged_history(t).checkpoint()


def raw_order_days(t: TableSet) -> DataFrame:
    """Order days of both raw feeds: a cheap superset of the merged history's days."""
    day = F.to_date("order_date").alias("day")
    return (t.order_lines().select(day).unionByName(t.order_records().select(day))
            .where(F.col("day").isNotNull()))


def weather(t: TableSet) -> DataFrame:
    return decode_weather_archive(t.weather_archive())


def latest_order_day(t: TableSet) -> dt.date:
    """Last order day of the primary feed: the default run day."""
    row = t.order_lines().agg(F.max(F.to_date("order_date")).alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("the primary order feed has no dated lines")
    return row["d"]


def resolve_day(t: TableSet, as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return latest_order_day(t)
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def write_table(df: DataFrame, t: TableSet, name: str, partition_by: tuple[str, ...] = (),
                mode: str = "overwrite", in_ranges: bool = False) -> DataFrame:
    """Write a job's table under the inputs' output folder and return it read back.

    ``in_ranges`` tells that the rows already lie in ranges of the partition columns.
    """
    spark = t.spark
    path = t.output("tables", name)
    if partition_by and not in_ranges:
        # Ranges over the partition columns give each task a run of partitions
        # (few files); the hash of the other columns lets a large partition
        # split across tasks.
        df = df.repartitionByRange(*partition_by, F.xxhash64(*[c for c in df.columns if c not in partition_by]))
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the merged order history, used by the jobs'
# SQL statements below them as a common table expression. The tables are
# views named like the input tables.
MERGED_HISTORY_CTE = """
pos_lines AS (SELECT * FROM order_lines WHERE qty > 0 AND NOT isnan(qty)),
pos_records AS (SELECT * FROM order_records WHERE qty > 0 AND NOT isnan(qty)),
merged AS (
  SELECT 'primary' AS feed, line_id AS source_id, store_id, sku_id, sku_name, unit, order_date, qty
  FROM pos_lines
  UNION ALL
  SELECT 'supplement' AS feed, record_id AS source_id, store_id, sku_id, sku_name, unit, order_date, qty
  FROM pos_records s
  WHERE NOT EXISTS (
    SELECT 1 FROM pos_lines p
    WHERE p.store_id IS NOT DISTINCT FROM s.store_id AND p.sku_id IS NOT DISTINCT FROM s.sku_id
      AND p.order_date IS NOT DISTINCT FROM s.order_date))
"""

# Holiday features of any day d, as scalar expressions over the holiday list.
HOLIDAY_CTE = """
hol AS (SELECT DISTINCT holiday_date AS h FROM holidays WHERE holiday_date IS NOT NULL),
runs AS (
  SELECT min(h) AS run_start, max(h) AS run_end
  FROM (SELECT h, h - CAST(row_number() OVER (ORDER BY h) AS INTEGER) AS g FROM hol)
  GROUP BY g)
"""


def holiday_columns_sql(day: str) -> str:
    """SELECT-list fragment with the four holiday features of the date expression ``day``."""
    d2h = f"coalesce((SELECT min(h - {day}) FROM hol WHERE h > {day} AND h <= {day} + 7), 8)"
    return f"""
  CAST(CASE WHEN {day} IN (SELECT h FROM hol) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
  CAST(CASE WHEN {d2h} <= 3 THEN 1 ELSE 0 END AS INTEGER) AS is_pre_holiday,
  CAST({d2h} AS INTEGER) AS days_to_holiday,
  CAST(CASE WHEN {d2h} <= 3 THEN coalesce(
    (SELECT run_end - {day} FROM runs WHERE {day} + 1 BETWEEN run_start AND run_end), 0)
    ELSE 0 END AS INTEGER) AS holiday_length"""
