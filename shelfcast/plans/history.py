"""Series history jobs: numbering, lagged means, profiles, global mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import history as ops
from shelfcast.plans.common import MERGED_HISTORY_CTE, merged_history, reused_history, tables


def global_mean(spark: SparkSession, root: str) -> DataFrame:
    return ops.global_mean(merged_history(tables(spark, root)))


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.series_profile(merged_history(tables(spark, root)))


def recent_mean(spark: SparkSession, root: str) -> DataFrame:
    return ops.recent_mean(merged_history(tables(spark, root)))


def sequence_orders(spark: SparkSession, root: str) -> DataFrame:
    seq = ops.sequence_orders(merged_history(tables(spark, root)))
    return seq.select("feed", "source_id", "store_id", "sku_id", "order_date", "seq_no")


def lagged_rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    hist = ops.history_features(reused_history(tables(spark, root)))
    return hist.select("feed", "source_id", "store_id", "sku_id", "order_date", "qty",
                       "hist_avg_90d", "hist_avg_180d")


def impute_history(spark: SparkSession, root: str) -> DataFrame:
    merged = reused_history(tables(spark, root))
    filled = ops.impute_history(ops.history_features(merged), ops.global_mean_value(merged))
    return filled.select("feed", "source_id", "hist_avg_90d", "hist_avg_180d")


def series_history_features(spark: SparkSession, root: str) -> DataFrame:
    merged = reused_history(tables(spark, root))
    filled = ops.impute_history(ops.history_features(merged), ops.global_mean_value(merged))
    return (filled.where(F.col("order_date").isNotNull())
            .select("feed", "source_id", "store_id", "sku_id", "seq_no", "hist_avg_90d", "hist_avg_180d"))


# Reference SQL (DuckDB) of the history jobs. Series order: order_date,
# primary before supplement, source_id.
_SERIES_ORDER = "order_date, CASE WHEN feed = 'primary' THEN 0 ELSE 1 END, source_id"
_SERIES_LINES = "store_id IS NOT NULL AND sku_id IS NOT NULL AND order_date IS NOT NULL"

GLOBAL_MEAN_SQL = f"WITH {MERGED_HISTORY_CTE} SELECT avg(qty) AS global_mean, count(*) AS n_lines FROM merged"

SERIES_PROFILE_SQL = f"""
WITH {MERGED_HISTORY_CTE}
SELECT store_id, sku_id,
  arg_min(sku_name, struct_pack(a := order_date, b := CASE WHEN feed = 'primary' THEN 0 ELSE 1 END,
          c := source_id)) FILTER (WHERE sku_name IS NOT NULL) AS sku_name,
  arg_min(unit, struct_pack(a := order_date, b := CASE WHEN feed = 'primary' THEN 0 ELSE 1 END,
          c := source_id)) FILTER (WHERE unit IS NOT NULL) AS unit,
  avg(qty) AS mean_qty, count(*) AS n_lines
FROM merged WHERE {_SERIES_LINES}
GROUP BY store_id, sku_id
"""

RECENT_MEAN_SQL = f"""
WITH {MERGED_HISTORY_CTE},
ranked AS (
  SELECT store_id, sku_id, qty,
         row_number() OVER (PARTITION BY store_id, sku_id ORDER BY order_date DESC,
           CASE WHEN feed = 'primary' THEN 0 ELSE 1 END DESC, source_id DESC) AS r
  FROM merged WHERE {_SERIES_LINES})
SELECT store_id, sku_id, avg(qty) AS recent_mean FROM ranked WHERE r <= 10 GROUP BY store_id, sku_id
"""

SEQUENCE_ORDERS_SQL = f"""
WITH {MERGED_HISTORY_CTE}
SELECT feed, source_id, store_id, sku_id, order_date,
       row_number() OVER (PARTITION BY store_id, sku_id ORDER BY {_SERIES_ORDER}) AS seq_no
FROM merged WHERE {_SERIES_LINES}
"""

_LAGGED = f"""
numbered AS (
  SELECT *,
    CASE WHEN count(qty) OVER w90 >= 3 THEN avg(qty) OVER w90 END AS hist_avg_90d,
    CASE WHEN count(qty) OVER w180 >= 5 THEN avg(qty) OVER w180 END AS hist_avg_180d,
    row_number() OVER (PARTITION BY store_id, sku_id ORDER BY {_SERIES_ORDER}) AS seq_no
  FROM merged WHERE {_SERIES_LINES}
  WINDOW w90 AS (PARTITION BY store_id, sku_id ORDER BY {_SERIES_ORDER} ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING),
         w180 AS (PARTITION BY store_id, sku_id ORDER BY {_SERIES_ORDER} ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING)),
all_lines AS (
  SELECT feed, source_id, store_id, sku_id, order_date, qty, hist_avg_90d, hist_avg_180d, seq_no FROM numbered
  UNION ALL
  SELECT feed, source_id, store_id, sku_id, order_date, qty, NULL, NULL, NULL FROM merged WHERE NOT ({_SERIES_LINES}))
"""

LAGGED_ROLLING_MEAN_SQL = f"""
WITH {MERGED_HISTORY_CTE}, {_LAGGED}
SELECT feed, source_id, store_id, sku_id, order_date, qty, hist_avg_90d, hist_avg_180d FROM all_lines
"""

IMPUTE_HISTORY_SQL = f"""
WITH {MERGED_HISTORY_CTE}, {_LAGGED}
SELECT feed, source_id,
  coalesce(hist_avg_90d, (SELECT avg(qty) FROM merged)) AS hist_avg_90d,
  coalesce(hist_avg_180d, (SELECT avg(qty) FROM merged)) AS hist_avg_180d
FROM all_lines
"""

SERIES_HISTORY_FEATURES_SQL = f"""
WITH {MERGED_HISTORY_CTE}, {_LAGGED}
SELECT feed, source_id, store_id, sku_id, seq_no,
  coalesce(hist_avg_90d, (SELECT avg(qty) FROM merged)) AS hist_avg_90d,
  coalesce(hist_avg_180d, (SELECT avg(qty) FROM merged)) AS hist_avg_180d
FROM all_lines WHERE order_date IS NOT NULL
"""
