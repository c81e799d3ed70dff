"""Feature-table jobs and the error bars of simple predictors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_MODEL, FEATURES, SCORING_KEYWORDS, TRAINING_KEYWORDS
from shelfcast.functions.rounding import round_exact
from shelfcast.operators import features as ops
from shelfcast.operators.model import split_holdout as add_holdout
from shelfcast.plans.common import (
    HOLIDAY_CTE, MERGED_HISTORY_CTE, holiday_columns_sql, merged_history, raw_order_days, resolve_day,
    reused_history, tables, weather, write_table,
)
from shelfcast.plans.weather import ARCHIVE_ROWS_CTE, AS_OF_CTE, SUMMARY_CTE
from shelfcast.session import ensure_checkpoint_dir
from shelfcast.sources.tables import TableSet


def training_features(t: TableSet, as_of: dt.date | None = None) -> DataFrame:
    """Identified feature rows of every dated merged line (up to ``as_of`` when given).

    The merged history feeds the series numbering, the lagged means, the
    lines outside any series and the global mean; it is checkpointed once to
    the shared folder so the feed merge (an anti join over both feeds) runs a
    single time and a lost executor recomputes from the checkpoint.
    """
    ensure_checkpoint_dir(t.spark)
    merged = merged_history(t)
    if as_of is not None:
        merged = ops.history_up_to(merged, as_of)
    merged = merged.checkpoint()
    return ops.training_features(merged, t.store_regions(), weather(t), t.holidays(), raw_order_days(t))


def enriched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    out = ops.enriched_order_lines(merged_history(t), t.store_regions(), weather(t), t.holidays(),
                                   raw_order_days(t))
    return out.select("feed", "source_id", "store_id", "sku_id", "sku_name", "order_date", "qty", "region",
                      "temp_max", "temp_min", "rain_mm", *ops.CALENDAR_FEATURES, *ops.KEYWORD_FEATURES)


def training_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ops.training_matrix(training_features(tables(spark, root)))


def training_features_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the identified feature table partitioned by month of order date; return it read back."""
    t = tables(spark, root)
    feats = training_features(t)
    cols = feats.columns
    feats = feats.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    return write_table(feats, t, "training_features", partition_by=("order_month",)).select(*cols)


def as_known_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write training rows that know no more than the daily run did on the morning of each order; return them read back."""
    t = tables(spark, root)
    rows = ops.as_known_features(reused_history(t), t.order_lines(), t.order_records(), t.store_regions(), t.weather_forecasts(),
                                 t.region_coords(), t.holidays())
    return write_table(rows, t, "as_known_training_rows")


def scoring_matrix(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    t = tables(spark, root)
    day = resolve_day(t, as_of)
    m = ops.scoring_matrix(reused_history(t), t.store_regions(), t.weather_forecasts(), t.region_coords(),
                           t.holidays(), day)
    return m.select("store_id", "sku_id", *FEATURES)


def split_holdout(spark: SparkSession, root: str) -> DataFrame:
    lines = ops.dated_lines(merged_history(tables(spark, root)))
    return add_holdout(lines, DEFAULT_MODEL.holdout_fraction, DEFAULT_MODEL.seed).select(
        "feed", "source_id", "is_holdout")


def _id_holdout(feats: DataFrame) -> DataFrame:
    return feats.withColumn("_hold", F.pmod(F.col("source_id"), F.lit(100)) < 15)


def holdout_mae(spark: SparkSession, root: str) -> DataFrame:
    """MAE of a history-mean predictor on an id-based holdout, as the run summary publishes it."""
    feats = _id_holdout(training_features(tables(spark, root))).where("_hold")
    out = feats.agg(F.avg(F.abs(F.col("qty") - F.col("hist_avg_90d"))).alias("mae"),
                    F.count(F.lit(1)).alias("n"))
    return out.withColumn("mae_2dp", round_exact(F.col("mae"), 2))


def mean_baseline_mae(spark: SparkSession, root: str) -> DataFrame:
    """MAE of predicting the training mean on an id-based holdout."""
    lines = _id_holdout(ops.dated_lines(merged_history(tables(spark, root))))
    train_mean = lines.where(~F.col("_hold")).agg(F.avg("qty")).scalar()
    hold = lines.where("_hold")
    out = hold.agg(F.avg(F.abs(F.col("qty") - train_mean)).alias("baseline_mae"),
                   F.count(F.lit(1)).alias("n_holdout"))
    return out.select(train_mean.alias("train_mean"), "baseline_mae", "n_holdout")


# Reference SQL (DuckDB) of the feature tables.
def _keyword_sql(rules) -> str:
    parts = []
    for flag, words in rules.items():
        cond = " OR ".join(f"contains(sku_name, '{w}')" for w in words)
        parts.append(f"CAST(coalesce({cond}, FALSE) AS INTEGER) AS {flag}")
    return ",\n  ".join(parts)


_CALENDAR_SQL = """
  CAST(month(order_date) AS INTEGER) AS month, CAST(quarter(order_date) AS INTEGER) AS quarter,
  CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN day(order_date) >= 25 THEN 1 ELSE 0 END AS INTEGER) AS is_month_end,
  CAST(CASE WHEN month(order_date) IN (5, 6, 7, 8) THEN 1 ELSE 0 END AS INTEGER) AS is_summer,
  CAST(CASE WHEN month(order_date) IN (11, 12, 1, 2) THEN 1 ELSE 0 END AS INTEGER) AS is_winter"""

ENRICHED_CTE = f"""
{MERGED_HISTORY_CTE}, {ARCHIVE_ROWS_CTE}, {HOLIDAY_CTE},
days AS (SELECT DISTINCT CAST(order_date AS DATE) AS day FROM merged WHERE order_date IS NOT NULL),
hfeat AS (SELECT day, {holiday_columns_sql('day')} FROM days),
enriched AS (
  SELECT m.*, r.region, coalesce(w.temp_max, 28.0) AS temp_max, coalesce(w.temp_min, 22.0) AS temp_min,
    coalesce(w.rain_mm, 0.0) AS rain_mm, {_CALENDAR_SQL},
    h.is_holiday, h.is_pre_holiday, h.days_to_holiday, h.holiday_length,
    {_keyword_sql(TRAINING_KEYWORDS)}
  FROM merged m LEFT JOIN store_regions r ON m.store_id = r.store_id
  LEFT JOIN weather w ON w.region = r.region AND w.date = CAST(m.order_date AS DATE)
  JOIN hfeat h ON h.day = CAST(m.order_date AS DATE)
  WHERE m.order_date IS NOT NULL)
"""

_SERIES_ORDER = "order_date, CASE WHEN feed = 'primary' THEN 0 ELSE 1 END, source_id"

TRAINING_FEATURES_CTE = f"""
{ENRICHED_CTE},
lagged AS (
  SELECT feed, source_id, order_date, store_id, sku_id,
    CASE WHEN count(qty) OVER w90 >= 3 THEN avg(qty) OVER w90 END AS h90,
    CASE WHEN count(qty) OVER w180 >= 5 THEN avg(qty) OVER w180 END AS h180,
    row_number() OVER (PARTITION BY store_id, sku_id ORDER BY {_SERIES_ORDER}) AS rn
  FROM merged WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND order_date IS NOT NULL
  WINDOW w90 AS (PARTITION BY store_id, sku_id ORDER BY {_SERIES_ORDER} ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING),
         w180 AS (PARTITION BY store_id, sku_id ORDER BY {_SERIES_ORDER} ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING)),
lagged_one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, source_id, rn) AS k FROM lagged) WHERE k = 1),
features AS (
  SELECT e.*, coalesce(l.h90, (SELECT avg(qty) FROM merged)) AS hist_avg_90d,
    coalesce(l.h180, (SELECT avg(qty) FROM merged)) AS hist_avg_180d
  FROM (SELECT *, CASE WHEN store_id IS NOT NULL AND sku_id IS NOT NULL THEN row_number() OVER (
          PARTITION BY store_id, sku_id ORDER BY {_SERIES_ORDER}) END AS rn FROM enriched) e
  LEFT JOIN lagged_one l ON e.store_id = l.store_id AND e.sku_id = l.sku_id AND e.rn = l.rn)
"""

_FEATURE_LIST = ", ".join(FEATURES)

ENRICHED_ORDER_LINES_SQL = f"""
WITH {ENRICHED_CTE}
SELECT feed, source_id, store_id, sku_id, sku_name, order_date, qty, region, temp_max, temp_min, rain_mm,
  month, quarter, day_of_week, is_month_end, is_summer, is_winter, is_holiday, is_pre_holiday, days_to_holiday,
  holiday_length, is_drink, is_beer, is_liquor, is_food
FROM enriched
"""

TRAINING_MATRIX_SQL = f"WITH {TRAINING_FEATURES_CTE} SELECT {_FEATURE_LIST}, qty FROM features"

TRAINING_FEATURES_BUILD_SQL = (f"WITH {TRAINING_FEATURES_CTE} SELECT feed, source_id, store_id, sku_id, "
                               f"order_date, {_FEATURE_LIST}, qty FROM features")

HOLDOUT_MAE_SQL = f"""
WITH {TRAINING_FEATURES_CTE},
hold AS (SELECT qty, hist_avg_90d FROM features WHERE source_id % 100 < 15),
agg AS (SELECT avg(abs(qty - hist_avg_90d)) AS mae, count(*) AS n FROM hold)
SELECT mae, n, CAST(printf('%.2f', mae) AS DOUBLE) AS mae_2dp FROM agg
"""

MEAN_BASELINE_MAE_SQL = f"""
WITH {TRAINING_FEATURES_CTE},
tm AS (SELECT avg(qty) AS train_mean FROM features WHERE source_id % 100 >= 15)
SELECT tm.train_mean, avg(abs(f.qty - tm.train_mean)) AS baseline_mae, count(*) AS n_holdout
FROM features f, tm WHERE f.source_id % 100 < 15 GROUP BY tm.train_mean
"""

SCORING_MATRIX_SQL = f"""
WITH {MERGED_HISTORY_CTE}, {HOLIDAY_CTE}, {AS_OF_CTE}, {SUMMARY_CTE},
hist AS (SELECT m.* FROM merged m, run WHERE CAST(m.order_date AS DATE) <= run.as_of),
prof AS (
  SELECT store_id, sku_id,
    arg_min(sku_name, struct_pack(a := order_date, b := CASE WHEN feed = 'primary' THEN 0 ELSE 1 END,
            c := source_id)) FILTER (WHERE sku_name IS NOT NULL) AS sku_name,
    avg(qty) AS mean_qty
  FROM hist WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
rl AS (
  SELECT store_id, sku_id, qty, row_number() OVER (PARTITION BY store_id, sku_id ORDER BY order_date DESC,
    CASE WHEN feed = 'primary' THEN 0 ELSE 1 END DESC, source_id DESC) AS r
  FROM hist WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND order_date IS NOT NULL),
recent AS (SELECT store_id, sku_id, avg(qty) AS recent_mean FROM rl WHERE r <= 10 GROUP BY 1, 2),
cal AS (SELECT as_of AS order_date, {holiday_columns_sql('as_of')} FROM run),
calx AS (SELECT *, {_CALENDAR_SQL} FROM cal)
SELECT p.store_id, p.sku_id, coalesce(y.temp_max, 28.0) AS temp_max, coalesce(y.temp_min, 22.0) AS temp_min,
  coalesce(y.rain_mm, 0.0) AS rain_mm, c.month, c.day_of_week, c.is_month_end, c.is_summer, c.is_winter,
  c.quarter, c.is_holiday, c.is_pre_holiday, c.days_to_holiday, c.holiday_length,
  {_keyword_sql(SCORING_KEYWORDS)},
  coalesce(t.recent_mean, (SELECT avg(qty) FROM hist)) AS hist_avg_90d,
  coalesce(p.mean_qty, (SELECT avg(qty) FROM hist)) AS hist_avg_180d
FROM prof p JOIN recent t ON p.store_id = t.store_id AND p.sku_id = t.sku_id
LEFT JOIN store_regions r ON p.store_id = r.store_id
LEFT JOIN summary y ON y.region = coalesce(r.region, 'river_delta'), calx c
"""

AS_KNOWN_TRAINING_ROWS_SQL = f"""
WITH {MERGED_HISTORY_CTE}, {HOLIDAY_CTE},
own AS (SELECT *, CAST(order_date AS DATE) AS day FROM merged
        WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND order_date IS NOT NULL),
-- The run of a day starts at 06:00 in UTC+8, two hours before the day begins in UTC.
asked AS (SELECT DISTINCT store_id, sku_id, day, epoch_us(CAST(day AS TIMESTAMP)) - 7200000000 AS start FROM own),
seen AS (SELECT store_id, sku_id, order_date, min(epoch_us(loaded_at)) AS arrived FROM pos_lines GROUP BY 1, 2, 3),
known AS (
  SELECT a.store_id, a.sku_id, a.day, struct_pack(d := p.order_date, k := 0, i := p.line_id) AS place, p.sku_name, p.qty
  FROM asked a JOIN pos_lines p ON p.store_id = a.store_id AND p.sku_id = a.sku_id
  WHERE CAST(p.order_date AS DATE) < a.day AND epoch_us(p.loaded_at) < a.start
  UNION ALL
  SELECT a.store_id, a.sku_id, a.day, struct_pack(d := s.order_date, k := 1, i := s.record_id), s.sku_name, s.qty
  FROM asked a JOIN pos_records s ON s.store_id = a.store_id AND s.sku_id = a.sku_id
  LEFT JOIN seen ON seen.store_id = s.store_id AND seen.sku_id = s.sku_id AND seen.order_date = s.order_date
  WHERE CAST(s.order_date AS DATE) < a.day AND epoch_us(s.recorded_at) < a.start AND (seen.arrived IS NULL OR seen.arrived >= a.start)),
placed AS (SELECT *, row_number() OVER (PARTITION BY store_id, sku_id, day ORDER BY place DESC) AS back FROM known),
series AS (SELECT store_id, sku_id, day, arg_min(sku_name, place) FILTER (WHERE sku_name IS NOT NULL) AS sku_name,
                  avg(qty) FILTER (WHERE back <= 10) AS hist_avg_90d, avg(qty) AS hist_avg_180d FROM placed GROUP BY 1, 2, 3),
responses AS (
  SELECT region, CAST(make_timestamp(epoch_us(fetched_at) + 28800000000) AS DATE) AS day,
         arg_max(body, struct_pack(a := fetched_at, b := body)) AS body
  FROM weather_forecasts WHERE region IN (SELECT region FROM region_coords) GROUP BY 1, 2),
parsed AS (
  SELECT region, day, TRY_CAST(json_extract(body, '$.daily.temperature_2m_max') AS DOUBLE[])[1:3] AS a_max,
    TRY_CAST(json_extract(body, '$.daily.temperature_2m_min') AS DOUBLE[])[1:3] AS a_min,
    TRY_CAST(json_extract(body, '$.daily.precipitation_sum') AS DOUBLE[])[1:3] AS a_rain
  FROM responses WHERE json_valid(body)),
expected AS (SELECT * FROM parsed WHERE len(a_max) > 0 AND len(a_min) > 0 AND len(a_rain) > 0
  AND list_count(a_max) = len(a_max) AND list_count(a_min) = len(a_min) AND list_count(a_rain) = len(a_rain)),
days AS (SELECT DISTINCT day, CAST(day AS TIMESTAMP) AS order_date FROM asked),
cal AS (SELECT day, {_CALENDAR_SQL}, {holiday_columns_sql('day')} FROM days)
SELECT o.feed, o.source_id, o.store_id, o.sku_id, coalesce(list_avg(a_max), 28.0) AS temp_max, coalesce(list_avg(a_min), 22.0) AS temp_min,
  coalesce(list_avg(a_rain), 0.0) AS rain_mm, c.month, c.day_of_week, c.is_month_end, c.is_summer, c.is_winter, c.quarter,
  c.is_holiday, c.is_pre_holiday, c.days_to_holiday, c.holiday_length, s.is_drink, s.is_beer, s.is_liquor, s.is_food,
  s.hist_avg_90d, s.hist_avg_180d, o.qty
FROM own o JOIN (SELECT *, {_keyword_sql(SCORING_KEYWORDS)} FROM series) s
  ON s.store_id = o.store_id AND s.sku_id = o.sku_id AND s.day = o.day
JOIN cal c ON c.day = o.day
LEFT JOIN store_regions r ON r.store_id = o.store_id
LEFT JOIN expected e ON e.region = coalesce(r.region, 'river_delta') AND e.day = o.day
"""
