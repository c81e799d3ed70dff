"""Weather jobs: decoding landed responses, region lookups, summaries and the snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import weather as ops
from shelfcast.operators.features import history_up_to
from shelfcast.operators.history import series_lines
from shelfcast.plans.common import MERGED_HISTORY_CTE, merged_history, resolve_day, tables, weather, write_table
from shelfcast.session import path_exists
from shelfcast.sources import weather as src
from shelfcast.sources.sinks import write_weather_snapshot as write_snapshot_doc


def decode_weather_archive(spark: SparkSession, root: str) -> DataFrame:
    return weather(tables(spark, root))


def union_weather(spark: SparkSession, root: str) -> DataFrame:
    rows = src.union_weather(tables(spark, root).weather_archive())
    return rows.select("region", "fetched_at", "date", "temp_max", "temp_min", "rain_mm")


def decode_forecast(spark: SparkSession, root: str) -> DataFrame:
    return src.decode_forecast(tables(spark, root).weather_forecasts())


def weather_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Region-day weather table (latest fetch wins), invalid payloads quarantined; both overwritten."""
    t = tables(spark, root)
    write_table(src.archive_quarantine(t.weather_archive()), t, "weather_archive_quarantine")
    out = write_table(weather(t), t, "weather_daily")
    return out.select("region", "date", "temp_max", "temp_min", "rain_mm")


def forecast_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append newly landed responses' decoded days; a rerun adds only responses not yet stored.

    Responses are identified by region, fetch time and the digest of their body;
    unparseable ones are recorded in their own table.
    """
    t = tables(spark, root)
    path = t.output("tables", "forecast_responses")
    key = ["region", "fetched_at", "body_digest"]
    decoded = (src.decode_forecast(t.weather_forecasts(), carry=("body",))
               .withColumn("body_digest", F.sha2("body", 256)).drop("body"))
    if path_exists(spark, path):
        decoded = decoded.join(spark.read.parquet(path).select(*key).distinct(), key, "left_anti")
    decoded.write.mode("append").parquet(path)
    write_table(src.forecast_parse_failures(t.weather_forecasts()), t, "forecast_parse_failures")
    cols = ["region", "fetched_at", "day_index", "forecast_date", "temp_max", "temp_min", "rain_mm",
            "rain_prob", "weather_code", "n_temp_max", "n_temp_min", "n_rain", "n_prob", "n_code"]
    return spark.read.parquet(path).select(*cols)


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ops.weather_coverage(merged_history(t), t.region_coords())


def weather_gap_report(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    cov = ops.weather_coverage(merged_history(t), t.region_coords())
    return ops.weather_gap_report(cov, weather(t))


def weather_refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the day ranges of the order span whose daily history must be fetched again."""
    t = tables(spark, root)
    cov = ops.weather_coverage(merged_history(t), t.region_coords())
    return ops.weather_refetch_plan(cov, ops.weather_gap_report(cov, weather(t)))


def forecast_skill(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ops.forecast_skill(src.decode_forecast(t.weather_forecasts()), weather(t))


def forecast_summary(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    t = tables(spark, root)
    return ops.forecast_summary(t.weather_forecasts(), t.region_coords(), resolve_day(t, as_of))


def format_forecast(spark: SparkSession, root: str) -> DataFrame:
    return ops.format_forecast(tables(spark, root).weather_forecasts())


def assign_region(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ops.assign_region(merged_history(t), t.store_regions()).select(
        "feed", "source_id", "store_id", "region")


def _weather_lines(t) -> DataFrame:
    lines = merged_history(t).withColumn("date", F.to_date("order_date"))
    return ops.join_weather(ops.assign_region(lines, t.store_regions()), weather(t), "date")


def join_weather(spark: SparkSession, root: str) -> DataFrame:
    return _weather_lines(tables(spark, root)).select(
        "feed", "source_id", "region", "date", "temp_max", "temp_min", "rain_mm")


def impute_weather(spark: SparkSession, root: str) -> DataFrame:
    return ops.impute_weather(_weather_lines(tables(spark, root))).select(
        "feed", "source_id", "temp_max", "temp_min", "rain_mm")


def join_forecast(spark: SparkSession, root: str, as_of: dt.date | None = None,
                  default_region: str = ops.DEFAULT_SCORING_REGION) -> DataFrame:
    t = tables(spark, root)
    day = resolve_day(t, as_of)
    series = series_lines(history_up_to(merged_history(t), day)).select("store_id", "sku_id").distinct()
    summary = ops.forecast_summary(t.weather_forecasts(), t.region_coords(), day)
    return ops.join_forecast(series, t.store_regions(), summary, default_region).select(
        "store_id", "sku_id", "region", "temp_max", "temp_min", "rain_mm")


def _stamp(day: dt.date, updated: str | None) -> str:
    return updated if updated is not None else f"{day.isoformat()} 06:00"


def weather_snapshot_publish(spark: SparkSession, root: str, as_of: dt.date | None = None,
                             updated: str | None = None) -> DataFrame:
    """Publish the rounded seven-day snapshot for ``as_of`` and return its region rows."""
    t = tables(spark, root)
    day = resolve_day(t, as_of)
    snap = ops.weather_snapshot(t.weather_forecasts(), t.region_coords(), day, _stamp(day, updated))
    return write_snapshot_doc(snap, _stamp(day, updated), t.output("published", "weather_snapshot"))


def write_weather_snapshot(spark: SparkSession, root: str, as_of: dt.date | None = None,
                           updated: str | None = None) -> DataFrame:
    return weather_snapshot_publish(spark, root, as_of, updated)



# Reference SQL (DuckDB) of the weather jobs.
ARCHIVE_ROWS_CTE = """
arch AS (
  SELECT region, fetched_at, body,
    TRY_CAST(json_extract(body, '$.daily.time') AS VARCHAR[]) AS t,
    TRY_CAST(json_extract(body, '$.daily.temperature_2m_max') AS DOUBLE[]) AS a_max,
    TRY_CAST(json_extract(body, '$.daily.temperature_2m_min') AS DOUBLE[]) AS a_min,
    TRY_CAST(json_extract(body, '$.daily.precipitation_sum') AS DOUBLE[]) AS a_rain
  FROM weather_archive WHERE json_valid(body)),
arch_valid AS (
  SELECT *, unnest(generate_series(1, len(t))) AS i FROM arch
  WHERE t IS NOT NULL AND a_max IS NOT NULL AND a_min IS NOT NULL AND a_rain IS NOT NULL
    AND len(a_max) = len(t) AND len(a_min) = len(t) AND len(a_rain) = len(t) AND len(t) > 0),
arch_rows AS (
  SELECT region, fetched_at, body, TRY_CAST(t[i] AS DATE) AS date,
         a_max[i] AS temp_max, a_min[i] AS temp_min, a_rain[i] AS rain_mm
  FROM arch_valid),
weather AS (
  SELECT region, date, temp_max, temp_min, rain_mm FROM (
    SELECT *, row_number() OVER (PARTITION BY region, date ORDER BY fetched_at DESC, body DESC) AS r
    FROM arch_rows WHERE date IS NOT NULL) WHERE r = 1)
"""

FORECAST_ROWS_CTE = """
fc AS (
  SELECT region, fetched_at, body,
    TRY_CAST(json_extract(body, '$.daily.time') AS VARCHAR[]) AS t,
    TRY_CAST(json_extract(body, '$.daily.temperature_2m_max') AS DOUBLE[]) AS a_max,
    TRY_CAST(json_extract(body, '$.daily.temperature_2m_min') AS DOUBLE[]) AS a_min,
    TRY_CAST(json_extract(body, '$.daily.precipitation_sum') AS DOUBLE[]) AS a_rain,
    TRY_CAST(json_extract(body, '$.daily.precipitation_probability_max') AS DOUBLE[]) AS a_prob,
    TRY_CAST(json_extract(body, '$.daily.weathercode') AS INTEGER[]) AS a_code
  FROM weather_forecasts
  WHERE json_valid(body) AND json_type(json_extract(body, '$.daily')) = 'OBJECT'),
fc_sized AS (
  SELECT *, CAST(coalesce(len(a_max), 0) AS INTEGER) AS n_temp_max,
    CAST(coalesce(len(a_min), 0) AS INTEGER) AS n_temp_min, CAST(coalesce(len(a_rain), 0) AS INTEGER) AS n_rain,
    CAST(coalesce(len(a_prob), 0) AS INTEGER) AS n_prob, CAST(coalesce(len(a_code), 0) AS INTEGER) AS n_code
  FROM fc),
fc_rows AS (
  SELECT region, fetched_at, CAST(i AS INTEGER) AS day_index, TRY_CAST(t[i + 1] AS DATE) AS forecast_date,
    a_max[i + 1] AS temp_max, a_min[i + 1] AS temp_min, a_rain[i + 1] AS rain_mm,
    a_prob[i + 1] AS rain_prob, a_code[i + 1] AS weather_code,
    n_temp_max, n_temp_min, n_rain, n_prob, n_code
  FROM (SELECT *, unnest(generate_series(0, greatest(n_temp_max, n_temp_min, n_rain, n_prob, n_code) - 1)) AS i
        FROM fc_sized WHERE greatest(n_temp_max, n_temp_min, n_rain, n_prob, n_code) > 0))
"""

# The run day: the last order day of the primary feed; forecasts fetched on
# that store-local day (UTC+8).
AS_OF_CTE = """
run AS (SELECT max(CAST(order_date AS DATE)) AS as_of FROM order_lines),
day_fc AS (
  SELECT region, fetched_at, body FROM (
    SELECT f.*, row_number() OVER (PARTITION BY region ORDER BY fetched_at DESC, body DESC) AS r
    FROM weather_forecasts f, run
    WHERE CAST(make_timestamp(epoch_us(fetched_at) + CAST(28800000000 AS BIGINT)) AS DATE) = run.as_of)
  WHERE r = 1)
"""

SUMMARY_CTE = """
day_parsed AS (
  SELECT region,
    json_valid(body) AND json_type(json_extract(body, '$.daily')) = 'OBJECT' AS ok_json,
    TRY_CAST(json_extract(body, '$.daily.temperature_2m_max') AS DOUBLE[]) AS a_max,
    TRY_CAST(json_extract(body, '$.daily.temperature_2m_min') AS DOUBLE[]) AS a_min,
    TRY_CAST(json_extract(body, '$.daily.precipitation_sum') AS DOUBLE[]) AS a_rain
  FROM day_fc),
day_ok AS (
  SELECT region, a_max, a_min, a_rain,
    coalesce(ok_json AND len(a_max) > 0 AND len(a_min) > 0 AND len(a_rain) > 0
      AND list_count(a_max[1:3]) = len(a_max[1:3]) AND list_count(a_min[1:3]) = len(a_min[1:3])
      AND list_count(a_rain[1:3]) = len(a_rain[1:3]), FALSE) AS ok
  FROM day_parsed),
summary AS (
  SELECT c.region,
    CASE WHEN coalesce(ok, FALSE) THEN list_sum(a_max[1:3]) / len(a_max[1:3]) ELSE 28.0 END AS temp_max,
    CASE WHEN coalesce(ok, FALSE) THEN list_sum(a_min[1:3]) / len(a_min[1:3]) ELSE 22.0 END AS temp_min,
    CASE WHEN coalesce(ok, FALSE) THEN list_sum(a_rain[1:3]) / len(a_rain[1:3]) ELSE 0.0 END AS rain_mm,
    NOT coalesce(ok, FALSE) AS is_default
  FROM region_coords c LEFT JOIN day_ok d ON c.region = d.region)
"""

DECODE_WEATHER_ARCHIVE_SQL = f"WITH {ARCHIVE_ROWS_CTE} SELECT * FROM weather"

UNION_WEATHER_SQL = f"""
WITH {ARCHIVE_ROWS_CTE}
SELECT region, fetched_at, date, temp_max, temp_min, rain_mm FROM arch_rows
"""

DECODE_FORECAST_SQL = f"WITH {FORECAST_ROWS_CTE} SELECT * FROM fc_rows"

WEATHER_COVERAGE_SQL = f"""
WITH {MERGED_HISTORY_CTE}
SELECT region, lat, lon, (SELECT min(CAST(order_date AS DATE)) FROM merged) AS start_date,
       (SELECT max(CAST(order_date AS DATE)) FROM merged) AS end_date
FROM region_coords
"""

WEATHER_GAP_REPORT_SQL = f"""
WITH {MERGED_HISTORY_CTE}, {ARCHIVE_ROWS_CTE},
span AS (
  SELECT CAST(unnest(generate_series(CAST(min(CAST(order_date AS DATE)) AS TIMESTAMP),
                                     CAST(max(CAST(order_date AS DATE)) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM merged),
grid AS (SELECT c.region, s.date FROM region_coords c CROSS JOIN span s)
SELECT g.region, CAST(date_trunc('month', g.date) AS DATE) AS month, CAST(count(*) AS INTEGER) AS span_days,
  CAST(count(w.region) AS INTEGER) AS observed_days, CAST(count(*) - count(w.region) AS INTEGER) AS missing_days
FROM grid g LEFT JOIN (SELECT * FROM weather WHERE temp_max IS NOT NULL AND temp_min IS NOT NULL
                       AND rain_mm IS NOT NULL) w ON g.region = w.region AND g.date = w.date
GROUP BY g.region, month
"""

WEATHER_REFETCH_PLAN_SQL = f"""
WITH gaps AS ({WEATHER_GAP_REPORT_SQL}),
order_span AS (WITH {MERGED_HISTORY_CTE}
              SELECT min(CAST(order_date AS DATE)) AS lo, max(CAST(order_date AS DATE)) AS hi FROM merged),
m AS (SELECT region, month, missing_days,
        (year(month) * 12 + month(month))
        - row_number() OVER (PARTITION BY region ORDER BY month) AS run
      FROM gaps WHERE missing_days > 0),
runs AS (SELECT region, min(month) AS first_month, last_day(max(month)) AS last_month,
           CAST(sum(missing_days) AS INTEGER) AS missing_days, CAST(count(*) AS INTEGER) AS months
         FROM m GROUP BY region, run)
SELECT r.region, c.lat, c.lon, greatest(r.first_month, s.lo) AS start_date,
       least(r.last_month, s.hi) AS end_date, r.months, r.missing_days
FROM runs r JOIN region_coords c ON r.region = c.region CROSS JOIN order_span s
"""

FORECAST_SKILL_SQL = f"""
WITH {ARCHIVE_ROWS_CTE}, {FORECAST_ROWS_CTE}
SELECT f.region, f.day_index AS lead_days, count(*) AS pairs,
  avg(abs(f.temp_max - w.temp_max)) AS mae_temp_max, avg(abs(f.temp_min - w.temp_min)) AS mae_temp_min,
  avg(abs(f.rain_mm - w.rain_mm)) AS mae_rain_mm
FROM fc_rows f JOIN weather w ON f.region = w.region AND f.forecast_date = w.date
WHERE f.day_index BETWEEN 0 AND 6
GROUP BY f.region, f.day_index
"""

FORECAST_SUMMARY_SQL = f"WITH {AS_OF_CTE}, {SUMMARY_CTE} SELECT * FROM summary"

FORMAT_FORECAST_SQL = f"""
WITH {FORECAST_ROWS_CTE},
passing AS (
  SELECT * FROM fc WHERE len(a_max) >= 7 AND len(a_min) >= 7 AND len(a_rain) >= 7 AND len(a_prob) >= 7
    AND len(a_code) >= 7 AND list_count(a_max[1:7]) = 7 AND list_count(a_min[1:7]) = 7
    AND list_count(a_rain[1:7]) = 7)
SELECT region, fetched_at, CAST(i AS INTEGER) AS day_index,
  CAST(round_even(a_max[i + 1], 0) AS INTEGER) AS tmax, CAST(round_even(a_min[i + 1], 0) AS INTEGER) AS tmin,
  round_even(a_rain[i + 1] * 10, 0) / 10 AS rain,
  CAST(round_even(coalesce(a_prob[i + 1], 0), 0) AS INTEGER) AS rainProb, a_code[i + 1] AS wcode
FROM (SELECT *, unnest(generate_series(0, 6)) AS i FROM passing)
"""

ASSIGN_REGION_SQL = f"""
WITH {MERGED_HISTORY_CTE}
SELECT m.feed, m.source_id, m.store_id, r.region FROM merged m LEFT JOIN store_regions r ON m.store_id = r.store_id
"""

JOIN_WEATHER_SQL = f"""
WITH {MERGED_HISTORY_CTE}, {ARCHIVE_ROWS_CTE}
SELECT m.feed, m.source_id, r.region, CAST(m.order_date AS DATE) AS date, w.temp_max, w.temp_min, w.rain_mm
FROM merged m LEFT JOIN store_regions r ON m.store_id = r.store_id
LEFT JOIN weather w ON w.region = r.region AND w.date = CAST(m.order_date AS DATE)
"""

IMPUTE_WEATHER_SQL = f"""
WITH {MERGED_HISTORY_CTE}, {ARCHIVE_ROWS_CTE}
SELECT m.feed, m.source_id, coalesce(w.temp_max, 28.0) AS temp_max, coalesce(w.temp_min, 22.0) AS temp_min,
       coalesce(w.rain_mm, 0.0) AS rain_mm
FROM merged m LEFT JOIN store_regions r ON m.store_id = r.store_id
LEFT JOIN weather w ON w.region = r.region AND w.date = CAST(m.order_date AS DATE)
"""

JOIN_FORECAST_SQL = f"""
WITH {MERGED_HISTORY_CTE}, {AS_OF_CTE}, {SUMMARY_CTE},
series AS (
  SELECT DISTINCT store_id, sku_id FROM merged, run
  WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND order_date IS NOT NULL
    AND CAST(order_date AS DATE) <= run.as_of)
SELECT s.store_id, s.sku_id, coalesce(r.region, 'river_delta') AS region,
  coalesce(y.temp_max, 28.0) AS temp_max, coalesce(y.temp_min, 22.0) AS temp_min, coalesce(y.rain_mm, 0.0) AS rain_mm
FROM series s LEFT JOIN store_regions r ON s.store_id = r.store_id
LEFT JOIN summary y ON y.region = coalesce(r.region, 'river_delta')
"""
