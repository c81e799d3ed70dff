"""Calendar, holiday and keyword feature jobs over the merged order days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_columns, season_columns
from shelfcast.functions.keywords import RULE_SETS, keyword_columns
from shelfcast.operators.features import dated_lines, order_calendar_features as add_calendar
from shelfcast.operators.holidays import holiday_calendar as dense_calendar
from shelfcast.operators.holidays import holiday_features
from shelfcast.plans.common import (
    HOLIDAY_CTE, MERGED_HISTORY_CTE, holiday_columns_sql, merged_history, raw_order_days, tables,
)


def _order_days(spark: SparkSession, root: str) -> DataFrame:
    merged = merged_history(tables(spark, root))
    return merged.select(F.to_date("order_date").alias("day")).where(F.col("day").isNotNull()).distinct()


def _day_features(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    t = tables(spark, root)
    days = _order_days(spark, root)
    return holiday_features(days, t.holidays(), "day", span_days=raw_order_days(t)).select("day", *cols)


def holiday_flag(spark: SparkSession, root: str) -> DataFrame:
    return _day_features(spark, root, "is_holiday")


def pre_holiday_flag(spark: SparkSession, root: str) -> DataFrame:
    return _day_features(spark, root, "is_pre_holiday")


def days_to_holiday(spark: SparkSession, root: str) -> DataFrame:
    return _day_features(spark, root, "days_to_holiday")


def holiday_length(spark: SparkSession, root: str) -> DataFrame:
    return _day_features(spark, root, "holiday_length")


def holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Dense calendar from the first to the last merged order day."""
    return dense_calendar(_order_days(spark, root), tables(spark, root).holidays())


def season_flags(spark: SparkSession, root: str) -> DataFrame:
    days = _order_days(spark, root)
    return days.withColumns(season_columns(F.col("day"))).select(
        "day", "is_month_end", "is_summer", "is_winter")


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    lines = dated_lines(merged_history(tables(spark, root)))
    return lines.withColumns(calendar_columns(F.col("day"))).select(
        "feed", "source_id", "month", "quarter", "day_of_week")


def order_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    lines = add_calendar(dated_lines(merged_history(t)), t.holidays(), raw_order_days(t))
    return lines.select("feed", "source_id", "month", "quarter", "day_of_week", "is_month_end", "is_summer",
                        "is_winter", "is_holiday", "is_pre_holiday", "days_to_holiday", "holiday_length")


def keyword_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flags of every distinct product name under both rule sets (NULL name included)."""
    names = merged_history(tables(spark, root)).select("sku_name").distinct()
    parts = [names.select("sku_name", F.lit(rule_set).alias("rule_set"),
                          *[c.alias(k) for k, c in keyword_columns(F.col("sku_name"), rules).items()])
             for rule_set, rules in RULE_SETS.items()]
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB) of the calendar jobs.
_DAYS = """
days AS (SELECT DISTINCT CAST(order_date AS DATE) AS day FROM merged WHERE order_date IS NOT NULL)
"""


def _day_feature_sql(column: str) -> str:
    return (f"WITH {MERGED_HISTORY_CTE}, {HOLIDAY_CTE}, {_DAYS}, "
            f"feat AS (SELECT day, {holiday_columns_sql('day')} FROM days) SELECT day, {column} FROM feat")


HOLIDAY_FLAG_SQL = _day_feature_sql("is_holiday")
PRE_HOLIDAY_FLAG_SQL = _day_feature_sql("is_pre_holiday")
DAYS_TO_HOLIDAY_SQL = _day_feature_sql("days_to_holiday")
HOLIDAY_LENGTH_SQL = _day_feature_sql("holiday_length")

HOLIDAY_CALENDAR_SQL = f"""
WITH {MERGED_HISTORY_CTE}, {HOLIDAY_CTE}, {_DAYS},
span AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS day FROM days)
SELECT day, {holiday_columns_sql('day')} FROM span
"""

SEASON_FLAGS_SQL = f"""
WITH {MERGED_HISTORY_CTE}, {_DAYS}
SELECT day,
  CAST(CASE WHEN day(day) >= 25 THEN 1 ELSE 0 END AS INTEGER) AS is_month_end,
  CAST(CASE WHEN month(day) IN (5, 6, 7, 8) THEN 1 ELSE 0 END AS INTEGER) AS is_summer,
  CAST(CASE WHEN month(day) IN (11, 12, 1, 2) THEN 1 ELSE 0 END AS INTEGER) AS is_winter
FROM days
"""

CALENDAR_PARTS_SQL = f"""
WITH {MERGED_HISTORY_CTE}
SELECT feed, source_id, CAST(month(order_date) AS INTEGER) AS month, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week
FROM merged WHERE order_date IS NOT NULL
"""

ORDER_CALENDAR_FEATURES_SQL = f"""
WITH {MERGED_HISTORY_CTE}, {HOLIDAY_CTE}, {_DAYS},
feat AS (SELECT day, {holiday_columns_sql('day')} FROM days)
SELECT m.feed, m.source_id, CAST(month(m.order_date) AS INTEGER) AS month,
  CAST(quarter(m.order_date) AS INTEGER) AS quarter, CAST(isodow(m.order_date) - 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN day(m.order_date) >= 25 THEN 1 ELSE 0 END AS INTEGER) AS is_month_end,
  CAST(CASE WHEN month(m.order_date) IN (5, 6, 7, 8) THEN 1 ELSE 0 END AS INTEGER) AS is_summer,
  CAST(CASE WHEN month(m.order_date) IN (11, 12, 1, 2) THEN 1 ELSE 0 END AS INTEGER) AS is_winter,
  f.is_holiday, f.is_pre_holiday, f.days_to_holiday, f.holiday_length
FROM merged m JOIN feat f ON CAST(m.order_date AS DATE) = f.day
"""


def _flag_sql(name: str, words) -> str:
    cond = " OR ".join(f"contains(sku_name, '{w}')" for w in words)
    return f"CAST(coalesce({cond}, FALSE) AS INTEGER) AS {name}"


KEYWORD_FLAGS_SQL = f"""
WITH {MERGED_HISTORY_CTE}, names AS (SELECT DISTINCT sku_name FROM merged)
""" + "\nUNION ALL\n".join(
    f"SELECT sku_name, '{rule_set}' AS rule_set, "
    + ", ".join(_flag_sql(flag, words) for flag, words in rules.items()) + " FROM names"
    for rule_set, rules in RULE_SETS.items())
