"""Declared schemas of the raw tables and of the decoded weather payloads."""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ORDER_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("recorded_by", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

# Columns both feeds share; the merged history carries only these.
ORDER_KEY_COLUMNS = ("store_id", "sku_id", "sku_name", "unit", "order_date", "qty")
SERIES_KEYS = ("store_id", "sku_id")

STORE_REGIONS = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("region", T.StringType()),
])

RATIOS = T.StructType([
    T.StructField("residential", T.IntegerType()),
    T.StructField("commercial", T.IntegerType()),
    T.StructField("industrial", T.IntegerType()),
    T.StructField("school", T.IntegerType()),
    T.StructField("office", T.IntegerType()),
])
RATIO_FIELDS = tuple(f.name for f in RATIOS.fields)

STORE_PROFILES = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("ratios", RATIOS),
    T.StructField("total_poi", T.IntegerType()),
])

REGION_COORDS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("name", T.StringType()),
])

WEATHER_ARCHIVE = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

WEATHER_FORECASTS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# JSON layout of a daily-history response: parallel arrays under "daily".
ARCHIVE_BODY = T.StructType([
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_min", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
    ])),
])

# JSON layout of a 7-day forecast response.
FORECAST_BODY = T.StructType([
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_min", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation_probability_max", T.ArrayType(T.DoubleType())),
        T.StructField("weathercode", T.ArrayType(T.IntegerType())),
    ])),
])
