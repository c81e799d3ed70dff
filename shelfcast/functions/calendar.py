"""Calendar columns of an order day and time-zone helpers.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import LOCAL_UTC_OFFSET_HOURS

_MICROS_PER_DAY = 86_400_000_000


def day_of(col: Column | str) -> Column:
    """Calendar date of a naive timestamp (time of day dropped)."""
    return F.to_date(col)


def local_day(instant: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Store-local calendar date of a UTC instant, independent of the session time zone."""
    col = F.col(instant) if isinstance(instant, str) else instant
    micros = F.unix_micros(col) + F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_day_bounds(day: dt.date, offset_hours: int = LOCAL_UTC_OFFSET_HOURS):
    """UTC instants [start, end) of a store-local day, for range filters a scan can push down."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) - dt.timedelta(hours=offset_hours)
    return start, start + dt.timedelta(days=1)


def local_midnight(instant: dt.datetime, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> dt.datetime:
    """Naive local midnight that starts the local day of a UTC instant."""
    local = instant.astimezone(dt.timezone.utc) + dt.timedelta(hours=offset_hours)
    return dt.datetime(local.year, local.month, local.day)


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col), "month")


def normalize_dates(df: DataFrame, ts_col: str = "order_date") -> DataFrame:
    """Add ``order_day`` (date of the timestamp) and ``day_text`` ('YYYY-MM-DD')."""
    return (df.withColumn("order_day", day_of(ts_col))
              .withColumn("day_text", F.date_format("order_day", "yyyy-MM-dd")))


def calendar_columns(day: Column) -> dict[str, Column]:
    """month, quarter and day_of_week (Monday 0 .. Sunday 6) of a date."""
    return {
        "month": F.month(day).cast("int"),
        "quarter": F.quarter(day).cast("int"),
        "day_of_week": F.weekday(day).cast("int"),
    }


def season_columns(day: Column) -> dict[str, Column]:
    """Month-end (day 25 or later), summer (May-August) and winter (November-February) flags."""
    month = F.month(day)
    return {
        "is_month_end": (F.dayofmonth(day) >= 25).cast("int"),
        "is_summer": month.isin(5, 6, 7, 8).cast("int"),
        "is_winter": month.isin(11, 12, 1, 2).cast("int"),
    }


def calendar_parts(df: DataFrame, day_col: str = "day") -> DataFrame:
    return df.withColumns(calendar_columns(F.col(day_col)))


def season_flags(df: DataFrame, day_col: str = "day") -> DataFrame:
    return df.withColumns(season_columns(F.col(day_col)))
