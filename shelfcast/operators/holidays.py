"""Holiday features over a dense calendar of days.

Instead of probing the holiday list once per order line, the features are
computed once per calendar day over a gap-free day spine and then joined to
the facts on the day. The spine has one row per calendar day between the
earliest fact day and the later of the last fact day plus the look-ahead and
the last listed holiday, so its size is bounded by the calendar span, not by
the number of facts; a lookup join on it is broadcast by adaptive execution.

Rules: a day's own holiday status never counts as look-ahead.
``days_to_holiday`` is the smallest k in 1..horizon with day+k listed, else
horizon+1. ``is_pre_holiday`` is 1 when one of the next ``pre_days`` days is
listed. ``holiday_length`` is 0 unless pre-holiday; then it is the length of
the unbroken run of listed days that starts tomorrow (0 when tomorrow is not
listed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import HOLIDAY_HORIZON, PRE_HOLIDAY_DAYS

HOLIDAY_FEATURES = ("is_holiday", "is_pre_holiday", "days_to_holiday", "holiday_length")


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Distinct listed days as ``day``."""
    return holidays.select(F.col("holiday_date").alias("day")).where(F.col("day").isNotNull()).distinct()


def day_spine(days: DataFrame, holidays: DataFrame, horizon: int = HOLIDAY_HORIZON) -> DataFrame:
    """Gap-free calendar covering ``days`` (column ``day``) plus room to look ahead.

    A single aggregate row gives the span; ``sequence`` expands it, so no
    driver round trip is needed.
    """
    marks = (days.select(F.col("day"), F.lit(True).alias("fact"))
             .unionByName(holidays.select(F.col("holiday_date").alias("day"), F.lit(False).alias("fact"))))
    span = marks.agg(
        F.min(F.when(F.col("fact"), F.col("day"))).alias("lo"),
        F.max(F.when(F.col("fact"), F.col("day"))).alias("hi"),
        F.max(F.when(~F.col("fact"), F.col("day"))).alias("hmax"),
    ).where(F.col("lo").isNotNull())
    end = F.greatest(F.date_add("hi", horizon + 1), F.date_add(F.coalesce("hmax", "hi"), 1))
    return span.select(F.explode(F.sequence("lo", end)).alias("day"), "lo", "hi")


def holiday_calendar(days: DataFrame, holidays: DataFrame, pre_days: int = PRE_HOLIDAY_DAYS,
                     horizon: int = HOLIDAY_HORIZON) -> DataFrame:
    """Holiday features of every day from the earliest to the latest day of ``days``.

    Columns: day, is_holiday, is_pre_holiday, days_to_holiday, holiday_length.
    Look-ahead uses the whole holiday list, also past the last day.
    """
    if pre_days > horizon:
        raise ValueError("pre_days must not exceed horizon")
    spine = day_spine(days, holidays, horizon)
    listed = holiday_days(holidays).withColumn("_listed", F.lit(True))
    cal = spine.join(listed, "day", "left").withColumn("_hol", F.coalesce("_listed", F.lit(False)))
    # The spine is one row per calendar day, so these unpartitioned windows
    # hold a few thousand rows however large the facts are.
    ahead = Window.orderBy("day").rowsBetween(1, horizon)
    back = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.orderBy("day")
    cal = (cal
           .withColumn("_next_hol", F.min(F.when(F.col("_hol"), F.col("day"))).over(ahead))
           .withColumn("days_to_holiday",
                       F.coalesce(F.datediff("_next_hol", "day"), F.lit(horizon + 1)).cast("int"))
           .withColumn("is_pre_holiday", (F.col("days_to_holiday") <= pre_days).cast("int"))
           .withColumn("_run_end", F.min(F.when(~F.col("_hol"), F.col("day"))).over(back))
           .withColumn("_run_left", F.datediff("_run_end", "day"))
           .withColumn("holiday_length",
                       F.when(F.col("is_pre_holiday") == 1, F.lead("_run_left", 1).over(nxt))
                       .otherwise(F.lit(0)).cast("int"))
           .withColumn("is_holiday", F.col("_hol").cast("int")))
    return (cal.where(F.col("day") <= F.col("hi"))
            .select("day", "is_holiday", "is_pre_holiday", "days_to_holiday", "holiday_length"))


def holiday_features(facts: DataFrame, holidays: DataFrame, day_col: str = "day",
                     pre_days: int = PRE_HOLIDAY_DAYS, horizon: int = HOLIDAY_HORIZON,
                     span_days: DataFrame | None = None) -> DataFrame:
    """Attach the four holiday features to each fact row by its calendar day.

    ``span_days`` (column ``day``) may cover a superset of the fact days, for
    example the raw feeds' dates, so that the facts need not be evaluated
    twice. Rows with a NULL day get NULL features. Row count is unchanged.
    """
    days = span_days
    if days is None:
        days = facts.select(F.col(day_col).alias("day")).where(F.col("day").isNotNull()).distinct()
    cal = holiday_calendar(days, holidays, pre_days, horizon).withColumnRenamed("day", "_cal_day")
    return facts.join(cal, facts[day_col] == cal["_cal_day"], "left").drop("_cal_day")
