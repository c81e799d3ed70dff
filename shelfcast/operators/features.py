"""Feature tables: enriched order lines, the training matrix and the scoring matrix.

Plan shape of the training matrix: the history windows shuffle the lines
twice by series-day and series-chunk (see ``history``); every other feature
is a row-level expression or a lookup join on a small, bounded table
(region map, region-day weather, the day-level holiday calendar), which
adaptive execution broadcasts when it is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_SCORING_REGION, FEATURES, SCORING_KEYWORDS, TRAINING_KEYWORDS
from shelfcast.functions.calendar import calendar_columns, season_columns
from shelfcast.functions.keywords import keyword_columns
from shelfcast.operators import history
from shelfcast.operators.holidays import HOLIDAY_FEATURES, holiday_calendar, holiday_features
from shelfcast.operators.known import known_history, known_spans
from shelfcast.operators.weather import (
    assign_region, daily_expectations, forecast_summary, impute_weather, join_forecast, join_weather,
)

CALENDAR_FEATURES = ("month", "quarter", "day_of_week", "is_month_end", "is_summer", "is_winter",
                     *HOLIDAY_FEATURES)
KEYWORD_FEATURES = ("is_drink", "is_beer", "is_liquor", "is_food")


def dated_lines(merged: DataFrame) -> DataFrame:
    """Merged lines with an order date, plus ``day`` (its calendar date)."""
    return merged.where(F.col("order_date").isNotNull()).withColumn("day", F.to_date("order_date"))


def order_calendar_features(lines: DataFrame, holidays: DataFrame, span_days: DataFrame | None = None) -> DataFrame:
    """Add the ten calendar, season and holiday features of each row's ``day``."""
    out = lines.withColumns({**calendar_columns(F.col("day")), **season_columns(F.col("day"))})
    return holiday_features(out, holidays, "day", span_days=span_days)


def enriched_order_lines(merged: DataFrame, store_regions: DataFrame, weather: DataFrame,
                         holidays: DataFrame, span_days: DataFrame | None = None) -> DataFrame:
    """Dated merged lines with region, filled weather, calendar, holiday and keyword features."""
    lines = dated_lines(merged)
    lines = impute_weather(join_weather(assign_region(lines, store_regions), weather, "day"))
    lines = order_calendar_features(lines, holidays, span_days)
    return lines.withColumns(keyword_columns(F.col("sku_name"), TRAINING_KEYWORDS))


def training_features(merged: DataFrame, store_regions: DataFrame, weather: DataFrame,
                      holidays: DataFrame, span_days: DataFrame | None = None,
                      chunk_rows: int = history.CHUNK_ROWS) -> DataFrame:
    """Every dated merged line with ids, the 19 features and the label ``qty``.

    History means are computed over all merged lines (a line with no date is
    still nobody's history); missing means take the global mean.
    """
    with_hist = history.history_features(merged, chunk_rows=chunk_rows)
    filled = history.impute_history(with_hist, history.global_mean_value(merged))
    enriched = enriched_order_lines(filled, store_regions, weather, holidays, span_days)
    return enriched.select("feed", "source_id", "store_id", "sku_id", "order_date", *FEATURES, "qty")


def training_matrix(features: DataFrame) -> DataFrame:
    """The 19 features in fixed order plus the label, incomplete rows dropped."""
    return features.dropna(subset=[*FEATURES, "qty"]).select(*FEATURES, "qty")


def history_up_to(merged: DataFrame, as_of: dt.date) -> DataFrame:
    """Merged lines whose order day is on or before ``as_of``."""
    return merged.where(F.to_date("order_date") <= F.lit(as_of))


def _constant_calendar(as_of: dt.date, holidays: DataFrame) -> dict[str, Column]:
    """Calendar features of ``as_of`` as columns: literals plus one scalar subquery."""
    spark = holidays.sparkSession
    day = F.lit(as_of)
    consts = {**calendar_columns(day), **season_columns(day)}
    one_day = spark.range(1).select(F.lit(as_of).alias("day"))
    cal = holiday_calendar(one_day, holidays).where(F.col("day") == F.lit(as_of))
    row = cal.select(F.struct(*HOLIDAY_FEATURES)).scalar()
    consts.update({c: row.getField(c) for c in HOLIDAY_FEATURES})
    return consts


def holiday_notice(as_of: dt.date, holidays: DataFrame) -> DataFrame:
    """One row: the holiday features of the date ``as_of``."""
    spark = holidays.sparkSession
    one_day = spark.range(1).select(F.lit(as_of).alias("day"))
    return holiday_calendar(one_day, holidays).where(F.col("day") == F.lit(as_of))


def scoring_profile(history_lines: DataFrame) -> DataFrame:
    """Per series: first name and unit, last-10-line mean and all-time mean."""
    prof = history.series_profile(history_lines)
    recent = history.recent_mean(history_lines)
    return prof.join(recent, list(history.SERIES), "inner")


def scoring_matrix(merged: DataFrame, store_regions: DataFrame, forecasts: DataFrame,
                   regions: DataFrame, holidays: DataFrame, as_of: dt.date,
                   default_region: str = DEFAULT_SCORING_REGION) -> DataFrame:
    """One 19-feature row per (store_id, sku_id) seen in history up to ``as_of``.

    Weather is the store region's forecast summary for ``as_of`` (with
    fallbacks); calendar and holiday features are those of ``as_of``; keyword
    flags use the scoring rules on the series' first known name;
    hist_avg_90d is the mean of the last 10 lines and hist_avg_180d the
    all-time mean. Also carries sku_name and unit for publishing.
    """
    hist = history_up_to(merged, as_of)
    prof = scoring_profile(hist)
    gmean = history.global_mean_value(hist)
    summary = forecast_summary(forecasts, regions, as_of)
    rows = join_forecast(prof, store_regions, summary, default_region)
    rows = rows.withColumns({
        **_constant_calendar(as_of, holidays),
        **keyword_columns(F.col("sku_name"), SCORING_KEYWORDS),
        "hist_avg_90d": F.coalesce(F.col("recent_mean"), gmean),
        "hist_avg_180d": F.coalesce(F.col("mean_qty"), gmean),
    })
    return rows.select("store_id", "sku_id", *FEATURES, "sku_name", "unit")


def as_known_features(merged: DataFrame, lines: DataFrame, records: DataFrame, store_regions: DataFrame, forecasts: DataFrame,
                      regions: DataFrame, holidays: DataFrame, default_region: str = DEFAULT_SCORING_REGION) -> DataFrame:
    """Merged series lines with the features that the daily run had for them on the morning of their order day.

    ``lines`` and ``records`` are the feeds with their arrival times. These are
    the features of ``scoring_matrix``, of every day at once. A line whose
    series that day's run did not know is left out.
    """
    rows = (history.series_lines(merged).withColumn("day", F.to_date("order_date"))
            .select("feed", "source_id", *history.SERIES, "day", "qty"))
    asked = rows.select(*history.SERIES, F.unix_date("day").alias("day")).distinct()
    known = known_history(asked, known_spans(lines, records)).withColumn("day", F.date_from_unix_date("day"))
    region = F.coalesce("region", F.lit(default_region))
    series = assign_region(known, store_regions).withColumn("region", region)
    series = impute_weather(join_weather(series, daily_expectations(forecasts, regions), "day"))
    series = order_calendar_features(series, holidays, asked.select(F.date_from_unix_date("day").alias("day")))
    series = series.withColumns({**keyword_columns(F.col("known_name"), SCORING_KEYWORDS),
                                 "hist_avg_90d": F.col("recent_mean"), "hist_avg_180d": F.col("mean_qty")})
    return (rows.join(series.select(*history.SERIES, "day", *FEATURES), [*history.SERIES, "day"])
            .select("feed", "source_id", *history.SERIES, *FEATURES, "qty"))
