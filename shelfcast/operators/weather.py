"""Region lookups, weather joins, forecast summaries and the weather snapshot.

Lookup tables (store regions, region-day weather, region coordinates) are
joined without broadcast hints: adaptive execution measures them at run time
and broadcasts them when they are small, and falls back to a shuffle join
when a dimension (store regions grow with the data) is not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.config import (
    DEFAULT_RAIN_MM, DEFAULT_SCORING_REGION, DEFAULT_TEMP_MAX, DEFAULT_TEMP_MIN,
)
from shelfcast.functions.calendar import local_day, local_day_bounds
from shelfcast.functions.rounding import scaled_tenths, whole_half_even
from shelfcast.sources.weather import parse_forecast

WEATHER = ("temp_max", "temp_min", "rain_mm")
DEFAULTS = {"temp_max": DEFAULT_TEMP_MAX, "temp_min": DEFAULT_TEMP_MIN, "rain_mm": DEFAULT_RAIN_MM}
SNAPSHOT_DAYS = 7
SUMMARY_DAYS = 3


def assign_region(df: DataFrame, store_regions: DataFrame) -> DataFrame:
    """Add ``region`` of each row's store; NULL for unmapped or NULL stores. Rows unchanged."""
    dim = store_regions.select(F.col("store_id").alias("_sr_store"), F.col("region"))
    return df.join(dim, df["store_id"] == dim["_sr_store"], "left").drop("_sr_store")


def join_weather(df: DataFrame, weather: DataFrame, day_col: str = "day") -> DataFrame:
    """Add region-day weather (no defaults); needs ``region`` and ``day_col``. Rows unchanged."""
    w = weather.select(F.col("region").alias("_w_region"), F.col("date").alias("_w_date"), *WEATHER)
    cond = (df["region"] == w["_w_region"]) & (df[day_col] == w["_w_date"])
    return df.join(w, cond, "left").drop("_w_region", "_w_date")


def impute_weather(df: DataFrame, defaults: dict[str, float] = DEFAULTS) -> DataFrame:
    """Fill each weather measure independently with its default."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(float(v))) for c, v in defaults.items()})


def weather_coverage(merged: DataFrame, regions: DataFrame) -> DataFrame:
    """Each region with the first and last order day of the merged history (same on every row)."""
    span = merged.agg(F.struct(F.min(F.to_date("order_date")).alias("lo"),
                               F.max(F.to_date("order_date")).alias("hi"))).scalar()
    return regions.select("region", "lat", "lon", span.getField("lo").alias("start_date"),
                          span.getField("hi").alias("end_date"))


def forecasts_for_day(forecasts: DataFrame, as_of: dt.date) -> DataFrame:
    """The latest response per region among those fetched on store-local day ``as_of``.

    The day is turned into a UTC range on ``fetched_at`` so the scan can skip
    other days; ties on fetched_at go to the greater body text.
    """
    lo, hi = local_day_bounds(as_of)
    day = forecasts.where((F.col("fetched_at") >= F.lit(lo)) & (F.col("fetched_at") < F.lit(hi)))
    day = day.where(local_day("fetched_at") == F.lit(as_of))
    latest = F.max_by(F.struct("fetched_at", "body"), F.struct("fetched_at", "body"))
    return (day.groupBy("region").agg(latest.alias("_f"))
            .select("region", F.col("_f.fetched_at").alias("fetched_at"), F.col("_f.body").alias("body")))


def _head_mean(arr: Column, n: int) -> Column:
    head = F.slice(arr, 1, n)
    total = F.aggregate(head, F.lit(0.0), lambda acc, x: acc + x)
    return total / F.size(head)


def forecast_summary(forecasts: DataFrame, regions: DataFrame, as_of: dt.date,
                     days: int = SUMMARY_DAYS, defaults: dict[str, float] = DEFAULTS) -> DataFrame:
    """Per region: unrounded means of the first ``days`` forecast days for ``as_of``.

    Defaults for all three measures (is_default true) when there is no
    response for the day, it does not parse, a measure array is missing or
    empty, or any measure has a NULL among its first ``days`` entries.
    """
    joined = regions.select("region").join(_first_days(forecasts_for_day(forecasts, as_of), days), "region", "left")
    good = F.coalesce(F.col("_ok"), F.lit(False))
    return joined.select(
        "region",
        *[F.when(good, F.col(f"_{k}")).otherwise(F.lit(float(defaults[k]))).alias(k) for k in WEATHER],
        (~good).alias("is_default"),
    )


def daily_expectations(forecasts: DataFrame, regions: DataFrame, days: int = SUMMARY_DAYS) -> DataFrame:
    """``region, date`` and the weather of ``forecast_summary`` for every date that has a usable response."""
    response = F.struct("fetched_at", "body")
    latest = (forecasts.groupBy("region", local_day("fetched_at").alias("date")).agg(F.max(response).alias("_f"))
              .select("region", "date", "_f.body").join(regions.select("region"), "region", "left_semi"))
    return _first_days(latest, days, "date").where("_ok").select("region", "date", *[F.col(f"_{k}").alias(k) for k in WEATHER])


def _first_days(latest: DataFrame, days: int, *keys: str) -> DataFrame:
    """For each response the means of its first ``days`` days, and whether it has them all."""
    latest = parse_forecast(latest)
    d = F.col("_d")
    arrays = {"temp_max": d.getField("temperature_2m_max"), "temp_min": d.getField("temperature_2m_min"),
              "rain_mm": d.getField("precipitation_sum")}
    ok = d.isNotNull()
    for arr in arrays.values():
        ok = ok & arr.isNotNull() & (F.size(arr) > 0) & F.forall(F.slice(arr, 1, days), lambda x: x.isNotNull())
    return latest.select("region", *keys, F.coalesce(ok, F.lit(False)).alias("_ok"),
                         *[_head_mean(a, days).alias(f"_{k}") for k, a in arrays.items()])


def join_forecast(series: DataFrame, store_regions: DataFrame, summary: DataFrame,
                  default_region: str = DEFAULT_SCORING_REGION,
                  defaults: dict[str, float] = DEFAULTS) -> DataFrame:
    """Forecast weather for each row's store region, with two fallbacks.

    An unmapped store takes ``default_region``; a region without a summary
    row takes the default weather.
    """
    with_region = assign_region(series, store_regions).withColumn(
        "region", F.coalesce(F.col("region"), F.lit(default_region)))
    s = summary.select(F.col("region").alias("_s_region"), *WEATHER)
    joined = with_region.join(s, with_region["region"] == s["_s_region"], "left").drop("_s_region")
    return impute_weather(joined, defaults)


def _passing(d: Column, days: int) -> Column:
    names = ("temperature_2m_max", "temperature_2m_min", "precipitation_sum",
             "precipitation_probability_max", "weathercode")
    ok = d.isNotNull()
    for name in names:
        ok = ok & F.coalesce(F.size(d.getField(name)) >= days, F.lit(False))
    for name in names[:3]:
        ok = ok & F.forall(F.slice(d.getField(name), 1, days), lambda x: x.isNotNull())
    return F.coalesce(ok, F.lit(False))


def _display_day(d: Column, i: Column) -> Column:
    return F.struct(
        whole_half_even(F.get(d.getField("temperature_2m_max"), i)).alias("tmax"),
        whole_half_even(F.get(d.getField("temperature_2m_min"), i)).alias("tmin"),
        scaled_tenths(F.get(d.getField("precipitation_sum"), i)).alias("rain"),
        whole_half_even(F.coalesce(F.get(d.getField("precipitation_probability_max"), i), F.lit(0.0)))
        .alias("rainProb"),
        F.get(d.getField("weathercode"), i).alias("wcode"),
    )


def _display_days(d: Column, days: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: _display_day(d, i))


def format_forecast(forecasts: DataFrame, days: int = SNAPSHOT_DAYS) -> DataFrame:
    """Rounded display rows, day_index 0..days-1, of every complete forecast response.

    A response passes when all five arrays hold at least ``days`` entries and
    no temperature or rain value among them is NULL.
    """
    d = F.col("_d")
    passing = parse_forecast(forecasts).where(_passing(d, days))
    rows = passing.select("region", "fetched_at",
                          F.posexplode(_display_days(d, days)).alias("day_index", "_v"))
    return rows.select("region", "fetched_at", F.col("day_index").cast("int"), "_v.*")


def weather_snapshot(forecasts: DataFrame, regions: DataFrame, as_of: dt.date, updated: str,
                     days: int = SNAPSHOT_DAYS) -> DataFrame:
    """One row per region of ``regions`` whose latest response for ``as_of`` passes.

    ``days`` is the ordered list of rounded day records; ``updated`` repeats
    the stamp. The list is built with ``transform`` on the parsed arrays, so
    nothing is exploded and regathered.
    """
    d = F.col("_d")
    latest = parse_forecast(forecasts_for_day(forecasts, as_of)).where(_passing(d, days))
    known = regions.select("region").distinct()
    return (latest.join(known, "region", "left_semi")
            .select("region", _display_days(d, days).alias("days"), F.lit(updated).alias("updated")))


def weather_gap_report(coverage: DataFrame, weather: DataFrame) -> DataFrame:
    """Per region and month of the order span: span days, observed days, missing days.

    ``coverage`` is ``weather_coverage`` output. A day is observed when the
    region-day weather has all three measures.
    """
    days = coverage.select("region", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    observed = (weather.where(F.col("temp_max").isNotNull() & F.col("temp_min").isNotNull()
                              & F.col("rain_mm").isNotNull())
                .select("region", "date", F.lit(1).alias("_obs")))
    return (days.join(observed, ["region", "date"], "left")
            .groupBy("region", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("int").alias("span_days"),
                 F.count("_obs").cast("int").alias("observed_days"))
            .withColumn("missing_days", (F.col("span_days") - F.col("observed_days")).cast("int")))


def weather_refetch_plan(coverage: DataFrame, gaps: DataFrame) -> DataFrame:
    """Date ranges of daily history to fetch again, per region.

    ``coverage`` is ``weather_coverage`` output and ``gaps`` is
    ``weather_gap_report`` output. Every month with a missing day needs a
    re-fetch; runs of consecutive such months collapse into one request
    range, clipped to the order span, so a region asks once per unbroken run.
    The window is per region over at most one row per month of the span.
    """
    months = gaps.where(F.col("missing_days") > 0).select(
        "region", "month", "missing_days",
        (F.year("month") * 12 + F.month("month")).alias("_m"))
    run = F.col("_m") - F.row_number().over(Window.partitionBy("region").orderBy("_m"))
    runs = (months.withColumn("_run", run)
            .groupBy("region", "_run")
            .agg(F.min("month").alias("_first"), F.last_day(F.max("month")).alias("_last"),
                 F.sum("missing_days").cast("int").alias("missing_days"),
                 F.count(F.lit(1)).cast("int").alias("months")))
    return (runs.join(coverage, "region", "inner")
            .select("region", "lat", "lon",
                    F.greatest("_first", "start_date").alias("start_date"),
                    F.least("_last", "end_date").alias("end_date"),
                    "months", "missing_days"))


def forecast_skill(decoded: DataFrame, weather: DataFrame, max_lead: int = SNAPSHOT_DAYS - 1) -> DataFrame:
    """Mean absolute forecast error per region and lead day against observed weather.

    ``decoded`` is ``decode_forecast`` output (every fetch counts); ``weather``
    the region-day history. Only positions with an observed row count.
    """
    pos = decoded.where(F.col("forecast_date").isNotNull() & F.col("day_index").between(0, max_lead))
    obs = weather.select(F.col("region"), F.col("date").alias("forecast_date"),
                         *[F.col(c).alias(f"obs_{c}") for c in WEATHER])
    pairs = pos.join(obs, ["region", "forecast_date"], "inner")
    return (pairs.groupBy("region", F.col("day_index").cast("int").alias("lead_days"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 *[F.avg(F.abs(F.col(c) - F.col(f"obs_{c}"))).alias(f"mae_{c}") for c in WEATHER]))
