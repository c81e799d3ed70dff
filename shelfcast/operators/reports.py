"""Reporting tables over the merged order history.

Every report is a grouped aggregate with map-side partial aggregation, so
hot stores or products are reduced before the shuffle. Lookups (regions,
weather, holidays, profiles) are left joins that keep the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import month_start
from shelfcast.functions.text import clean_name
from shelfcast.operators.holidays import holiday_days
from shelfcast.operators.weather import WEATHER, assign_region, join_weather


def _flag_holidays(df: DataFrame, holidays: DataFrame, day_col: str) -> DataFrame:
    listed = holiday_days(holidays).select(F.col("day").alias("_hday"), F.lit(1).alias("_hflag"))
    return (df.join(listed, df[day_col] == listed["_hday"], "left")
            .withColumn("is_holiday", F.coalesce("_hflag", F.lit(0)).cast("int"))
            .drop("_hday", "_hflag"))


def store_daily_demand(merged: DataFrame, store_regions: DataFrame, weather: DataFrame,
                       holidays: DataFrame) -> DataFrame:
    """Per (store, day): lines, distinct products, total qty, region, observed weather, holiday flag."""
    daily = (merged.where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
             .groupBy("store_id", F.to_date("order_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("sku_id").alias("products"),
                  F.sum("qty").alias("total_qty")))
    daily = join_weather(assign_region(daily, store_regions), weather, "day")
    daily = _flag_holidays(daily, holidays, "day")
    return daily.select("store_id", "day", "region", "lines", "products", "total_qty", *WEATHER, "is_holiday")


def holiday_uplift(merged: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per product: line counts and mean qty on listed holidays versus other days, and their ratio."""
    lines = merged.where(F.col("sku_id").isNotNull() & F.col("order_date").isNotNull()) \
        .withColumn("_day", F.to_date("order_date"))
    lines = _flag_holidays(lines, holidays, "_day")
    hol = F.col("is_holiday") == 1
    out = lines.groupBy("sku_id").agg(
        F.count(F.when(hol, 1)).alias("holiday_lines"),
        F.count(F.when(~hol, 1)).alias("other_lines"),
        F.avg(F.when(hol, F.col("qty"))).alias("holiday_mean"),
        F.avg(F.when(~hol, F.col("qty"))).alias("other_mean"))
    return out.withColumn("uplift", F.col("holiday_mean") / F.col("other_mean"))


def zone_demand_mix(merged: DataFrame, profiles: DataFrame) -> DataFrame:
    """Monthly stores, lines and quantity by store zone ('unknown' without a zone)."""
    zones = profiles.select(F.col("store_id").alias("_p_store"), F.col("zone"))
    lines = merged.where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
    lines = lines.join(zones, lines["store_id"] == zones["_p_store"], "left")
    return (lines.groupBy(F.coalesce("zone", F.lit("unknown")).alias("zone"),
                          month_start("order_date").alias("month"))
            .agg(F.countDistinct("store_id").alias("stores"), F.count(F.lit(1)).alias("lines"),
                 F.sum("qty").alias("total_qty"))
            .withColumn("mean_qty", F.col("total_qty") / F.col("lines")))


def sku_name_variants(merged: DataFrame) -> DataFrame:
    """Per product and cleaned name: lines, raw spellings, first and last order time.

    Raw names are first reduced to one row per (product, raw name), so the
    Python normalisation sees each spelling once, not each line.
    """
    raw = (merged.where(F.col("sku_id").isNotNull() & F.col("sku_name").isNotNull()
                        & F.col("order_date").isNotNull())
           .groupBy("sku_id", "sku_name")
           .agg(F.count(F.lit(1)).alias("lines"), F.min("order_date").alias("first_seen"),
                F.max("order_date").alias("last_seen")))
    cleaned = raw.withColumn("clean_name", clean_name(F.col("sku_name"))).where(F.col("clean_name") != "")
    return (cleaned.groupBy("sku_id", "clean_name")
            .agg(F.sum("lines").alias("lines"), F.count("*").alias("raw_forms"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))


def approx_series_count(merged: DataFrame, store_regions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated active store-product series per region and month, exact line counts.

    A mergeable HLL sketch per group (``hll_sketch_agg``) is built map-side,
    so no group ships its distinct pairs through a shuffle. Small groups are
    counted exactly by the sketch's coupon list; large ones have a relative
    standard error of 1.04 / sqrt(2 ** lg_config_k) (0.8% at the default).
    """
    lines = merged.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull()
                         & F.col("order_date").isNotNull())
    lines = assign_region(lines, store_regions)
    pair = F.xxhash64("store_id", "sku_id")
    return (lines.groupBy("region", month_start("order_date").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_config_k)).alias("series"),
                 F.count(F.lit(1)).alias("lines")))


def approx_qty_quantiles(merged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: exact line count and approximate median and 90th percentile of qty.

    ``percentile_approx`` keeps a mergeable sketch per product, so a hot
    product is summarised map-side; rank error is at most 1/accuracy.
    """
    q = F.percentile_approx("qty", [0.5, 0.9], accuracy)
    return (merged.where(F.col("sku_id").isNotNull())
            .groupBy("sku_id")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("sku_id", "lines", F.col("_q")[0].alias("p50_qty"), F.col("_q")[1].alias("p90_qty")))
