"""Cleaning and merging of the two order feeds.

The primary feed (order lines) wins: a supplementary record is kept only when
no positive primary line has the same store, product and order time. Both
feeds are filtered to positive quantities before that comparison, so a zero
or negative primary line blocks nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.schemas import ORDER_KEY_COLUMNS

MATCH_KEYS = ("store_id", "sku_id", "order_date")
MERGED_COLUMNS = ("feed", "source_id", *ORDER_KEY_COLUMNS)
PRIMARY = "primary"
SUPPLEMENT = "supplement"
CLEAN_COLUMNS = ("line_id", "store_id", "sku_id", "sku_name", "unit", "order_date", "order_day", "qty", "loaded_at")


def is_positive(qty: Column) -> Column:
    """qty > 0 and a number: NULL, NaN, zero and negative are all false."""
    return F.coalesce((qty > 0) & ~F.isnan(qty), F.lit(False))


def positive_orders(orders: DataFrame) -> DataFrame:
    """Lines with a positive quantity; all other columns and repeats unchanged."""
    # Without is_positive's coalesce the comparison reaches the Parquet scan; a filter drops NULL anyway.
    return orders.filter((F.col("qty") > 0) & ~F.isnan("qty"))


def line_problem() -> Column:
    """Why a line can't enter the clean order table; null where it can."""
    qty = F.col("qty")
    return (F.when(qty.isNull() | F.isnan(qty), "qty_missing")
            .when(qty <= 0, "qty_not_positive")
            .when(F.col("store_id").isNull(), "store_missing")
            .when(F.col("sku_id").isNull(), "sku_missing")
            .when(F.col("order_date").isNull(), "order_date_missing"))


def _null_safe_match(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def unseen_orders(supplement: DataFrame, primary: DataFrame) -> DataFrame:
    """Positive supplementary rows whose (store, product, order time) no positive primary line has.

    Keys compare as typed values with NULL equal to NULL; timestamps must match
    exactly. Both inputs are filtered to positive quantities first. The anti
    join shuffles both sides on the three keys; only key columns of the
    primary side travel.
    """
    sup = positive_orders(supplement)
    prim = positive_orders(primary).select(*MATCH_KEYS)
    return sup.join(prim, on=_null_safe_match(sup, prim, MATCH_KEYS), how="left_anti")


def tag_primary(primary: DataFrame) -> DataFrame:
    return primary.select(F.lit(PRIMARY).alias("feed"), F.col("line_id").alias("source_id"),
                          *ORDER_KEY_COLUMNS)


def tag_supplement(supplement: DataFrame) -> DataFrame:
    return supplement.select(F.lit(SUPPLEMENT).alias("feed"), F.col("record_id").alias("source_id"),
                             *ORDER_KEY_COLUMNS)


def merge_orders(primary: DataFrame, supplement: DataFrame) -> DataFrame:
    """UNION ALL of positive primary lines and unseen supplementary records, primary columns only."""
    return tag_primary(positive_orders(primary)).unionByName(
        tag_supplement(unseen_orders(supplement, primary)))


def feed_rank(feed: Column) -> Column:
    """0 for the primary feed, 1 for the supplement: primary lines come first on equal dates."""
    return F.when(feed == F.lit(PRIMARY), F.lit(0)).otherwise(F.lit(1))


def first_copies(feed_rows: DataFrame, id_col: str) -> DataFrame:
    """One row per id with its number of copies; copies of an id are identical rows.

    A partial (map-side) aggregation, so a heavily re-delivered id never
    gathers its copies in one task before being counted.
    """
    others = [c for c in feed_rows.columns if c != id_col]
    return (feed_rows.groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("copies"), *[F.any_value(c).alias(c) for c in others]))


def order_quality_report(primary: DataFrame, supplement: DataFrame) -> DataFrame:
    """Count each feed's rows by what happens to them; every row gets exactly one reason.

    Reasons, first match wins: duplicate (copies of an id beyond the first),
    qty_missing, qty_not_positive, key_missing, blocked (supplement only:
    a positive primary line has the same store, product and order time), kept.
    """
    prim = first_copies(primary.select("line_id", *ORDER_KEY_COLUMNS), "line_id") \
        .withColumnRenamed("line_id", "source_id").withColumn("feed", F.lit(PRIMARY))
    sup = first_copies(supplement.select("record_id", *ORDER_KEY_COLUMNS), "record_id") \
        .withColumnRenamed("record_id", "source_id").withColumn("feed", F.lit(SUPPLEMENT))
    blocking = positive_orders(primary).select(*MATCH_KEYS).distinct().withColumn("_hit", F.lit(True))
    # One left join against the distinct blocking keys marks blocked records
    # without multiplying rows.
    sup = (sup.join(blocking, on=_null_safe_match(sup, blocking, MATCH_KEYS), how="left")
           .select(*[sup[c] for c in sup.columns], blocking["_hit"].isNotNull().alias("_blocked")))
    prim = prim.withColumn("_blocked", F.lit(False))
    firsts = prim.unionByName(sup)

    qty = F.col("qty")
    numeric = qty.isNotNull() & ~F.isnan(qty)
    reason = (F.when(~numeric, "qty_missing")
              .when(qty <= 0, "qty_not_positive")
              .when(F.col("store_id").isNull() | F.col("sku_id").isNull() | F.col("order_date").isNull(),
                    "key_missing")
              .when(F.col("_blocked"), "blocked")
              .otherwise("kept"))
    extra = F.col("copies") - 1
    first_row = F.struct(reason.alias("reason"), F.lit(1).cast("bigint").alias("n"),
                         F.when(numeric, qty).alias("q"))
    dup_row = F.struct(F.lit("duplicate").alias("reason"), extra.cast("bigint").alias("n"),
                       F.when(numeric, qty * extra).alias("q"))
    # Each first copy yields its own reason row and, when re-delivered, one
    # row for its extra copies, in a single pass over the deduplicated rows.
    rows = F.when(F.col("copies") > 1, F.array(first_row, dup_row)).otherwise(F.array(first_row))
    return (firsts.select("feed", F.explode(rows).alias("_r"))
            .groupBy("feed", F.col("_r.reason").alias("reason"))
            .agg(F.sum("_r.n").cast("bigint").alias("rows"), F.sum("_r.q").alias("qty")))


def late_affected_series(lines: DataFrame, records: DataFrame, cutoff, local_midnight) -> DataFrame:
    """Series whose history gained lines after ``cutoff`` for order times before ``local_midnight``.

    ``lines`` and ``records`` are the raw feeds with their arrival columns
    (loaded_at, recorded_at). Candidates are positive rows, one per id; a
    record counts only if no positive primary line has its (store, product,
    order time). ``cutoff`` is an instant, ``local_midnight`` the naive
    store-local start of the cutoff's day.
    """
    # Copies are identical, so late rows can be picked before copies are dropped.
    before = F.col("order_date") < F.lit(local_midnight).cast("timestamp_ntz")
    prim = positive_orders(lines).where((F.col("loaded_at") > F.lit(cutoff)) & before).dropDuplicates(["line_id"])
    late_records = records.where((F.col("recorded_at") > F.lit(cutoff)) & before).dropDuplicates(["record_id"])
    recs = unseen_orders(late_records, lines)
    arrived = (prim.select("store_id", "sku_id", "order_date", "qty")
               .unionByName(recs.select("store_id", "sku_id", "order_date", "qty")))
    late = arrived.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
    return (late.groupBy("store_id", "sku_id")
            .agg(F.count(F.lit(1)).alias("late_lines"), F.sum("qty").alias("late_qty"),
                 F.min("order_date").alias("earliest_order_date")))
