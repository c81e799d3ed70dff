"""Late files, extreme quantities, CSV feeds and plans that must hold at scale."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import history, orders as order_ops, reports
from shelfcast.plans import common, orders
from shelfcast.sources.orders import read_orders
from shelfcast.streaming import orders as stream


def test_files_that_land_in_reverse_lose_no_lines(spark, sf_small, tmp_path):
    lines = spark.read.parquet(f"{sf_small}/order_lines.parquet")
    median = lines.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    source, table, bad, progress = (str(tmp_path / x) for x in ("source", "table", "bad", "progress"))
    totals, own = str(tmp_path / "totals"), str(tmp_path / "own")
    # The newer half first, then the older one, then some lines of both again.
    for part in (F.col("loaded_at") > median, F.col("loaded_at") <= median, F.col("line_id") % 7 == 0):
        lines.where(part).coalesce(1).write.mode("append").parquet(source)
        stream.ingest_order_lines(spark, source, table, bad, progress)
        stream.maintain_store_day_totals(spark, source, totals, own)
    found = stream.read_clean_lines(spark, table)
    want = orders.order_lines_ingest(spark, sf_small).select(found.columns)
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
    summed = want.groupBy("store_id", "order_day").agg(F.count("*").alias("lines"), F.round(F.sum("qty"), 6).alias("qty"))
    assert summed.exceptAll(stream.read_store_day_totals(spark, totals).select(
        "store_id", "order_day", "lines", F.round("total_qty", 6))).isEmpty()
    files = len(spark.read.parquet(table).inputFiles())
    assert files <= 2 * want.select("order_day").distinct().count()


@pytest.mark.parametrize("huge", [1e16, float("inf")])
def test_one_huge_quantity_spoils_no_later_mean(spark, huge):
    day = dt.datetime(2024, 1, 1)
    rows = [("primary", i, "s", "k", "n", "u", day + dt.timedelta(days=i), huge if i == 5 else 1.1) for i in range(400)]
    merged = spark.createDataFrame(rows, "feed string, source_id bigint, store_id string, sku_id string, sku_name string, "
                                         "unit string, order_date timestamp_ntz, qty double")
    found = history.history_features(merged, chunk_rows=181)
    after = found.where("source_id > 190").agg(F.min("hist_avg_180d"), F.max("hist_avg_180d")).first()
    assert tuple(after) == pytest.approx((1.1, 1.1))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_quantities_are_filtered_in_the_scan(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/order_lines.parquet")
    assert "GreaterThan(qty,0.0)" in _plan(order_ops.positive_orders(lines))


def test_names_are_cleaned_after_they_are_made_distinct(spark, sf_small):
    plan = _plan(reports.sku_name_variants(common.merged_history(common.tables(spark, sf_small))))
    python = plan.index("ArrowEvalPython")
    assert plan.count("ArrowEvalPython") == 1 and "Exchange hashpartitioning(sku_id" in plan[python:]


def test_a_month_is_written_by_many_tasks(spark):
    t = common.tables(spark, "unused")
    rows = spark.range(200_000).selectExpr("'2024-01' as month", "'primary' as feed", "id")
    rows = rows.repartitionByRange(16, "month", F.xxhash64("feed", "id"))
    assert rows.groupBy(F.spark_partition_id()).count().count() >= 8
    written = common.write_table(spark.range(10).selectExpr("'2024-01' as month", "id"), t, "test_month", ("month",))
    assert written.count() == 10


def test_csv_feeds_are_read_by_name(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text("qty,order_date,unit,sku_name,sku_id,store_id\n2.5,2024-01-05,box,tea,77,471\n,2024-01-06 10:00:00,box,tea,77,471\n")
    rows = read_orders(spark, str(path), "csv").collect()
    assert [r["line_id"] for r in rows] == [0, 1]
    assert (rows[0]["store_id"], rows[0]["sku_name"], rows[0]["order_date"], rows[0]["qty"]) == ("471", "tea", dt.datetime(2024, 1, 5), 2.5)
    assert rows[1]["qty"] is None
    path.write_text("qty,order_date,unit,sku_name,sku_id\n1,2024-01-05,box,tea,77\n")
    with pytest.raises(Exception, match="store_id"):
        read_orders(spark, str(path), "csv").collect()
    path.write_text("qty,order_date,unit,sku_name,sku_id,store_id\n1,5th of May,box,tea,77,471\n")
    with pytest.raises(Exception, match="5th of May"):
        read_orders(spark, str(path), "csv").collect()
