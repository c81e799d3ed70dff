"""Steps whose cost must not grow faster than the orders: what Spark plans for them."""

import re

from shelfcast.operators import history
from shelfcast.plans.orders import clean_order_lines
from shelfcast.sources.schemas import ORDER_LINES
from shelfcast.streaming.history import merge_received
from shelfcast.streaming.orders import without_copies


def plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_lagged_means_go_through_short_frames(spark):
    lines = spark.createDataFrame([], "store_id string, sku_id string, seq_no long, qty double")
    frames = re.findall(r"RowFrame, (-\d+), (-?\d+|currentrow)", plan(history.lagged_means(lines)))
    widths = [(0 if last.startswith("current") else int(last)) - int(first) for first, last in frames]
    assert widths and max(widths) < 20


def test_a_frame_twice_as_long_is_put_together_from_the_shorter_one(spark):
    lines = spark.createDataFrame([], "store_id string, sku_id string, seq_no long, qty double")
    one, both = (plan(history.lagged_means(lines, specs)).count("RowFrame, -") for specs in
                 ((("short", 90, 3),), (("short", 90, 3), ("long", 180, 5))))
    assert both <= one + 3  # one more sum, and the count at both ends


def test_lines_are_numbered_without_counts_of_every_day(spark):
    # Made-up orders: one series with a line a day.
    lines = spark.range(365).selectExpr("'primary' AS feed", "id AS source_id", "'S1' AS store_id", "'a' AS sku_id",
                                        "CAST(date_add(DATE'2030-01-01', CAST(id AS int)) AS timestamp_ntz) AS order_date")
    assert [r.seq_no for r in history.sequence_orders(lines).orderBy("source_id").collect()] == list(range(1, 366))
    assert "_quarter" in plan(history.sequence_orders(lines))


def test_clean_lines_are_shuffled_once(spark):
    clean, _ = clean_order_lines(spark.createDataFrame([], ORDER_LINES))
    assert re.findall(r"Exchange (\w+)partitioning", plan(clean)) == ["range"]


def test_copies_are_dropped_without_sorting_what_a_task_has_read(spark):
    found = plan(without_copies(spark.createDataFrame([], ORDER_LINES)))
    assert "Exchange" in found and "Sort" not in found[found.index("Exchange"):]


def test_history_drops_copies_in_one_shuffle(spark):
    rows = spark.createDataFrame([], "feed string, source_id long, store_id string, sku_id string, sku_name string, unit string, "
                                     "order_date timestamp_ntz, qty double")
    assert plan(merge_received(rows)).count("Exchange hashpartitioning(feed") == 1
