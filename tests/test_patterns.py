"""Ordering habits on hand-made lines and against plain Python versions."""

import datetime as dt
import itertools
import re
import unicodedata

from pyspark.sql import functions as F

from shelfcast.operators import stores
from shelfcast.plans.common import merged_history, tables

LINES = "feed string, source_id bigint, store_id string, sku_id string, sku_name string, unit string, order_date timestamp_ntz, qty double"


def lines(spark, rows):
    """Rows of (store, product, day, quantity)."""
    return spark.createDataFrame([("primary", i, s, p, p, "u", d and dt.datetime.fromisoformat(d), float(q))
                                  for i, (s, p, d, q) in enumerate(rows)], LINES)


def _clean(name):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name)).strip(" ")


def test_equally_near_zones_give_the_smaller_name(spark):
    columns = "store_id string, zone string, residential int, commercial int, industrial int, school int, office int, total_poi int"
    rows = [("1", "a", 0, 0, 0, 0, 0, 100), ("2", "b", 90, 0, 0, 0, 0, 10), ("3", "c", 90, 0, 0, 0, 0, 10), ("4", "a", 80, 0, 0, 0, 0, 1),
            ("5", "a", 80, 0, 0, 0, None, 1), ("6", None, 80, 0, 0, 0, 0, 1), ("7", "a", 80, 0, 0, 0, 0, 0)]
    found = stores.store_zone_consistency(spark.createDataFrame(rows, columns)).collect()
    assert [(r.store_id, r.nearest_zone, r.nearest_distance) for r in found] == [("4", "b", 10.0)]
    assert abs(found[0].own_distance - (80 - 80 / 101)) < 1e-9
    assert stores.store_zone_consistency(spark.createDataFrame([], columns)).count() == 0
