"""Jobs without an exact SQL answer: checked by brute force, bounds, round trips and model laws."""

import math
import unicodedata
from collections import defaultdict
from dataclasses import replace

from shelfcast.config import DEFAULT_MODEL
from shelfcast.plans import features, training, weather
from shelfcast.plans.common import merged_history, tables
from tests.oracle import duck


def _merged_rows(spark, root):
    return merged_history(tables(spark, root)).collect()


def test_split_holdout_share_and_stability(spark, sf_small):
    a = features.split_holdout(spark, sf_small)
    n = a.count()
    share = a.where("is_holdout").count() / n
    assert abs(share - 0.15) <= 0.005 + 3 * math.sqrt(0.15 * 0.85 / n)
    b = features.split_holdout(spark, sf_small)
    diff = a.groupBy("feed", "source_id", "is_holdout").count().exceptAll(
        b.repartition(5).groupBy("feed", "source_id", "is_holdout").count())
    assert diff.count() == 0


def test_weather_snapshot_round_trip(spark, odd_dir):
    back = weather.write_weather_snapshot(spark, odd_dir).collect()
    shown = weather.format_forecast(spark, odd_dir)
    for r in back:
        assert len(r.days) == 7 and r.updated.endswith(" 06:00")
    assert {r.region for r in back} <= {r.region for r in shown.select("region").distinct().collect()}


def test_planted_signal_is_learnt(spark, sf_small):
    row = training.planted_signal_check(spark, sf_small, replace(DEFAULT_MODEL, rounds=20)).first()
    assert row.holdout_mae < 0.5 * row.baseline_mae


def test_daily_run_publishes_every_series(spark, sf_small):
    settings = replace(DEFAULT_MODEL, rounds=5)
    first = training.daily_order_suggestions(spark, sf_small, settings=settings).count()
    out = training.daily_order_suggestions(spark, sf_small, settings=settings)
    assert out.count() == first
    want = duck(sf_small, """
        SELECT count(*) AS n FROM (SELECT DISTINCT store_id, sku_id FROM order_lines
        WHERE qty > 0 AND NOT isnan(qty) AND store_id IS NOT NULL AND sku_id IS NOT NULL AND order_date IS NOT NULL
        UNION SELECT DISTINCT store_id, sku_id FROM order_records
        WHERE qty > 0 AND NOT isnan(qty) AND store_id IS NOT NULL AND sku_id IS NOT NULL AND order_date IS NOT NULL)
    """)["n"][0]
    rows = out.collect()
    assert len(rows) == want
    assert all(r.xgb_pred >= 0 and round(r.xgb_pred, 1) == r.xgb_pred for r in rows)
    by_store = defaultdict(list)
    for r in rows:
        by_store[r.store_id].append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_store.values())
