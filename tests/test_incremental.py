"""Tables that streams keep: late and replayed batches change nothing about the final rows."""

import datetime as dt
from pathlib import Path

import pytest

from shelfcast.operators import history as history_ops
from shelfcast.plans.common import merged_history, tables
from shelfcast.streaming.history import update_order_history, update_series_profiles

COLUMNS = "store_id string, sku_id string, sku_name string, unit string, order_date timestamp_ntz, qty double"


@pytest.fixture
def folders(tmp_path):
    for name in ("lines", "records"):
        (tmp_path / name).mkdir()
    return [str(tmp_path / name) for name in ("lines", "records", "tables")]


def _land(rows, folder):
    rows.write.mode("append").parquet(folder)


def test_a_later_line_removes_the_record_that_it_blocks(spark, folders):
    lines, records, target = folders
    day, at = dt.datetime(2030, 1, 1), dt.datetime(2030, 1, 2, tzinfo=dt.timezone.utc)
    _land(spark.createDataFrame([(1, "S", "a", "n", "u", day, 9.0, at), (2, "S", "b", "n", "u", day, 4.0, at)],
                                f"record_id bigint, {COLUMNS}, recorded_at timestamp"), records)
    assert update_order_history(spark, lines, records, target).count() == 2
    assert update_series_profiles(spark, lines, records, f"{target}2").count() == 2
    _land(spark.createDataFrame([(5, "S", "a", "n", "u", day, 3.0, at)], f"line_id bigint, {COLUMNS}, loaded_at timestamp"), lines)
    for _ in range(2):  # the second time nothing is new
        found = update_order_history(spark, lines, records, target).collect()
        assert sorted((r.feed, r.sku_id, r.qty) for r in found) == [("primary", "a", 3.0), ("supplement", "b", 4.0)]
        found = update_series_profiles(spark, lines, records, f"{target}2").collect()
        assert sorted((r.sku_id, r.mean_qty, r.n_lines) for r in found) == [("a", 3.0, 1), ("b", 4.0, 1)]


def test_stored_tables_equal_a_recompute_and_survive_a_replay(spark, sf_small, folders):
    lines, records, target = folders
    t = tables(spark, sf_small)
    merged = merged_history(t)
    rounded = lambda p: sorted((r.store_id, r.sku_id, r.sku_name or "", r.unit or "", round(r.mean_qty, 6), r.n_lines) for r in p.collect())
    _land(t.order_lines().where("line_id % 3 = 0"), lines)
    _land(t.order_records(), records)
    update_series_profiles(spark, lines, records, target)
    _land(t.order_lines().where("line_id % 3 <> 0"), lines)
    assert rounded(update_series_profiles(spark, lines, records, target)) == rounded(history_ops.series_profile(merged))
    # A stop before progress was noted: the last batch of lines comes again.
    for name in ("1", ".1.crc"):
        (Path(target) / "progress" / "primary" / "commits" / name).unlink()
    assert rounded(update_series_profiles(spark, lines, records, target)) == rounded(history_ops.series_profile(merged))
    found = update_order_history(spark, lines, records, f"{target}2").collect()
    assert len(found) == len(set(found)) and set(found) == set(merged.select(*found[0].__fields__).collect())
