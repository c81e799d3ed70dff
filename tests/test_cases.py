"""Hand-worked cases on small rows built here, including odd rows (NULLs, NaN, repeats)."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.config import SCORING_KEYWORDS, TRAINING_KEYWORDS
from shelfcast.functions.keywords import keyword_columns
from shelfcast.functions.rounding import publish_quantity, scaled_tenths, whole_half_even
from shelfcast.operators import history, orders
from shelfcast.operators.holidays import holiday_calendar
from shelfcast.operators.weather import forecast_summary, format_forecast, weather_gap_report, weather_refetch_plan
from shelfcast.sources import schemas
from shelfcast.sources.weather import decode_forecast, decode_weather_archive

D = dt.datetime(2030, 3, 1)
LINE = "line_id long, store_id string, sku_id string, sku_name string, unit string, order_date timestamp_ntz, qty double"
REC = ("record_id long, store_id string, sku_id string, sku_name string, unit string, order_date timestamp_ntz, "
       "qty double")


def test_merge_primary_wins_and_repeats_stay(spark):
    prim = spark.createDataFrame([
        (1, "S1", "a", "n", "u", D, 5.0), (2, "S1", "b", "n", "u", D, 0.0),
        (3, "S1", "c", "n", "u", D, 2.0), (4, "S1", "c", "n", "u", D, 2.0),
        (5, "S1", "e", "n", "u", D, -1.0), (6, "S1", "e", "n", "u", D, None),
        (7, None, None, None, None, None, 1.0)], LINE)
    sup = spark.createDataFrame([
        (11, "S1", "a", "n", "u", D, 9.0), (12, "S1", "b", "n", "u", D, 4.0),
        (13, "S1", "d", "n", "u", D, 3.0), (14, "S1", "d", "n", "u", D, 3.0),
        (15, "S1", "e", "n", "u", D, float("nan")),
        (16, None, None, None, None, None, 8.0),  # blocked: NULL keys match NULL keys
        (17, "S1", "a", "n", "u", D + dt.timedelta(hours=7), 6.0)], REC)
    merged = orders.merge_orders(prim, sup)
    got = sorted(((r.feed, r.sku_id, r.qty) for r in merged.collect()), key=str)
    assert got == sorted([
        ("primary", "a", 5.0), ("primary", "c", 2.0), ("primary", "c", 2.0), ("primary", None, 1.0),
        ("supplement", "b", 4.0), ("supplement", "d", 3.0), ("supplement", "d", 3.0),
        ("supplement", "a", 6.0)], key=str)
    # Merging the same supplement into the merged history adds nothing.
    known = merged.withColumnRenamed("source_id", "line_id").select(*prim.columns)
    assert orders.merge_orders(known, sup).count() == merged.count()


def test_holiday_rules_on_a_march_calendar(spark):
    hol = spark.createDataFrame([(dt.date(2030, 3, d), "h") for d in (10, 11, 12, 15)], schemas.HOLIDAYS)
    days = spark.createDataFrame([(dt.date(2030, 3, d),) for d in (2, 3, 6, 7, 9, 10, 12, 14, 15)], "day date")
    cal = {r.day.day: (r.is_holiday, r.is_pre_holiday, r.days_to_holiday, r.holiday_length)
           for r in holiday_calendar(days, hol).collect()}
    expected = {2: (0, 0, 8, 0), 3: (0, 0, 7, 0), 6: (0, 0, 4, 0), 7: (0, 1, 3, 0), 9: (0, 1, 1, 3),
                10: (1, 1, 1, 2), 12: (1, 1, 3, 0), 14: (0, 1, 1, 1), 15: (1, 0, 8, 0)}
    for day, want in expected.items():
        assert cal[day] == want, day
    assert len(cal) == 14  # dense from the 2nd to the 15th


def _series(spark, n=200):
    rows = [("primary", i, "S1", "k", None if i == 1 else ("b" if i == 2 else "a"), "u",
             dt.datetime(2030, 1, 1) + dt.timedelta(days=7 * i), float(i)) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "feed string, source_id long, store_id string, sku_id string, "
                                       "sku_name string, unit string, order_date timestamp_ntz, qty double")


@pytest.mark.parametrize("chunk_rows", [history.CHUNK_ROWS, 181, 250])
def test_history_windows_count_lines(spark, chunk_rows):
    merged = _series(spark)
    gmean = history.global_mean(merged).first()["global_mean"]
    assert gmean == 100.5
    feats = history.impute_history(history.history_features(merged, chunk_rows=chunk_rows), F.lit(gmean))
    got = {r.source_id: (r.hist_avg_90d, r.hist_avg_180d, r.seq_no) for r in feats.collect()}
    want = {3: (100.5, 100.5), 4: (2.0, 100.5), 6: (3.0, 3.0), 91: (45.5, 45.5), 92: (46.5, 46.0),
            182: (136.5, 91.5), 200: (154.5, 109.5)}
    for line, (h90, h180) in want.items():
        assert got[line][:2] == (h90, h180), line
        assert got[line][2] == line
    recent = history.recent_mean(merged).first()["recent_mean"]
    prof = history.series_profile(merged).first()
    assert (recent, prof["mean_qty"], prof["sku_name"], prof["n_lines"]) == (195.5, 100.5, "b", 200)


@pytest.mark.parametrize("chunk_rows", [history.CHUNK_ROWS, 190])
def test_lagged_means_match_direct_frames_with_null_and_nan(spark, chunk_rows):
    day = dt.datetime(2030, 1, 1)
    rows = []
    for i in range(1, 421):
        qty = None if i % 37 == 0 else float("nan") if i in (150, 151) else float(i % 23) + 0.25
        rows.append(("primary", i, "S1", "a", "n", "u", day + dt.timedelta(days=i), qty))
    rows += [("primary", 1000 + i, "S2", "b", "n", "u", day + dt.timedelta(days=i), 1.5) for i in range(1, 8)]
    merged = spark.createDataFrame(
        rows, "feed string, source_id long, store_id string, sku_id string, sku_name string, unit string, "
              "order_date timestamp_ntz, qty double")
    got = {r.source_id: (r.hist_avg_90d, r.hist_avg_180d)
           for r in history.history_features(merged, chunk_rows=chunk_rows).collect()}
    w = Window.partitionBy("store_id", "sku_id").orderBy("order_date")
    direct = merged.select("source_id", *[
        F.when(F.count("qty").over(w.rowsBetween(-n, -1)) >= m, F.avg("qty").over(w.rowsBetween(-n, -1)))
        .alias(name) for name, n, m in (("h90", 90, 3), ("h180", 180, 5))])
    want = {r.source_id: (r.h90, r.h180) for r in direct.collect()}
    assert set(got) == set(want)
    for k, pair in want.items():
        for a, b in zip(got[k], pair):
            if b is None or a is None:
                assert a is b, k
            elif math.isnan(b):
                assert math.isnan(a), k
            else:
                assert math.isclose(a, b, rel_tol=1e-12), k


def test_own_quantity_never_affects_own_history(spark):
    base = _series(spark, 40)
    changed = base.withColumn("qty", F.when(F.col("source_id") == 20, F.lit(1e6)).otherwise(F.col("qty")))
    a = {r.source_id: r.hist_avg_90d for r in history.history_features(base).collect()}
    b = {r.source_id: r.hist_avg_90d for r in history.history_features(changed).collect()}
    assert all(a[i] == b[i] for i in range(1, 21))
    assert a[21] != b[21]


def test_same_day_lines_order_primary_first_and_repeats_count(spark):
    day = dt.datetime(2030, 1, 1)
    rows = [("supplement", 1, "S", "k", None, None, day, 1.0), ("primary", 9, "S", "k", None, "box", day, 2.0),
            ("primary", 9, "S", "k", None, "box", day, 2.0), ("primary", 3, "S", "k", "x", None, day, 3.0)]
    merged = spark.createDataFrame(rows, "feed string, source_id long, store_id string, sku_id string, "
                                         "sku_name string, unit string, order_date timestamp_ntz, qty double")
    seq = sorted((r.seq_no, r.feed, r.source_id) for r in history.sequence_orders(merged).collect())
    assert seq == [(1, "primary", 3), (2, "primary", 9), (3, "primary", 9), (4, "supplement", 1)]
    prof = history.series_profile(merged).first()
    assert (prof.sku_name, prof.unit, prof.n_lines) == ("x", "box", 4)


def test_keyword_rule_sets(spark):
    names = spark.createDataFrame([("檸檬汽水",), ("水果啤酒",), ("可爾必思",), ("蒙面",), ("鯖魚罐頭",), (None,)],
                                  "sku_name string")

    def flags(rules):
        out = names.select("sku_name", *[c.alias(k) for k, c in keyword_columns(F.col("sku_name"), rules).items()])
        return {r.sku_name: tuple(r[1:]) for r in out.collect()}

    train, score = flags(TRAINING_KEYWORDS), flags(SCORING_KEYWORDS)
    assert train["檸檬汽水"] == (1, 0, 0, 0) and score["檸檬汽水"] == (1, 0, 0, 0)
    assert train["水果啤酒"] == (1, 1, 0, 0) and score["水果啤酒"] == (1, 1, 0, 0)
    assert train["可爾必思"] == (1, 0, 0, 0) and score["可爾必思"] == (0, 0, 0, 0)
    assert train["蒙面"] == (0, 0, 1, 0) and score["蒙面"] == (0, 0, 0, 0)
    assert train["鯖魚罐頭"] == (0, 0, 0, 1) and score["鯖魚罐頭"] == (0, 0, 0, 0)
    assert train[None] == (0, 0, 0, 0)


def test_rounding_rules(spark):
    df = spark.createDataFrame([(22.5,), (23.5,), (0.15,), (0.25,), (0.35,), (-1.2,), (-0.04,), (1234.56,)], "x double")
    got = df.select("x", whole_half_even(F.col("x")).alias("w"), scaled_tenths(F.col("x")).alias("t"),
                    publish_quantity(F.col("x")).alias("p")).collect()
    r = {row.x: row for row in got}
    assert (r[22.5].w, r[23.5].w) == (22, 24)
    assert (r[0.15].t, r[0.25].t, r[0.35].t) == (0.2, 0.2, 0.4)
    assert (r[0.15].p, r[0.25].p, r[0.35].p, r[-1.2].p) == (0.1, 0.2, 0.3, 0.0)
    assert math.copysign(1.0, r[-0.04].p) == 1.0 and r[1234.56].p == 1234.6
    for x in (0.15, 0.25, 0.35, 2.675, 1234.56):
        assert r.get(x) is None or r[x].p == round(x, 1)


GOOD = ('{"daily":{"time":["2030-01-01","2030-01-02","2030-01-03","2030-01-04","2030-01-05","2030-01-06",'
        '"2030-01-07"],"temperature_2m_max":[20,21,22,23,24,25,26],"temperature_2m_min":[10,11,12,13,14,15,16],'
        '"precipitation_sum":[0.15,0.25,0,0,0,0,0],"precipitation_probability_max":[null,1,2,3,4,5,6],'
        '"weathercode":[null,1,2,3,4,5,6]}}')


def _fetch(spark, bodies):
    at = dt.datetime(2029, 12, 31, 22, 10, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(f"r{i}", at, b) for i, b in enumerate(bodies)], schemas.WEATHER_FORECASTS)


def test_forecast_faults(spark):
    null_day2 = GOOD.replace("[20,21,", "[20,null,")
    null_day5 = GOOD.replace("23,24,25", "23,null,25")
    short = GOOD.replace('"precipitation_sum":[0.15,0.25,0,0,0,0,0]', '"precipitation_sum":[0.15,0.25]')
    # Made-up damaged responses: truncated JSON and an error body without "daily".
    bodies = [GOOD, GOOD[:40], '{"error":true}', null_day2, null_day5, short]
    fc = _fetch(spark, bodies)
    regions = spark.createDataFrame([(f"r{i}", 0.0, 0.0) for i in range(len(bodies))], schemas.REGION_COORDS)
    summ = {r.region: (r.temp_max, r.temp_min, r.rain_mm, r.is_default)
            for r in forecast_summary(fc, regions, dt.date(2030, 1, 1)).collect()}
    assert summ["r0"] == (21.0, 11.0, pytest.approx(0.4 / 3), False)
    assert summ["r1"] == (28.0, 22.0, 0.0, True) and summ["r2"] == (28.0, 22.0, 0.0, True)
    assert summ["r3"] == (28.0, 22.0, 0.0, True)
    assert summ["r4"][3] is False
    assert summ["r5"] == (21.0, 11.0, 0.2, False)
    shown = format_forecast(fc)
    assert {r.region for r in shown.collect()} == {"r0"}
    day0 = shown.where("day_index = 0").first()
    assert (day0.rain, day0.rainProb, day0.wcode) == (0.2, 0, None)
    decoded = decode_forecast(fc).where("region = 'r5'").orderBy("day_index").collect()
    assert len(decoded) == 7 and decoded[2].rain_mm is None and decoded[0].n_rain == 2


def test_archive_latest_fetch_wins(spark):
    body = '{"daily":{"time":["2030-01-01"],"temperature_2m_max":[%s],"temperature_2m_min":[1],"precipitation_sum":[0]}}'
    t1 = dt.datetime(2030, 2, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2030, 3, 1, tzinfo=dt.timezone.utc)
    unequal = '{"daily":{"time":["2030-01-01"],"temperature_2m_max":[1,2],"temperature_2m_min":[1],"precipitation_sum":[0]}}'
    arch = spark.createDataFrame([
        ("x", dt.date(2030, 1, 1), dt.date(2030, 1, 31), t1, body % "5"),
        ("x", dt.date(2030, 1, 1), dt.date(2030, 1, 31), t2, body % "7"),
        ("x", dt.date(2030, 1, 1), dt.date(2030, 1, 31), t2, body % "6"),
        ("y", dt.date(2030, 1, 1), dt.date(2030, 1, 31), t2, unequal)], schemas.WEATHER_ARCHIVE)
    rows = decode_weather_archive(arch).collect()
    assert [(r.region, r.temp_max) for r in rows] == [("x", 7.0)]


def test_refetch_plan_joins_consecutive_gap_months(spark):
    cov = spark.createDataFrame([("R1", 1.0, 2.0, dt.date(2030, 1, 10), dt.date(2030, 5, 5)),
                                 ("R2", 3.0, 4.0, dt.date(2030, 1, 10), dt.date(2030, 5, 5))],
                                "region string, lat double, lon double, start_date date, end_date date")
    observed = [dt.date(2030, 1, 10) + dt.timedelta(days=i) for i in range(116)]
    # R1 lacks one day in January, all of February, and April 30; R2 lacks only a partly observed day.
    r1 = [d for d in observed if not (d == dt.date(2030, 1, 20) or d.month == 2 or d == dt.date(2030, 4, 30))]
    rows = [("R1", d, 10.0, 1.0, 0.0) for d in r1] + [("R2", d, 10.0, 1.0, 0.0) for d in observed]
    rows = [r if (r[0], r[1]) != ("R2", dt.date(2030, 3, 3)) else ("R2", r[1], 10.0, None, 0.0) for r in rows]
    w = spark.createDataFrame(rows, "region string, date date, temp_max double, temp_min double, rain_mm double")
    got = sorted(tuple(r) for r in weather_refetch_plan(cov, weather_gap_report(cov, w)).collect())
    assert got == [
        ("R1", 1.0, 2.0, dt.date(2030, 1, 10), dt.date(2030, 2, 28), 2, 29),
        ("R1", 1.0, 2.0, dt.date(2030, 4, 1), dt.date(2030, 4, 30), 1, 1),
        ("R2", 3.0, 4.0, dt.date(2030, 3, 1), dt.date(2030, 3, 31), 1, 1)]


def test_repartitioning_changes_nothing(spark, sf_small):
    from shelfcast.plans.common import merged_history, tables
    merged = merged_history(tables(spark, sf_small))
    a = sorted(map(tuple, history.series_profile(merged).collect()), key=str)
    b = sorted(map(tuple, history.series_profile(merged.repartition(3, "qty")).collect()), key=str)
    assert a == b
