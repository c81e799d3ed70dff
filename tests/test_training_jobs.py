"""Training, scoring, archive, backfill and backtest jobs with short models."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_MODEL
from shelfcast.plans import features, training, weather
from shelfcast.plans.common import latest_order_day, merged_history, tables

SHORT = replace(DEFAULT_MODEL, rounds=3)


@pytest.fixture(scope="module")
def last_day(spark, sf_small):
    return latest_order_day(tables(spark, sf_small))


def _series(lines):
    return lines.where("store_id is not null and sku_id is not null").select("store_id", "sku_id").distinct()


def test_fit_reports_every_training_row_and_beats_the_mean(spark, sf_small):
    row = training.fit_model(spark, sf_small, SHORT).first()
    assert row.n_rows == features.split_holdout(spark, sf_small).where("not is_holdout").count()
    assert (row.n_rounds, row.max_depth) == (3, SHORT.max_depth)
    assert row.train_mae < row.baseline_mae


def test_validation_error_falls_with_rounds(spark, sf_small):
    curve = training.validation_curve(spark, sf_small, SHORT, every=1).orderBy("rounds").collect()
    assert [r.rounds for r in curve] == [1, 2, 3]
    assert curve[2].holdout_rmse < curve[0].holdout_rmse


def test_saved_model_scores_every_series(spark, sf_small):
    info = training.train_demand_model(spark, sf_small, SHORT).first()
    assert info.n_train + info.n_holdout == merged_history(tables(spark, sf_small)).where("order_date is not null").count()
    ranked = training.score_order_suggestions(spark, sf_small)
    raw = training.score_series(spark, sf_small, settings=SHORT)
    assert ranked.select("store_id", "sku_id").exceptAll(raw.select("store_id", "sku_id")).isEmpty()
    assert raw.join(ranked, ["store_id", "sku_id"]).where("abs(greatest(prediction, 0) - xgb_pred) > 0.051").isEmpty()
    assert ranked.count() == raw.count()


def test_archive_replaces_a_day_and_leaves_others(spark, sf_small, last_day):
    before = last_day - dt.timedelta(days=30)
    training.suggestion_archive_upsert(spark, sf_small, before, settings=SHORT)
    first = training.suggestion_archive_upsert(spark, sf_small, last_day, settings=SHORT)
    rows = {r["as_of"]: r["count"] for r in first.groupBy("as_of").count().collect()}
    assert {before, last_day} <= set(rows)
    again = training.suggestion_archive_upsert(spark, sf_small, last_day, settings=SHORT)
    assert {r["as_of"]: r["count"] for r in again.groupBy("as_of").count().collect()} == rows


def test_backfill_knows_only_lines_that_had_arrived(spark, sf_small, last_day):
    day = last_day - dt.timedelta(days=60)
    found = training.backfill_suggestions(spark, sf_small, day, day, settings=SHORT)
    known = training.known_by(tables(spark, sf_small), day)
    later = merged_history(tables(spark, sf_small)).where(F.to_date("order_date") <= F.lit(day))
    assert known.count() < later.count()  # some lines of those days arrived afterwards
    assert found.count() == _series(known).count()


def test_backtest_trains_on_earlier_months(spark, sf_small, last_day):
    month = last_day.replace(day=1)
    row = training.walk_forward_backtest(spark, sf_small, month.isoformat(), month.isoformat(), SHORT).first()
    lines = merged_history(tables(spark, sf_small)).where("order_date is not null")
    earlier = F.to_date("order_date") < F.lit(month)
    assert (row.month, row.train_lines) == (month, lines.where(earlier).count())
    assert row.test_lines == lines.where(~earlier & (F.to_date("order_date") <= F.lit(last_day))).count()


@pytest.mark.parametrize("job", [weather.weather_archive_ingest, weather.forecast_ingest, features.training_features_build])
def test_written_tables_stay_the_same_when_a_job_runs_again(spark, sf_small, job):
    first = job(spark, sf_small)
    count, digest = first.count(), first.select(F.bit_xor(F.xxhash64(*first.columns))).first()[0]
    again = job(spark, sf_small)
    assert (again.count(), again.select(F.bit_xor(F.xxhash64(*again.columns))).first()[0]) == (count, digest)


def test_accuracy_compares_with_the_next_order_of_each_series(spark, sf_small, last_day):
    day = last_day - dt.timedelta(days=60)
    suggested = training.backfill_suggestions(spark, sf_small, day, day, settings=SHORT).collect()
    order = lambda r: (r.order_date, r.feed != "primary", r.source_id)
    series = lambda lines: {k: sorted(v, key=order) for k, v in _by_series(lines).items()}
    known = series(training.known_by(tables(spark, sf_small), day).collect())
    later = series(r for r in merged_history(tables(spark, sf_small)).where("order_date is not null").collect() if r.order_date.date() > day)
    want = {}
    for s in suggested:
        own = want.setdefault(s.store_id, [0, [], []])
        own[0] += 1
        if after := later.get((s.store_id, s.sku_id)):
            recent = [r.qty for r in known[s.store_id, s.sku_id][-10:]]
            own[1].append(abs(s.xgb_pred - after[0].qty))
            own[2].append(abs(sum(recent) / len(recent) - after[0].qty))
    mean = lambda values: round(sum(values) / len(values), 9) if values else None
    found = training.suggestion_accuracy(spark, sf_small, day, SHORT).collect()
    rounded = lambda x: x if x is None else round(x, 9)
    assert {(r.store_id, r.suggestions, r.ordered, rounded(r.mae), rounded(r.baseline_mae)) for r in found} == {
        (store, n, len(a), mean(a), mean(b)) for store, (n, a, b) in want.items()}


def _by_series(lines):
    found = {}
    for r in lines:
        if r.store_id is not None and r.sku_id is not None:
            found.setdefault((r.store_id, r.sku_id), []).append(r)
    return found


def test_profiles_join_the_features_without_losing_lines(spark, sf_small, last_day):
    base, profile = training.zone_feature_trial(spark, sf_small, settings=SHORT).orderBy("feature_set").collect()
    backtest = training.walk_forward_backtest(spark, sf_small, last_day.isoformat(), last_day.isoformat(), SHORT).first()
    assert tuple(base)[1:4] == tuple(profile)[1:4] == (backtest.train_lines, backtest.test_lines, backtest.baseline_mae)
    assert abs(base.mae - backtest.mae) < 1e-9 and profile.mae != base.mae


def test_importance_of_every_feature(spark, sf_small):
    found = {r["feature"]: r for r in training.feature_importance(spark, sf_small, SHORT).collect()}
    info = training.train_demand_model(spark, sf_small, SHORT).first()
    assert set(found) == set(SHORT.features)
    assert all(r["mae"] == pytest.approx(info["holdout_mae"]) for r in found.values())
    assert all(r["increase"] == pytest.approx(r["shuffled_mae"] - r["mae"]) for r in found.values())
    assert max(found.values(), key=lambda r: r["increase"])["feature"] in ("hist_avg_90d", "hist_avg_180d")
