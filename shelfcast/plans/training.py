"""Model jobs: training, evaluation, scoring, the daily run, backfills and backtests.

Every model uses the same settings (``ModelSettings``). Fitted models are
saved in the model store under a fingerprint of their training rows, so the
scoring and publishing jobs reuse the model the training job saved for the
same history. Independent fits (one per backfilled day or backtest month)
are submitted from a small thread pool and share the cores, since a fit on
few rows can't use them all.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.config import DEFAULT_MODEL, ModelSettings
from shelfcast.functions.calendar import local_day_bounds
from shelfcast.functions.rounding import round_exact
from shelfcast.operators import features as fops
from shelfcast.operators import model as mops
from shelfcast.operators.boosting import BoostedTrees
from shelfcast.operators.history import next_orders, recent_mean
from shelfcast.operators.ranking import finalize_predictions, rank_predictions
from shelfcast.plans.common import (
    merged_history, raw_order_days, resolve_day, reused_history, tables, weather, write_table,
)
from shelfcast.plans.features import training_features
from shelfcast.plans.reports import run_counts
from shelfcast.plans.suggestions import publish
from shelfcast.session import ensure_checkpoint_dir, path_exists
from shelfcast.sources.orders import PRIMARY_COLUMNS
from shelfcast.sources.schemas import RATIO_FIELDS
from shelfcast.sources.stores import flatten_profiles
from shelfcast.sources.tables import TableSet
from shelfcast.operators.orders import merge_orders

SUGGESTION_COLUMNS = ("store_id", "sku_id", "sku_name", "unit", "xgb_pred", "rank")
PLANTED_ROUNDS = 40
FIT_THREADS = 6


def _split(feats: DataFrame, settings: ModelSettings) -> tuple[DataFrame, DataFrame]:
    flagged = mops.split_holdout(feats, settings.holdout_fraction, settings.seed)
    return flagged.where(~F.col("is_holdout")), flagged.where(F.col("is_holdout"))


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` (the identified feature rows) materialised while a job trains and evaluates on it."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def train(feats: DataFrame, settings: ModelSettings = DEFAULT_MODEL,
          side_by_side: int = 1) -> tuple[BoostedTrees, DataFrame, DataFrame]:
    """Split identified feature rows, fit on the training part; returns (model, train, holdout)."""
    tr, ho = _split(feats, settings)
    return mops.fit_model(tr, settings, side_by_side=side_by_side), tr, ho


def _errors(model: BoostedTrees, rows: DataFrame, train_rows: DataFrame) -> Row:
    """n, model MAE and the MAE of predicting the training mean, over ``rows`` (one small row)."""
    train_mean = train_rows.agg(F.avg("qty")).first()[0]
    scored = mops.score(model, rows)
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(F.abs(F.col("qty") - F.col("prediction"))).alias("mae"),
                      F.avg(F.abs(F.col("qty") - F.lit(train_mean))).alias("baseline_mae")).first()


def fit_model(spark: SparkSession, root: str, settings: ModelSettings = DEFAULT_MODEL) -> DataFrame:
    """Fit on the training part of the split and report in-sample error against the mean."""
    with cached(training_features(tables(spark, root))) as feats:
        model, tr, _ = train(feats, settings)
        err = _errors(model, tr, tr)
    schema = "n_rows bigint, n_rounds int, max_depth int, train_mae double, baseline_mae double"
    return spark.createDataFrame([(err["n"], settings.rounds, settings.max_depth, err["mae"], err["baseline_mae"])],
                                 schema)


def validation_curve(spark: SparkSession, root: str, settings: ModelSettings = DEFAULT_MODEL,
                     every: int = 100) -> DataFrame:
    """Holdout RMSE after every ``every`` rounds of the full model."""
    with cached(training_features(tables(spark, root))) as feats:
        model, _, ho = train(feats, settings)
        curve = mops.validation_curve(model, ho, every)
    schema = T.StructType([T.StructField("rounds", T.IntegerType()), T.StructField("holdout_rmse", T.DoubleType())])
    return spark.createDataFrame(curve, schema)


def train_demand_model(spark: SparkSession, root: str, settings: ModelSettings = DEFAULT_MODEL,
                       as_of: dt.date | None = None) -> DataFrame:
    """Train on the seeded split, save the model, record the error curve and holdout MAE."""
    t = tables(spark, root)
    with cached(training_features(t, as_of)) as feats:
        model, tr, ho = train(feats, settings)
        err = _errors(model, ho, tr)
        n_train = tr.count()
        curve = mops.validation_curve(model, ho, 100)
    result = spark.createDataFrame([(n_train, err["n"], err["mae"], err["baseline_mae"])],
                                   "n_train bigint, n_holdout bigint, holdout_mae double, baseline_mae double")
    info = write_table(result.withColumn("holdout_mae_2dp", round_exact(F.col("holdout_mae"), 2)),
                       t, "model_runs/latest")
    spark.createDataFrame(curve, "rounds int, holdout_rmse double").write.mode("overwrite").parquet(
        t.output("tables", "model_runs", "latest_curve"))
    model.save(spark, t.output("models", "latest"))
    return info.select("n_train", "n_holdout", "holdout_mae", "baseline_mae")


def feature_importance(spark: SparkSession, root: str, settings: ModelSettings = DEFAULT_MODEL) -> DataFrame:
    """How much the holdout error grows when a feature's values are dealt out at random: one row for each feature."""
    with cached(training_features(tables(spark, root))) as feats:
        model, _, ho = train(feats, settings)
        mae = mops.mean_absolute_error(mops.score(model, ho)).first()["mae"]
        scored = mops.score(model, mops.shuffled_features(ho, settings.features, settings.seed))
        found = scored.groupBy("feature").agg(F.avg(F.abs(F.col("qty") - F.col("prediction"))).alias("shuffled_mae")).collect()
    rows = [(r["feature"], mae, r["shuffled_mae"], r["shuffled_mae"] - mae) for r in found]
    return spark.createDataFrame(rows, "feature string, mae double, shuffled_mae double, increase double")


def _suggestions(model: BoostedTrees, matrix: DataFrame) -> DataFrame:
    scored = mops.score(model, matrix)
    return rank_predictions(finalize_predictions(scored)).select(*SUGGESTION_COLUMNS)


def _scoring_matrix(t: TableSet, merged: DataFrame, as_of: dt.date, default_region: str) -> DataFrame:
    return fops.scoring_matrix(merged, t.store_regions(), t.weather_forecasts(), t.region_coords(),
                               t.holidays(), as_of, default_region)


def score_series(spark: SparkSession, root: str, as_of: dt.date | None = None,
                 default_region: str = fops.DEFAULT_SCORING_REGION,
                 settings: ModelSettings = DEFAULT_MODEL) -> DataFrame:
    """Raw model prediction for each scoring row of ``as_of``."""
    t = tables(spark, root)
    day = resolve_day(t, as_of)
    with cached(training_features(t)) as feats:
        model, _, _ = train(feats, settings)
    scored = mops.score(model, _scoring_matrix(t, reused_history(t), day, default_region))
    return scored.select("store_id", "sku_id", "prediction")


def _daily(t: TableSet, merged: DataFrame, as_of: dt.date, settings: ModelSettings, default_region: str,
           table: str, document: str, side_by_side: int = 1) -> tuple[DataFrame, float]:
    """Train on history up to ``as_of``, write the day's suggestions to ``table`` and publish them as a document.

    Returns the suggestions and the model's holdout error to two decimals.

    The day's history feeds the numbering, the lagged and global means, the
    calendar span and the scoring profiles, so it is checkpointed once.
    """
    ensure_checkpoint_dir(t.spark)
    hist = fops.history_up_to(merged, as_of).checkpoint()
    feats = fops.training_features(hist, t.store_regions(), weather(t), t.holidays(), raw_order_days(t))
    with cached(feats) as kept:
        model, tr, ho = train(kept, settings, side_by_side)
        mae = _errors(model, ho, tr)["mae"]
    day = as_of.isoformat()
    # A folder for each day: a rerun replaces its day, also by nothing, and leaves the others.
    ranked = write_table(_suggestions(model, _scoring_matrix(t, hist, as_of, default_region)), t, f"{table}/as_of={day}")
    mae = round(mae, 2) if mae is not None else 0.0
    publish(ranked, t.holidays(), as_of, mae, t.output("published", f"{document}/as_of={day}"))
    return ranked.select(*SUGGESTION_COLUMNS), mae


def _all_days(t: TableSet, table: str) -> DataFrame:
    rows = t.spark.read.parquet(t.output("tables", table))
    return rows.select(F.col("as_of").cast("date"), *SUGGESTION_COLUMNS)


def daily_order_suggestions(spark: SparkSession, root: str, as_of: dt.date | None = None,
                            default_region: str = fops.DEFAULT_SCORING_REGION,
                            settings: ModelSettings = DEFAULT_MODEL) -> DataFrame:
    """The daily run: retrain on history up to ``as_of``, publish ranked suggestions and a run summary."""
    t = tables(spark, root)
    day = resolve_day(t, as_of)
    return daily_run(t, day, default_region, settings)[0]


def daily_run(t: TableSet, day: dt.date, default_region: str = fops.DEFAULT_SCORING_REGION,
              settings: ModelSettings = DEFAULT_MODEL) -> tuple[DataFrame, float]:
    """The daily run over any set of tables: its suggestions and the model's holdout error."""
    ranked, mae = _daily(t, merged_history(t), day, settings, default_region, "suggestions", "predictions")
    write_table(run_counts(t, day), t, f"run_summary/as_of={day.isoformat()}")
    return ranked, mae


def score_order_suggestions(spark: SparkSession, root: str, as_of: dt.date | None = None,
                            default_region: str = fops.DEFAULT_SCORING_REGION,
                            model_path: str | None = None) -> DataFrame:
    """Score with the model saved by the training job (trained now if none is saved) and publish."""
    t = tables(spark, root)
    day = resolve_day(t, as_of)
    path = model_path or t.output("models", "latest")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        train_demand_model(spark, root)
    model = BoostedTrees.load(spark, path)
    ranked = _suggestions(model, _scoring_matrix(t, reused_history(t), day, default_region))
    info = spark.read.parquet(t.output("tables", "model_runs", "latest")).first()
    mae = info["holdout_mae_2dp"] if info is not None else 0.0
    publish(ranked, t.holidays(), day, mae, t.output("published", "predictions_scored"))
    return ranked


def suggestion_archive_upsert(spark: SparkSession, root: str, as_of: dt.date | None = None,
                              default_region: str = fops.DEFAULT_SCORING_REGION,
                              settings: ModelSettings = DEFAULT_MODEL) -> DataFrame:
    """Replace the archive partition of ``as_of`` with that day's suggestions; other days stay."""
    t = tables(spark, root)
    day = resolve_day(t, as_of)
    _daily(t, merged_history(t), day, settings, default_region, "suggestion_archive", "predictions")
    return _all_days(t, "suggestion_archive")


def known_by(t: TableSet, day: dt.date) -> DataFrame:
    """Merged history as it stood at the end of store-local ``day``: lines that had arrived by then."""
    _, end = local_day_bounds(day)
    lines = t.order_lines().where(F.col("loaded_at") < F.lit(end)).select(*PRIMARY_COLUMNS)
    records = t.order_records().where(F.col("recorded_at") < F.lit(end))
    return fops.history_up_to(merge_orders(lines, records), day)


def backfill_suggestions(spark: SparkSession, root: str, from_date: dt.date | None = None,
                         to_date: dt.date | None = None, default_region: str = fops.DEFAULT_SCORING_REGION,
                         settings: ModelSettings = DEFAULT_MODEL) -> DataFrame:
    """Recompute each day's suggestions from the history known that day, one model per day.

    Defaults to the last two order days. Each day replaces its own partition
    of the backfill table.
    """
    t = tables(spark, root)
    end = resolve_day(t, to_date)
    start = from_date if from_date is not None else end - dt.timedelta(days=1)
    if isinstance(start, str):
        start = dt.date.fromisoformat(start)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]

    threads = min(FIT_THREADS, len(days))

    def one_day(day: dt.date) -> None:
        _daily(t, known_by(t, day), day, settings, default_region, "suggestion_backfill", "backfill_predictions", threads)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(one_day, days))
    return _all_days(t, "suggestion_backfill").where(F.col("as_of").between(F.lit(start), F.lit(end)))


def suggestion_accuracy(spark: SparkSession, root: str, as_of: dt.date | None = None,
                        settings: ModelSettings = DEFAULT_MODEL) -> DataFrame:
    """Per store, how far one past day's suggestions were from what it ordered next.

    The suggestions, and the recent means that they are compared with, come from
    what was known on ``as_of``, by default 30 days before the last order day.
    The result replaces that of an earlier run for the same day.
    """
    t = tables(spark, root)
    day = resolve_day(t, as_of) if as_of is not None else resolve_day(t, None) - dt.timedelta(days=30)
    suggested = backfill_suggestions(spark, root, day, day, settings=settings).select(
        "store_id", "sku_id", F.col("as_of").alias("day"), "xgb_pred")
    compared = next_orders(suggested, merged_history(t)).join(recent_mean(known_by(t, day)), ["store_id", "sku_id"], "left")
    found = compared.groupBy("store_id").agg(
        F.count("*").alias("suggestions"), F.count("next_qty").alias("ordered"),
        F.avg(F.abs(F.col("xgb_pred") - F.col("next_qty"))).alias("mae"),
        F.avg(F.abs(F.col("recent_mean") - F.col("next_qty"))).alias("baseline_mae"))
    return write_table(found, t, f"suggestion_accuracy/as_of={day.isoformat()}")


def zone_feature_trial(spark: SparkSession, root: str, month: str | dt.date | None = None,
                       settings: ModelSettings = DEFAULT_MODEL) -> DataFrame:
    """Errors on one month's orders of a model with the store's profile among its features, and of one without.

    Both learn from the same earlier rows; the default is the month of the last
    order day. A store without profile or zone counts as a zone of its own, and
    missing numbers as -1, below all real ones.
    """
    t = tables(spark, root)
    first = _month(month) if month is not None else resolve_day(t, None).replace(day=1)
    numbers = (*RATIO_FIELDS, "total_poi")
    profiles = flatten_profiles(t.store_profiles()).select("store_id", "zone", *numbers)
    rows = training_features(t).join(profiles, "store_id", "left").fillna(-1, subset=list(numbers))
    trials = {"base": settings,
              "profile": replace(settings, features=(*settings.features, "zone", *numbers), categories=("zone",))}
    with cached(rows) as rows:
        earlier = rows.where(F.to_date("order_date") < F.lit(first))
        tested = rows.where((F.to_date("order_date") >= F.lit(first)) & (F.to_date("order_date") < F.lit(_next_month(first))))
        n_train = earlier.count()

        def trial(name: str) -> tuple:
            model = mops.fit_model(earlier, trials[name], side_by_side=len(trials))
            found = _errors(model, tested, earlier)
            return name, n_train, found["n"], found["baseline_mae"], found["mae"]

        with ThreadPoolExecutor(max_workers=len(trials)) as pool:
            found = list(pool.map(trial, trials))
    return spark.createDataFrame(found, "feature_set string, train_lines bigint, test_lines bigint, baseline_mae double, mae double")


def _month(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value.replace(day=1)
    y, m = value.split("-")[:2]
    return dt.date(int(y), int(m), 1)


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def walk_forward_backtest(spark: SparkSession, root: str, first_month: str = "2026-01",
                          last_month: str = "2026-06", settings: ModelSettings = DEFAULT_MODEL) -> DataFrame:
    """Per month: train on rows dated before it, predict its rows, compare with the training mean."""
    t = tables(spark, root)
    months = []
    m = _month(first_month)
    while m <= _month(last_month):
        months.append(m)
        m = _next_month(m)
    threads = min(FIT_THREADS, max(1, len(months)))

    def one_month(month: dt.date):
        start = F.lit(month).cast("timestamp_ntz")
        end = F.lit(_next_month(month)).cast("timestamp_ntz")
        tr = feats.where(F.col("order_date") < start)
        te = feats.where((F.col("order_date") >= start) & (F.col("order_date") < end))
        n_test = te.count()
        if n_test == 0:
            return None
        model = mops.fit_model(tr, settings, side_by_side=threads)
        row = _errors(model, te, tr)
        n_train = tr.count()
        return (month, n_train, row["n"], row["baseline_mae"], row["mae"])

    with cached(training_features(t)) as feats:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            rows = [r for r in pool.map(one_month, months) if r is not None]
    schema = "month date, train_lines bigint, test_lines bigint, baseline_mae double, mae double"
    return write_table(spark.createDataFrame(rows, schema).coalesce(1), t, "walk_forward_backtest")


def planted_signal_check(spark: SparkSession, root: str,
                         settings: ModelSettings = replace(DEFAULT_MODEL, rounds=PLANTED_ROUNDS)) -> DataFrame:
    """Train on a label with a known signal and compare holdout error with the mean predictor.

    Label: 10 + 8 * is_summer + 5 * is_pre_holiday + (source_id mod 3); the
    last term is not a feature, so some error remains.
    """
    feats = training_features(tables(spark, root))
    planted = feats.withColumn("qty", (F.lit(10) + 8 * F.col("is_summer") + 5 * F.col("is_pre_holiday")
                                       + F.pmod(F.col("source_id"), F.lit(3))).cast("double"))
    with cached(planted) as kept:
        model, tr, ho = train(kept, settings)
        err = _errors(model, ho, tr)
    return spark.createDataFrame([(err["mae"], err["baseline_mae"])], "holdout_mae double, baseline_mae double")

