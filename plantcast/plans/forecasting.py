"""The nightly train-and-forecast job, plant-wide or per machine.

daily table -> features (plans.features) -> z-score with training statistics -> boosted
trees -> holdout metrics -> saved model -> recursive 60-day forecast from each series'
last test row -> published run (history, run row, current snapshot).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantcast.operators.metrics import regression_metrics
from plantcast.operators.model import (
    GBT_DEPTH,
    GBT_RATE,
    GBT_ROUNDS,
    GBT_SEED,
    FittedForecaster,
    fit_forecaster,
    recursive_forecast,
    tree_predictor,
)
from plantcast.operators.selection import UnusableTargetError
from plantcast.operators.windows import complete_rows, derived_target_columns, latest_rows, target_window_features
from plantcast.plans.features import FeatureSpec, apply_features, build_features, require_feature_rows
from plantcast.session import path_exists, side_by_side
from plantcast.sources.forecast_store import ForecastStore


@dataclass
class TrainedModel:
    table: DataFrame
    spec: FeatureSpec
    forecaster: FittedForecaster
    model_dir: str


@dataclass
class ForecastRun:
    run_id: int
    published: DataFrame
    metrics: DataFrame
    model: TrainedModel


def train(
    spark: SparkSession,
    daily: DataFrame,
    listed_holidays: DataFrame,
    model_dir: str,
    keys: Sequence[str] = (),
    target: str = "oee",
    test_size: float = 0.2,
    rounds: int = GBT_ROUNDS,
    depth: int = GBT_DEPTH,
    rate: float = GBT_RATE,
    seed: int = GBT_SEED,
) -> TrainedModel:
    """Build features, fit scaler and trees on the training rows, save the model."""
    table, spec = build_features(daily, listed_holidays, keys, target, test_size)
    table = table.cache()
    require_feature_rows(table)
    return fit_on_features(table, spec, model_dir, rounds, depth, rate, seed)


def fit_on_features(
    table: DataFrame,
    spec: FeatureSpec,
    model_dir: str,
    rounds: int = GBT_ROUNDS,
    depth: int = GBT_DEPTH,
    rate: float = GBT_RATE,
    seed: int = GBT_SEED,
) -> TrainedModel:
    """Fit scaler and trees on the training rows of a feature table, save the model."""
    train_rows = table.where(F.col("split") == "train")
    forecaster = fit_forecaster(
        train_rows, spec.feature_names, spec.target, rounds=rounds, depth=depth, rate=rate, seed=seed
    )
    forecaster.extra = {"features": spec.to_json()}
    forecaster.save(model_dir)
    return TrainedModel(table, spec, forecaster, model_dir)


def is_saved(spark: SparkSession, model_dir: str) -> bool:
    return path_exists(spark, f"{model_dir}/spec/_SUCCESS")


def load(spark: SparkSession, daily: DataFrame, listed_holidays: DataFrame, model_dir: str) -> TrainedModel:
    """A saved model with the feature table of a daily table, which may have later days.

    Columns, power transforms and selection are those of the saved fit.
    """
    forecaster = FittedForecaster.load(spark, model_dir)
    spec = FeatureSpec.from_json(forecaster.extra["features"])
    table = apply_features(daily, listed_holidays, spec)
    return TrainedModel(table.cache(), spec, forecaster, model_dir)


def holdout_scores(model: TrainedModel) -> DataFrame:
    """Test rows with the model's prediction."""
    test = model.table.where(F.col("split") == "test")
    return model.forecaster.score(test)


def forecast_from_model(
    spark: SparkSession, model: TrainedModel, horizon: int = 60
) -> DataFrame:
    """Recursive forecast from each series' last row after the training rows, all series at once."""
    keys = model.spec.keys
    known = model.table.where(F.col("split") != "train")
    seeds = latest_rows(known.select(*keys, "day", *model.spec.feature_names), keys)
    ensemble = model.forecaster.ensemble(spark, model.model_dir)
    predictor = tree_predictor(ensemble, model.forecaster.scaling)
    return recursive_forecast(seeds, keys, model.spec.feature_names, predictor, horizon)


def publish_forecast_run(
    spark: SparkSession, model: TrainedModel, store: ForecastStore, horizon: int = 60
) -> ForecastRun:
    """Record holdout metrics, forecast every series and publish the run."""
    keys = model.spec.keys
    scored = holdout_scores(model)
    metrics = regression_metrics(scored, keys, y=model.spec.target, p="prediction")
    metrics.write.mode("overwrite").parquet(f"{model.model_dir}/holdout_metrics")
    forecast = forecast_from_model(spark, model, horizon)
    machine = F.col("machine_id") if "machine_id" in keys else F.lit(None).cast("string")
    rows = forecast.select(machine.alias("machine_id"), "forecast_date", "oee")
    run_id, published = store.publish(rows)
    stored_metrics = spark.read.parquet(f"{model.model_dir}/holdout_metrics")
    return ForecastRun(run_id, published, stored_metrics, model)


def train_and_forecast(
    spark: SparkSession,
    daily: DataFrame,
    listed_holidays: DataFrame,
    store: ForecastStore,
    model_dir: str,
    keys: Sequence[str] = (),
    target: str = "oee",
    test_size: float = 0.2,
    horizon: int = 60,
    rounds: int = GBT_ROUNDS,
) -> ForecastRun:
    """Train, record holdout metrics, forecast and publish one run for all series."""
    model = train(spark, daily, listed_holidays, model_dir, list(keys), target, test_size, rounds)
    return publish_forecast_run(spark, model, store, horizon)


def recursion_drift(spark: SparkSession, model: TrainedModel, horizon: int = 60) -> DataFrame:
    """How far the recursive forecast moves from one-step predictions, by series and step.

    The recursion starts at each series' first test row; the one-step prediction of a step
    is made from that step's own feature row by the same trees, so both agree at step 1.
    """
    keys, names, target = model.spec.keys, model.spec.feature_names, model.spec.target
    first = F.min("row_number").over(Window.partitionBy(*keys))
    test = model.table.where(F.col("split") == "test").withColumn("at", (F.col("row_number") - first + 1).cast("int"))
    test = test.where(F.col("at") <= horizon).withColumn("actual_oee", F.col(target))
    predictor = tree_predictor(model.forecaster.ensemble(spark, model.model_dir), model.forecaster.scaling)
    recursive = recursive_forecast(test.where("at = 1"), keys, names, predictor, horizon).select(
        *keys, F.col("step").alias("at"), F.col("oee").alias("recursive_oee")
    )
    one_step = recursive_forecast(test, [*keys, "at", "day", "actual_oee"], names, predictor, 1)
    return one_step.join(recursive, [*keys, "at"]).select(
        *keys,
        F.col("at").alias("step"),
        "day",
        "recursive_oee",
        F.col("oee").alias("one_step_oee"),
        (F.col("recursive_oee") - F.col("oee")).alias("drift"),
        "actual_oee",
    )


def backtest(
    spark: SparkSession,
    daily: DataFrame,
    listed_holidays: DataFrame,
    model_dir: str,
    days_back: Sequence[int] = (60, 120, 180),
    horizon: int = 60,
    rounds: int = GBT_ROUNDS,
) -> DataFrame:
    """The plant forecast as it would have been made on earlier days, against what happened.

    Each cut-off lies ``days_back`` before the last complete feature row, and every step
    from pruning to the trees sees only days up to it. ``mean_oee`` is the mean of the
    cut-off's training rows, the bar to beat. Cut-offs without training rows are left out;
    without any the job fails.
    """
    daily = daily.cache()
    last = require_feature_rows(build_features(daily, listed_holidays)[0]).agg(F.max("day")).first()[0]

    def forecast_as_of(cutoff: dt.date) -> DataFrame | None:
        known = daily.where(F.col("day") <= F.lit(cutoff))
        if known.isEmpty():
            return None
        try:
            table, spec = build_features(known, listed_holidays)
        except UnusableTargetError:  # too little was known by then
            return None
        table = table.cache()
        mean = table.where(F.col("split") == "train").agg(F.avg("oee")).first()[0]
        if mean is None:
            return None
        model = fit_on_features(table, spec, f"{model_dir}/{cutoff}", rounds)
        return forecast_from_model(spark, model, horizon).select(
            F.lit(cutoff).alias("cutoff"),
            "forecast_date",
            F.col("oee").alias("forecast_oee"),
            F.lit(mean).alias("mean_oee"),
        )

    cutoffs = [last - dt.timedelta(days=days) for days in days_back]
    found = side_by_side(spark, [partial(forecast_as_of, cutoff) for cutoff in cutoffs])
    runs = [run for run in found if run is not None]
    if not runs:
        raise ValueError("no cut-off has training rows; the daily table is too short for a backtest")
    actual = daily.select(F.col("day").alias("forecast_date"), F.col("oee").alias("actual_oee"))
    return reduce(DataFrame.unionByName, runs).join(actual, "forecast_date", "left").select(
        "cutoff", "forecast_date", "forecast_oee", "actual_oee", "mean_oee"
    )


def last_complete_day(daily: DataFrame, keys: Sequence[str] = ()) -> dt.date:
    """The last day on which a series has its OEE, lags and rolling values all known."""
    rows = complete_rows(target_window_features(daily, keys), ["oee", *derived_target_columns()])
    last = rows.agg(F.max("day")).first()[0]
    if last is None:
        raise ValueError("no complete feature rows: the daily table is too short, or its OEE has too many gaps")
    return last


def save_model_of(
    spark: SparkSession,
    daily: DataFrame,
    listed_holidays: DataFrame,
    model_dir: str,
    until: dt.date,
    rounds: int = GBT_ROUNDS,
) -> None:
    """Fits the plant model on the days up to ``until`` and saves it with its test predictions.

    A folder that already holds a model is left as it is.
    """
    if is_saved(spark, model_dir):
        return
    known = daily.where(F.col("day") <= F.lit(until))
    no_rows = ValueError(f"no training rows up to {until}: a model needs over 60 days of known OEE before it is saved")
    if known.isEmpty():
        raise no_rows
    table, spec = build_features(known, listed_holidays)
    table = table.cache()
    if table.where("split = 'train'").isEmpty():
        raise no_rows
    # the model's spec is written last, so a folder with one is complete
    forecaster = fit_forecaster(table.where("split = 'train'"), spec.feature_names, spec.target, rounds=rounds)
    forecaster.extra = {"features": spec.to_json()}
    scores = forecaster.score(table.where("split = 'test'")).select("day", F.col("prediction").alias("saved_prediction"))
    scores.write.mode("overwrite").parquet(f"{model_dir}/test_predictions")
    forecaster.save(model_dir)
    table.unpersist()


def forecast_with_saved_model(
    spark: SparkSession, daily: DataFrame, listed_holidays: DataFrame, model_dir: str, horizon: int = 60
) -> DataFrame:
    """Days after the training rows scored by a saved model, and ``horizon`` days forecast by it.

    Columns day, oee, saved_prediction (as predicted when the model was saved), prediction,
    and each state column that the saved fit keeps, transformed by it. Nothing is fitted.
    """
    model = load(spark, daily, listed_holidays, model_dir)
    scored = model.forecaster.score(model.table.where("split != 'train'")).select("day", "prediction")
    forecast = forecast_from_model(spark, model, horizon).select(
        F.col("forecast_date").alias("day"), F.col("oee").alias("prediction")
    )
    saved = spark.read.schema("day date, saved_prediction double").parquet(f"{model_dir}/test_predictions")
    states = model.spec.kept_states
    known = model.spec.scaling.transform(daily.select("day", "oee", *states))
    return (
        scored.unionByName(forecast)
        .join(known, "day", "left")
        .join(saved, "day", "left")
        .select("day", "oee", "saved_prediction", "prediction", *states)
    )
