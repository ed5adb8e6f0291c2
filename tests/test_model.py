"""Model checks: the trees beat the mean, reload with equal predictions, export exactly.

The plant series is built from the sheet at scale 0.1, whose daily table has over 800
complete rows; one test takes the smaller table, which has about a hundred.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantcast.operators.model import FittedForecaster
from plantcast.plans import forecasting as FJ
from plantcast.plans import queries as Q
from plantcast.sources import tables as TB
from plantcast.sources.forecast_store import ForecastStore


@pytest.fixture(scope="module")
def plant_run(spark, sf01):
    out = tempfile.mkdtemp(prefix="model-")
    store = ForecastStore(spark, f"{out}/store").seed(
        TB.read_forecast_runs(spark, sf01), TB.read_forecast_history(spark, sf01)
    )
    run = FJ.train_and_forecast(
        spark, Q.sheet_daily(spark, sf01), TB.read_holidays(spark, sf01), store, f"{out}/model"
    )
    return run, store


def test_holdout_beats_the_training_mean(plant_run):
    run, _ = plant_run
    table = run.model.table
    mean = table.where(F.col("split") == "train").agg(F.avg("oee")).first()[0]
    scored = FJ.holdout_scores(run.model)
    mae_model = scored.agg(F.avg(F.abs(F.col("oee") - F.col("prediction")))).first()[0]
    mae_mean = scored.agg(F.avg(F.abs(F.col("oee") - F.lit(mean)))).first()[0]
    assert mae_model < mae_mean
    assert run.metrics.count() == 1


def test_small_table_beats_the_training_mean(spark, sf001):
    table = Q.build_features(spark, sf001).cache()
    mean = table.where(F.col("split") == "train").agg(F.avg("oee")).first()[0]
    scored = Q.predict_holdout(spark, sf001, rounds=40)
    error = scored.agg(
        F.avg(F.abs(F.col("oee") - F.col("prediction"))), F.avg(F.abs(F.col("oee") - F.lit(mean)))
    ).first()
    assert error[0] < 0.9 * error[1]


def test_reloaded_model_predicts_the_same(spark, plant_run):
    run, _ = plant_run
    test = run.model.table.where(F.col("split") == "test")
    loaded = FittedForecaster.load(spark, run.model.model_dir)
    assert loaded.feature_names == run.model.forecaster.feature_names
    a = {r.day: r.prediction for r in run.model.forecaster.score(test).collect()}
    b = {r.day: r.prediction for r in loaded.score(test).collect()}
    assert a == b


def test_exported_trees_agree_with_transform(spark, plant_run):
    run, _ = plant_run
    names = run.model.forecaster.feature_names
    test = run.model.table.where(F.col("split") == "test")
    scored = run.model.forecaster.score(test).orderBy("day").toPandas()
    ensemble = run.model.forecaster.ensemble(spark, run.model.model_dir)
    scaling = run.model.forecaster.scaling
    x = scored[names].to_numpy(dtype=float)
    x = (x - np.asarray(scaling.means)) / np.asarray(scaling.scale_values())
    np.testing.assert_allclose(ensemble.predict(x), scored["prediction"].to_numpy(), rtol=1e-9)


def test_published_forecast_dates_and_run(plant_run):
    run, store = plant_run
    rows = run.published.orderBy("forecast_date").collect()
    last = run.model.table.agg(F.max("day")).first()[0]
    assert [r.forecast_date for r in rows] == [last + dt.timedelta(days=i) for i in range(1, 61)]
    assert all(r.oee is not None for r in rows)
    before = {r.run_id for r in store.runs().collect()} - {run.run_id}
    assert run.run_id == max(before) + 1
    current = store.current().where(F.col("machine_id").isNull()).count()
    assert current == 60


def test_fleet_model_beats_each_machines_training_mean(spark, sf001):
    out = tempfile.mkdtemp(prefix="fleet-model-")
    store = ForecastStore(spark, f"{out}/store").seed(
        TB.read_forecast_runs(spark, sf001), TB.read_forecast_history(spark, sf001)
    )
    run = FJ.train_and_forecast(
        spark,
        Q.fleet_state_daily(spark, sf001),
        TB.read_holidays(spark, sf001),
        store,
        f"{out}/model",
        keys=["machine_id"],
    )
    table = run.model.table
    means = table.where(F.col("split") == "train").groupBy("machine_id").agg(F.avg("oee").alias("m"))
    scored = FJ.holdout_scores(run.model).join(means, "machine_id")
    mae = scored.agg(
        F.avg(F.abs(F.col("oee") - F.col("prediction"))), F.avg(F.abs(F.col("oee") - F.col("m")))
    ).first()
    assert mae[0] < mae[1]
    metrics = {r.machine_id for r in run.metrics.collect()}
    assert None in metrics and len(metrics) == 1 + means.count()
    published = run.published.collect()
    last = {r.machine_id: r.day for r in table.groupBy("machine_id").agg(F.max("day").alias("day")).collect()}
    assert len(published) == 60 * len(last)
    for r in published:
        assert 1 <= (r.forecast_date - last[r.machine_id]).days <= 60 and r.oee is not None
    assert len({r.run_id for r in published}) == 1
