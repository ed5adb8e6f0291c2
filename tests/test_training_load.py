"""Boosting is a long chain of small jobs: its tasks and chains must fit the cluster."""

import datetime as dt
import threading

from pyspark.sql import functions as F

from plantcast.operators import model as M
from plantcast.plans import forecasting as FJ
from plantcast.plans import queries as Q


def test_more_training_rows_do_not_mean_more_tasks_than_cores(spark, monkeypatch):
    rows = spark.range(4000).select((F.col("id") % 7).cast("double").alias("x"), F.rand(1).alias("oee"))
    monkeypatch.setattr(M, "ROWS_PER_PARTITION", 10)
    seen = []
    monkeypatch.setattr(M.GBTRegressor, "fit", lambda self, df: seen.append((df.rdd.getNumPartitions(), df.count())))
    M.fit_forecaster(rows, ["x"])
    anchors = M.GBT_DEPTH * M.GBT_MIN_LEAF_ROWS
    assert seen == [(spark.sparkContext.defaultParallelism, 4000 + anchors)]


def test_backtest_fits_its_cutoffs_side_by_side(spark, monkeypatch):
    days = spark.range(400).select(F.date_add(F.lit("2025-01-01"), F.col("id").cast("int")).alias("day"), F.lit(0.5).alias("oee"))
    together = threading.Barrier(3)
    monkeypatch.setattr(FJ, "build_features", lambda daily, holidays: (daily.withColumn("split", F.lit("train")), None))
    monkeypatch.setattr(FJ, "fit_on_features", lambda *args: together.wait(60))
    ahead = days.limit(1).select(F.col("day").alias("forecast_date"), "oee")
    monkeypatch.setattr(FJ, "forecast_from_model", lambda *args: ahead)
    found = FJ.backtest(spark, days, None, "unused").collect()
    last = dt.date(2025, 1, 1) + dt.timedelta(days=399)
    assert {r.cutoff for r in found} == {last - dt.timedelta(days=n) for n in (60, 120, 180)}


def test_plant_and_fleet_models_are_fitted_side_by_side(spark, monkeypatch):
    together = threading.Barrier(2)
    for name in ("_plant_model", "_fleet_model"):
        monkeypatch.setattr(Q, name, lambda *args, name=name: (together.wait(60), name)[1])
    drift = {
        "_plant_model": spark.createDataFrame([(1,)], "step int"),
        "_fleet_model": spark.createDataFrame([("a", 1)], "machine_id string, step int"),
    }
    monkeypatch.setattr(FJ, "recursion_drift", lambda spark, model: drift[model])
    found = Q.forecast_recursion_drift(spark, "unused")
    assert {(r.machine_id, r.step) for r in found.collect()} == {("a", 1), (None, 1)}
