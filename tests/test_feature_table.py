"""The feature table's columns and order, real correlations and the strict selection cut."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantcast import schemas
from plantcast.operators import selection as S
from plantcast.operators import windows as W
from plantcast.operators.scaling import moments
from plantcast.operators.selection import PowerScaling
from plantcast.plans.features import FeatureSpec, apply_features, build_features, feature_columns


@pytest.fixture(scope="module")
def daily(spark):
    """Made-up days of two machines: setup hours follow OEE, cleaning hours alternate."""
    rng = np.random.default_rng(4)
    rows = []
    for machine in ("a", "b"):
        for i in range(80):
            oee = float(rng.uniform(0.2, 0.9))
            day = dt.date(2025, 1, 1) + dt.timedelta(days=i)
            rows.append((machine, day, 10 * oee + float(rng.uniform(0, 1)), 2.0 + i % 2, oee))
    return spark.createDataFrame(rows, "machine_id string, day date, setup double, cleaning double, oee double")


def test_correlation_equals_numpy(daily):
    rows = daily.toPandas()
    found = {r.column_name: r.r for r in S.target_correlation(daily, ["setup", "cleaning"]).collect()}
    for name in ("setup", "cleaning"):
        assert found[name] == pytest.approx(np.corrcoef(rows[name], rows["oee"])[0, 1], abs=1e-12)


def test_selection_needs_more_than_the_cut(spark):
    given = [("at", 0.2), ("above", 0.2001), ("below", -0.2), ("negative", -0.9), ("unknown", None)]
    correlations = spark.createDataFrame(given, "column_name string, r double")
    positions = {name: i for i, (name, _) in enumerate(given, start=1)}
    assert S.selected_columns(S.select_exogenous(correlations, positions)) == ["above", "negative"]


@pytest.mark.parametrize("keys", [[], ["machine_id"]])
def test_columns_and_their_order(spark, daily, keys):
    rows = daily if keys else daily.where("machine_id = 'a'").drop("machine_id")
    table, spec = build_features(rows, spark.createDataFrame([], schemas.HOLIDAYS), keys)
    assert spec.kept_states == ["setup", "cleaning"] and spec.selected[0] == "setup"
    assert len(spec.feature_names) == 2 + 13 * (1 + len(spec.selected)) + 7
    assert spec.feature_names[:4] == ["setup", "cleaning", "oee_lag_1", "setup_lag_1"]
    assert spec.feature_names[-1] == "holiday"
    assert table.columns == [*keys, "day", "oee", *spec.feature_names, "row_number", "split"]
    assert table.count() > 0


def test_series_features_equal_window_expressions(spark):
    rng = random.Random(5)
    lengths = {"a": 130, "b": 61, "c": 5, "d": 1}
    rows = [
        (m, dt.date(2025, 1, 1) + dt.timedelta(days=i), None if i == 70 else rng.random(), rng.choice([0.0, rng.random()]))
        for m, n in lengths.items()
        for i in range(n)
    ]
    daily = spark.createDataFrame(rows, "machine_id string, day date, oee double, setup double")
    keys = ["machine_id"]
    expected = {}
    for c in ("oee", "setup"):
        expected |= W.lag_columns(c, keys) | W.rolling_columns(c, keys)
    found = W.series_features(daily, keys, ["oee", "setup"])
    by_rows = daily.select("*", *[e.alias(name) for name, e in expected.items()])
    assert found.columns == by_rows.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, by_rows.collect()))


def test_fleet_features_do_not_add_up_frames_row_by_row(spark):
    scaling = PowerScaling({"setup": 1.0}, {"setup": 0.0}, {"setup": 1.0})
    names = feature_columns(["setup"], ["setup"])
    spec = FeatureSpec(["machine_id"], "oee", ["setup"], ["setup"], scaling, ["setup"], names, 0.2)
    daily = spark.createDataFrame([], "machine_id string, day date, setup double, oee double")
    holidays = spark.createDataFrame([], "day date, label string")
    plan = apply_features(daily, holidays, spec)._jdf.queryExecution().optimizedPlan().toString()
    assert "RowFrame, -59" not in plan


def test_statistics_of_many_columns_take_several_passes(spark):
    columns = [f"c{i}" for i in range(40)]
    df = spark.range(5).select(*[(F.col("id") * i).cast("double").alias(c) for i, c in enumerate(columns)])
    means, stds = moments(df, {c: F.col(c) for c in columns})
    assert means == {c: 2.0 * i for i, c in enumerate(columns)}
    assert stds == pytest.approx({c: 2**0.5 * i for i, c in enumerate(columns)})
