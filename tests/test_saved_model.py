"""A model saved on an earlier day scores later days with its own fit."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantcast.plans import forecasting as FJ
from plantcast.plans import queries as Q
from plantcast.plans.features import FeatureSpec, apply_features, build_features
from plantcast.sources import tables as TB


@pytest.mark.parametrize("keys", [[], ["machine_id"]])
def test_saved_fit_is_applied_to_later_days(spark, sf001, tmp_path, keys):
    daily = (Q.fleet_state_daily if keys else Q.sheet_daily)(spark, sf001).checkpoint()
    holidays = TB.read_holidays(spark, sf001)
    cut = FJ.last_complete_day(daily, keys) - dt.timedelta(days=30)
    early = daily.where(F.col("day") <= F.lit(cut))
    saved = FJ.train(spark, early, holidays, str(tmp_path), keys=keys, rounds=2)
    loaded = FJ.load(spark, daily, holidays, str(tmp_path))
    assert loaded.spec == saved.spec and loaded.spec.fitted_until <= cut
    assert FeatureSpec.from_json(saved.spec.to_json()) == saved.spec
    # rows of both tables are equal, whatever came later
    columns = [*keys, "day", "split", *saved.spec.feature_names[:5], saved.spec.feature_names[-8]]

    def rows(table):
        return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in table.select(columns).collect())

    assert rows(loaded.table.where("split != 'later'")) == rows(saved.table)
    later = loaded.table.where("split = 'later'").agg(F.min("day"), F.count("*")).first()
    assert later[0] > loaded.spec.fitted_until and later[1] > 0
    refitted = build_features(daily, holidays, keys)[1]
    assert refitted.scaling.lambdas != saved.spec.scaling.lambdas


def test_forecast_with_a_saved_model(spark, sf001, tmp_path):
    rows = {r.day: r for r in Q.forecast_with_saved_model(spark, sf001, str(tmp_path), rounds=3).collect()}
    daily = {r.day: r.oee for r in Q.sheet_daily(spark, sf001).select("day", "oee").collect()}
    last = FJ.last_complete_day(Q.sheet_daily(spark, sf001))
    saving_day = last - dt.timedelta(days=90)
    assert [d for d in sorted(rows) if d > last] == [last + dt.timedelta(days=i) for i in range(1, 61)]
    assert any(saving_day < d <= last for d in rows)
    for day, r in rows.items():
        assert r.oee == pytest.approx(daily.get(day)) and r.prediction is not None
        assert r.saved_prediction == (pytest.approx(r.prediction) if day <= saving_day else None)
        assert (r.serial_production is None) == (day not in daily)
    trees = sorted(p.name for p in (tmp_path / "trees" / "data").iterdir())
    Q.forecast_with_saved_model(spark, sf001, str(tmp_path), rounds=3)
    assert sorted(p.name for p in (tmp_path / "trees" / "data").iterdir()) == trees  # not trained again


def test_model_without_training_rows_is_refused(spark, sf001, tmp_path):
    daily = Q.sheet_daily(spark, sf001)
    with pytest.raises(ValueError, match="no training rows up to 2020-01-01"):
        FJ.save_model_of(spark, daily, TB.read_holidays(spark, sf001), str(tmp_path), dt.date(2020, 1, 1), 2)


def test_missing_state_column_is_named(spark, sf001):
    daily, holidays = Q.sheet_daily(spark, sf001), TB.read_holidays(spark, sf001)
    spec = build_features(daily, holidays)[1]
    with pytest.raises(ValueError, match=spec.kept_states[0]):
        apply_features(daily.drop(spec.kept_states[0]), holidays, spec)
