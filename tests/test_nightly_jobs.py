"""The leak-free fleet forecast and the whole night as one job."""

import datetime as dt
import statistics

import pytest

from plantcast.plans import leak_free as LF
from plantcast.plans import nightly
from plantcast.plans import queries as Q
from plantcast.sources import tables as TB
from plantcast.sources.signal_store import read_signals


def test_leak_free_features_are_earlier_values(spark, sf001, tmp_path):
    rows = Q.leak_free_forecast(spark, sf001, str(tmp_path), rounds=40).collect()
    daily, last = {}, {r.machine_id: r.day for r in Q.latest_feature_row(spark, sf001).collect()}
    for r in sorted(Q.fleet_daily_oee(spark, sf001).collect(), key=lambda r: r.day):
        if r.day <= last.get(r.machine_id, dt.date.min):
            daily.setdefault(r.machine_id, []).append(r.oee)
    days_off = {r.day for r in TB.read_holidays(spark, sf001).collect()}
    for machine, past in daily.items():
        ahead = sorted((r for r in rows if r.machine_id == machine), key=lambda r: r.forecast_date)
        assert [r.forecast_date for r in ahead] == [last[machine] + dt.timedelta(days=i) for i in range(1, 61)]
        for r in ahead:
            assert (r.oee_lag_1, r.oee_lag_60) == pytest.approx((past[-1], past[-60]))
            assert r.oee_mean_7 == pytest.approx(statistics.mean(past[-7:]))
            assert r.day_of_week == r.forecast_date.weekday()
            assert r.holiday == 1 if r.forecast_date in days_off else r.holiday in (0, 1)
            past.append(r.oee)
    assert len(rows) == 60 * len(daily)
    errors = spark.read.parquet(f"{tmp_path}/test_errors").first()
    assert errors.model < errors.training_mean


def test_training_features_agree_with_those_of_the_recursion(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    oee = rng.random(130)
    start = dt.date(2026, 1, 1)
    rows = [("m", start + dt.timedelta(days=i), float(x)) for i, x in enumerate(oee)]
    daily = spark.createDataFrame(rows, "machine_id string, day date, oee double")
    names = [c for c in LF.FEATURES if c not in LF.CALENDAR]
    table = {r.day: r for r in LF.past_features(daily, ["machine_id"]).collect()}
    assert min(table) == start + dt.timedelta(days=60)
    for at in (60, 99, 129):
        expected = LF.history_features(oee[None, at - 60 : at])[0]
        found = table[start + dt.timedelta(days=at)]
        assert [found[c] for c in names] == pytest.approx(list(expected))


def test_leak_free_features_do_not_add_up_frames_row_by_row(spark):
    daily = spark.createDataFrame([], "machine_id string, day date, oee double")
    plan = LF.past_features(daily, ["machine_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "RowFrame, -60" not in plan and "RowFrame, -59" not in plan


def test_short_series_stop_the_leak_free_job(spark, tmp_path):
    daily = spark.createDataFrame([("m", dt.date(2026, 1, 1), 0.5)], "machine_id string, day date, oee double")
    holidays = spark.createDataFrame([], "day date, label string")
    with pytest.raises(ValueError, match="no complete rows"):
        LF.leak_free_forecast(spark, daily, holidays, str(tmp_path), rounds=1)


def test_a_pull_is_worked_out_once_for_a_merge(spark, tmp_path):
    second, worked_out = dt.datetime(2026, 4, 2, 8), spark.sparkContext.accumulator(0)
    wide = spark.createDataFrame([("m1", second, 0.5)], "machine_id string, event_time timestamp_ntz, setup double")
    Q.store_signals(wide, f"{tmp_path}/signals")

    def counted(batches):
        for batch in batches:
            worked_out.add(len(batch))
            yield batch.assign(setup=0.25)

    pull = wide.coalesce(1).mapInPandas(counted, wide.schema)
    assert nightly.update_history(pull, f"{tmp_path}/signals", second.date(), second.date()) == "merged"
    assert [r.setup for r in read_signals(spark, f"{tmp_path}/signals").collect()] == [0.25]
    assert worked_out.value == 1
