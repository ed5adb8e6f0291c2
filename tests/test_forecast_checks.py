"""Backtest and recursion drift with few boosting rounds, and a pull merged twice."""

import datetime as dt

from pyspark.sql import functions as F

from plantcast.plans import forecasting as FJ
from plantcast.plans import queries as Q
from plantcast.sources import tables as TB
from plantcast.sources.signal_store import merge_pull, write_signals


def test_backtest_sees_no_later_day(spark, sf001, tmp_path):
    daily, holidays = Q.sheet_daily(spark, sf001).cache(), TB.read_holidays(spark, sf001)
    rows = FJ.backtest(spark, daily, holidays, f"{tmp_path}/a", days_back=(30,), rounds=2).collect()
    cutoff = rows[0].cutoff
    assert len(rows) == 60 and all(r.forecast_oee is not None for r in rows)
    assert min(r.forecast_date for r in rows) <= cutoff + dt.timedelta(days=1)
    actual = {r.day: r.oee for r in daily.select("day", "oee").collect()}
    assert all(r.actual_oee == actual.get(r.forecast_date) for r in rows)
    later = F.when(F.col("day") > F.lit(cutoff), F.col("oee") / 2).otherwise(F.col("oee"))
    changed = FJ.backtest(
        spark, daily.withColumn("oee", later), holidays, f"{tmp_path}/b", days_back=(30,), rounds=2
    ).collect()
    def known(found):
        return sorted((r.forecast_date, r.forecast_oee, r.mean_oee) for r in found)

    assert known(changed) == known(rows)


def test_recursion_drift_starts_at_zero(spark, sf001):
    rows = Q.forecast_recursion_drift(spark, sf001, rounds=2).collect()
    series = {r.machine_id for r in rows}
    assert None in series and len(series) > 1
    assert all(r.drift == 0 for r in rows if r.step == 1)
    for machine in series:
        steps = sorted(r.step for r in rows if r.machine_id == machine)
        assert steps == list(range(1, len(steps) + 1)) and len(steps) <= 60


def test_merging_a_pull_again_or_an_empty_one_changes_nothing(spark, tmp_path):
    columns = "machine_id string, event_time timestamp_ntz, repair double, setup double"
    at = [dt.datetime(2026, m, 5, 8) for m in (1, 2, 3)]
    stored = spark.createDataFrame([("a", t, 1.0, 2.0) for t in at] + [("b", at[1], 3.0, None)], columns)
    path = f"{tmp_path}/signals"
    write_signals(stored, path)
    pull = spark.createDataFrame([("a", at[1].replace(hour=9), 5.0, None), ("a", at[2], 9.0, None)], columns)
    window = dt.date(2026, 2, 1), dt.date(2026, 2, 28)
    expected = [("a", at[0], 1.0, 2.0), ("a", at[1], None, 2.0), ("a", at[1].replace(hour=9), 5.0, None)]
    expected += [("a", at[2], 1.0, 2.0), ("b", at[1], 3.0, None)]
    for batch in (pull, pull, pull.limit(0)):
        merged = merge_pull(batch, path, *window).drop("month").collect()
        assert sorted(map(tuple, merged), key=str) == sorted(expected, key=str)
