"""Properties: results do not depend on partitioning or row order; approximate answers
stay within their stated bounds; JSON documents read back to the stored rows."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import functions as F

from plantcast.operators import forecasts as FC
from plantcast.operators import oee as O
from plantcast.operators import readings as R
from plantcast.plans import queries as Q
from plantcast.sources import tables as TB
from tests.helpers import assert_same_rows, rows_of


def test_cleaning_and_daily_oee_ignore_partitioning(spark, odd_dir):
    names = Q.catalog_names(spark, odd_dir)
    readings = TB.read_readings(spark, odd_dir)
    shuffled = readings.repartition(13).orderBy(F.rand(7))
    for keys in ([], ["machine_id"]):
        a = O.daily_oee(R.last_reading_wins(readings, names), keys)
        b = O.daily_oee(R.last_reading_wins(shuffled, names), keys)
        assert_same_rows(rows_of(a.collect()), rows_of(b.collect()), rel=1e-12)


def test_fleet_hours_sum_to_plant_hours(spark, sf001):
    plant = {r.day: r for r in Q.daily_oee(spark, sf001).collect()}
    fleet = Q.fleet_daily_oee(spark, sf001).groupBy("day").agg(
        F.sum("productive_hours").alias("p"), F.sum("planned_hours").alias("q")
    )
    for r in fleet.collect():
        assert math.isclose(r.p, plant[r.day].productive_hours, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.q, plant[r.day].planned_hours, rel_tol=1e-9, abs_tol=1e-9)


def test_oee_stays_in_range_when_durations_are_not_negative(spark, sf001):
    readings = TB.read_readings(spark, sf001).where(F.col("value_ms") >= 0)
    clean = R.last_reading_wins(readings, Q.catalog_names(spark, sf001))
    stats = O.daily_oee(clean, ["machine_id"]).agg(F.min("oee"), F.max("oee")).first()
    assert stats[0] >= 0.0 and stats[1] <= 0.95 + 1e-12


def exact_rank_ok(values, q, p):
    values = np.sort(np.asarray(values))
    n = len(values)
    target = math.ceil(q * n)
    ranks = np.nonzero(values == p)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - target)) <= 0.01 * n


def test_approximate_quantiles_are_within_rank_bounds(spark, sf001):
    clean = Q.clean_readings(spark, sf001).select("tag_name", "value_ms").toPandas()
    for r in Q.approx_state_value_quantiles(spark, sf001).collect():
        values = clean.loc[clean.tag_name == r.tag_name, "value_ms"].to_numpy()
        assert r.readings == len(values)
        for q, p in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert exact_rank_ok(values, q, p)
    daily = Q.fleet_daily_oee(spark, sf001).where("oee IS NOT NULL").toPandas()
    for r in Q.approx_oee_quantiles(spark, sf001).collect():
        values = daily.loc[daily.machine_id == r.machine_id, "oee"].to_numpy()
        assert exact_rank_ok(values, 0.5, r.p50) and exact_rank_ok(values, 0.9, r.p90)


def test_distinct_machines_per_day_within_five_percent(spark, sf001):
    exact = {
        r.day: r.n
        for r in Q.clean_readings(spark, sf001)
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(F.count_distinct("machine_id").alias("n"))
        .collect()
    }
    for r in Q.approx_daily_active_machines(spark, sf001).collect():
        assert abs(r.machines - exact[r.day]) <= 0.05 * exact[r.day]


def test_forecast_json_reads_back_to_the_current_rows(spark, sf001):
    current = Q.current_forecast(spark, sf001).collect()
    docs = {r.machine_id: json.loads(r.forecast)["forecast"] for r in Q.forecast_json(spark, sf001).collect()}
    for series, entries in docs.items():
        rows = sorted((c for c in current if c.machine_id == series), key=lambda c: c.forecast_date)[:60]
        assert [e["date"] for e in entries] == [c.forecast_date.isoformat() for c in rows]
        assert [e["oee"] for e in entries] == [c.oee for c in rows]
        assert list(entries[0]) == ["date", "oee"]
    served = Q.serve_forecast(spark, sf001, 5).collect()[0]
    assert served.n_days == 5 and json.loads(served.forecast)["forecast"] == docs[None][:5]


def test_current_forecast_ignores_uncommitted_runs(spark, odd_dir):
    runs, history = TB.read_forecast_runs(spark, odd_dir), TB.read_forecast_history(spark, odd_dir)
    committed = {r.run_id for r in runs.collect()}
    current = FC.current_forecast(runs, history)
    assert {r.run_id for r in current.collect()} <= committed
    keys = current.groupBy("machine_id", "forecast_date").count().where("count > 1").count()
    assert keys == 0
