"""Publishing through the forecast store, and the stream jobs against full rebuilds."""

from __future__ import annotations

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from plantcast import schemas
from plantcast.operators import forecasts as FC
from plantcast.operators import oee as O
from plantcast.operators import readings as R
from plantcast.sources.forecast_store import ForecastStore
from plantcast.streaming.refresh import in_time_order, recomputed_days, refresh_clean_readings, refresh_daily_oee
from tests.helpers import assert_same_rows, rows_of

STATES = ["serial_production", "program_running", "powered_on", "setup", "repair"]


def forecast_rows(spark, start: dt.date, base: float, machine=None, days=60):
    rows = [(machine, start + dt.timedelta(days=i), base + i / 1000) for i in range(days)]
    return spark.createDataFrame(rows, "machine_id string, forecast_date date, oee double")


def test_two_publishes_give_two_runs_and_one_current(spark):
    store = ForecastStore(spark, tempfile.mkdtemp(prefix="store-"))
    r1, _ = store.publish(forecast_rows(spark, dt.date(2026, 7, 1), 0.3))
    r2, written = store.publish(forecast_rows(spark, dt.date(2026, 7, 2), 0.4))
    assert (r1, r2) == (1, 2)
    assert store.runs().count() == 2 and store.history().count() == 120
    current = store.current().collect()
    assert len(current) == 60 and min(r.forecast_date for r in current) == dt.date(2026, 7, 2)
    assert written.count() == 60


def test_retry_of_a_run_adds_no_rows_and_uncommitted_runs_stay_invisible(spark):
    store = ForecastStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish(forecast_rows(spark, dt.date(2026, 7, 1), 0.3))
    rid = store.next_run_id()
    store.append_history(rid, forecast_rows(spark, dt.date(2026, 7, 5), 0.9))
    store.append_history(rid, forecast_rows(spark, dt.date(2026, 7, 5), 0.9))
    assert store.history().where(F.col("run_id") == rid).count() == 60
    visible = FC.current_forecast(store.runs(), store.history()).collect()
    assert {r.run_id for r in visible} == {1}
    assert store.next_run_id() == rid + 1
    store.register_run(rid)
    store.register_run(rid)
    assert store.runs().count() == 2
    assert {r.run_id for r in FC.current_forecast(store.runs(), store.history()).collect()} == {rid}


def test_jobs_publish_at_once(spark):
    root = tempfile.mkdtemp(prefix="store-")
    ForecastStore(spark, root).publish(forecast_rows(spark, dt.date(2026, 7, 1), 0.1), run_id=41)

    def job(machine):
        rows = forecast_rows(spark, dt.date(2026, 7, 2), 0.2, machine, days=5)
        return ForecastStore(spark, root).publish(rows)[0]

    series = [None, "m1", "m2", "m3"]
    with ThreadPoolExecutor(len(series)) as pool:
        ids = list(pool.map(job, series))
    assert len(set(ids)) == 4 and min(ids) > 41
    store = ForecastStore(spark, root)
    assert sorted(r.run_id for r in store.runs().collect()) == sorted([41, *ids])
    assert store.history().count() == 80
    current = {r.machine_id: r["count"] for r in store.current().groupBy("machine_id").count().collect()}
    assert current == dict.fromkeys(series, 5)
    claimed = {store.claim_run_id() for _ in range(3)}
    assert len(claimed) == 3 and min(claimed) > max(ids)
    run_id, nothing = store.publish(forecast_rows(spark, dt.date(2026, 7, 3), 0.2).limit(0))
    assert nothing.isEmpty() and run_id not in {r.run_id for r in store.runs().collect()}


def test_current_forecast_reads_only_the_latest_runs(spark):
    store = ForecastStore(spark, tempfile.mkdtemp(prefix="store-"))
    for day in range(1, 5):
        store.publish(forecast_rows(spark, dt.date(2026, 7, day), 0.1, "m1" if day == 2 else None, days=3))
    current = FC.current_forecast(store.runs(), store.history())
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [run_id" in plan and "IN (2,4)" in plan
    assert sorted({(r.machine_id or "", r.run_id) for r in current.collect()}) == [("", 4), ("m1", 2)]


def test_current_forecast_per_series_and_head(spark):
    store = ForecastStore(spark, tempfile.mkdtemp(prefix="store-"))
    plant = forecast_rows(spark, dt.date(2026, 7, 1), 0.3)
    fleet = forecast_rows(spark, dt.date(2026, 7, 1), 0.5, machine="m1", days=10)
    store.publish(plant.unionByName(fleet))
    store.publish(forecast_rows(spark, dt.date(2026, 7, 2), 0.4))
    current = FC.current_forecast(store.runs(), store.history())
    runs = {r.machine_id: r.run_id for r in current.select("machine_id", "run_id").distinct().collect()}
    assert runs == {None: 2, "m1": 1}
    head = FC.forecast_head(current, 5).collect()
    assert len(head) == 10
    served = FC.serve_forecast(current, 1).collect()[0]
    assert served.n_days == 1 and '"date":"2026-07-02"' in served.forecast
    for bad in (0, 61, 2.5):
        with pytest.raises(ValueError):
            FC.forecast_head(current, bad)


def test_serving_with_no_forecast_gives_an_empty_document(spark):
    runs = spark.createDataFrame([], schemas.FORECAST_RUNS)
    history = spark.createDataFrame([], schemas.FORECAST_HISTORY)
    served = FC.serve_forecast(FC.current_forecast(runs, history)).collect()
    assert len(served) == 1 and served[0].n_days == 0 and served[0].forecast == '{"forecast":[]}'


def landing_rows(spark):
    """Made-up landing batches: late rows, corrections in later batches, replays."""
    base = dt.datetime(2024, 3, 1, 8, 0, 0)
    rows = []
    seq = 0
    for batch in range(6):
        landed = dt.datetime(2024, 3, 2 + batch, 3, 30)
        for i in range(40):
            seq += 1
            day_back = (i * 7 + batch) % 9
            t = base + dt.timedelta(days=batch - day_back, hours=i % 5, microseconds=1000 * i)
            tag = STATES[i % len(STATES)] if i % 11 else "Setup "
            value = None if i % 13 == 0 else float((i * 37_000 + batch * 1_000) % 3_600_000)
            machine = f"m{i % 3}"
            rows.append((seq, machine, tag, t, value, 20240302 + batch, landed))
        # A correction of an earlier second in a later batch.
        rows.append((10_000 + batch, "m0", STATES[0], base, float(1000 * batch), 20240302 + batch, landed))
    replayed = [r for r in rows if r[5] == 20240303]
    return spark.createDataFrame(rows + replayed, schemas.STATE_READINGS)


def write_landing(df, path):
    df.write.mode("overwrite").partitionBy("batch_id").parquet(path)


@pytest.mark.parametrize("keys", [[], ["machine_id"]])
def test_daily_refresh_equals_a_full_rebuild_after_restart(spark, keys):
    df = landing_rows(spark)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="refresh-")
    write_landing(df.where(F.col("batch_id") <= 20240304), landing)
    refresh_daily_oee(spark, landing, STATES, out, keys, files_per_trigger=1)
    df.where(F.col("batch_id") > 20240304).write.mode("append").partitionBy("batch_id").parquet(
        landing
    )
    got = refresh_daily_oee(spark, landing, STATES, out, keys, files_per_trigger=2)
    expected = O.daily_oee(R.last_reading_wins(df, STATES), keys)
    assert_same_rows(rows_of(got.collect()), rows_of(expected.collect()), rel=1e-12)


def test_raw_rows_are_stored_without_a_shuffle(spark):
    batch = spark.createDataFrame([("2026-02", 2), ("2026-01", 1)], "month string, event_time long")
    plan = in_time_order(batch)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Exchange" not in plan


def test_touched_machine_days_are_recomputed_with_one_shuffle_of_readings(spark):
    stored = landing_rows(spark).withColumn("day", F.to_date("event_time"))
    touched = stored.select("machine_id", "day").distinct().checkpoint()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large fleet
    try:
        found = recomputed_days(stored, touched, STATES, ["machine_id"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # readings and touched days
        assert_same_rows(rows_of(found.collect()), rows_of(O.daily_oee(R.last_reading_wins(stored, STATES), ["machine_id"]).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_more_readings_are_pivoted_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(R, "READINGS_PER_PARTITION", 10)
    readings = landing_rows(spark)
    wide = R.pivot_signals(readings, STATES)
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert f", {-(-readings.count() // 10)})" in plan.split("Exchange hashpartitioning", 1)[1].splitlines()[0]


def test_readings_merge_equals_last_reading_wins(spark):
    df = landing_rows(spark)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="dedup-")
    write_landing(df, landing)
    got = refresh_clean_readings(spark, landing, STATES, out, files_per_trigger=2, buckets=4)
    expected = R.last_reading_wins(df, STATES)
    assert_same_rows(rows_of(got.collect()), rows_of(expected.collect()))


def test_empty_signal_overwrite_is_refused_and_history_kept(spark):
    from plantcast.sources.signal_store import EmptyOverwriteError, read_signals, write_signals

    path = tempfile.mkdtemp(prefix="signals-") + "/signals"
    wide = spark.createDataFrame(
        [("m1", dt.datetime(2026, 4, 1, 8, 0, 0), 0.5)],
        "machine_id string, event_time timestamp_ntz, setup double",
    )
    stored = write_signals(wide, path)
    assert stored.columns == ["machine_id", "event_time", "month", "setup"]
    assert [r.month for r in stored.collect()] == ["2026-04"]
    with pytest.raises(EmptyOverwriteError):
        write_signals(wide.limit(0), path)
    assert read_signals(spark, path).count() == 1
