"""Jobs follow their tables and survive a stop in the middle of a write."""

import datetime as dt
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F
from plantcast.plans import queries as Q
from plantcast.sources import versions as V
from plantcast.sources.signal_store import EmptyOverwriteError, merge_pull, read_signals, write_signals


def test_second_forecast_follows_a_changed_sheet(spark, sf001, tmp_path):
    for name in ("tags", "holidays", "forecast_runs", "forecast_history", "state_sheet"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    first = Q.train_and_forecast(spark, str(tmp_path), rounds=1).agg(F.min("forecast_date")).first()[0]
    sheet = spark.read.parquet(f"{sf001}/state_sheet.parquet")
    cut = sheet.where(F.col("event_time") < F.lit("2025-10-15").cast("timestamp_ntz"))
    cut.write.mode("overwrite").parquet(f"{tmp_path}/state_sheet.parquet")
    second = Q.train_and_forecast(spark, str(tmp_path), rounds=1).agg(F.min("forecast_date")).first()[0]
    assert second < first and second <= dt.date(2025, 10, 15)


@pytest.mark.parametrize("step", ["rename_path", "make_dir"])
def test_readers_see_the_old_table_until_a_write_is_complete(spark, tmp_path, monkeypatch, step):
    table, kind = V.VersionedTable(spark, f"{tmp_path}/table", ["month"]), "k long, month string"
    table.write(spark.createDataFrame([(1, "2026-01"), (2, "2026-02"), (3, "2026-03")], kind), whole=True)

    def keys():
        return sorted(r.k for r in table.read().collect())

    before, change = table.read(), spark.createDataFrame([(4, "2026-02"), (5, "2026-04")], kind)

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(V, step, stopped)
        table.write(change, emptied=["month=2026-03"])
    assert keys() == [1, 2, 3]
    table.write(change, emptied=["month=2026-03"])
    assert keys() == [1, 4, 5]
    assert sorted(r.k for r in before.collect()) == [1, 2, 3]  # a reader from before still has its table
    assert len(table.superseded()) == 2
    table.write(spark.createDataFrame([(6, "2026-01")], kind), whole=True)
    assert keys() == [6] and table.read().where("month = '2026-02'").isEmpty()


@pytest.mark.parametrize("stop", [True, False])
def test_history_is_readable_while_a_pull_is_merged(spark, tmp_path, monkeypatch, stop):
    path, kind = f"{tmp_path}/signals", "machine_id string, event_time timestamp_ntz, setup double"
    old = [("m", dt.datetime(2026, m, 2), float(m)) for m in (1, 2, 3)]
    write_signals(spark.createDataFrame(old, kind), path)
    seen = []

    def watched(spark, source, target):
        seen.append(sorted(r.setup for r in read_signals(spark, path).collect()))
        if stop:
            raise KeyboardInterrupt
        rename(spark, source, target)

    rename = V.rename_path
    monkeypatch.setattr(V, "rename_path", watched)
    pull = spark.createDataFrame([("m", dt.datetime(2026, 2, 5), 9.0)], kind)
    with pytest.raises(KeyboardInterrupt) if stop else nullcontext():
        merge_pull(pull, path, dt.date(2026, 2, 1), dt.date(2026, 2, 28))
    assert seen == [[1.0, 2.0, 3.0]]
    assert sorted(r.setup for r in read_signals(spark, path).collect()) == ([1.0, 2.0, 3.0] if stop else [1.0, 3.0, 9.0])


def test_failed_history_write_keeps_the_stored_one(spark, tmp_path):
    path, kind = f"{tmp_path}/signals", "machine_id string, event_time timestamp_ntz, setup double"
    rows = spark.createDataFrame([("m", dt.datetime(2026, 1, 2), 1.0)], kind)
    write_signals(rows, path)
    with pytest.raises(EmptyOverwriteError):
        write_signals(rows.limit(0), path)
    with pytest.raises(Exception, match="broken"):
        write_signals(rows.withColumn("setup", F.raise_error(F.lit("broken")).cast("double")), path)
    assert read_signals(spark, path).count() == 1
    assert write_signals(rows.union(rows), path).count() == 2
