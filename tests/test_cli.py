"""The command line lists the named queries and runs one."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from plantcast.__main__ import main
from plantcast.plans import queries as Q


def test_run_writes_parquet(spark, sf001, capsys):
    assert main(["--list"]) == 0
    assert "daily_oee" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="cli-") + "/weekday"
    assert main(["weekday_oee_profile", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 7


def test_window_of_days_reaches_the_scan(spark, sf001, tmp_path):
    window = ("2026-01-05", "2026-01-20")
    assert main(["fleet_daily_oee", sf001, "--between", *window, "--out", f"{tmp_path}/oee"]) == 0
    found = spark.read.parquet(f"{tmp_path}/oee")
    inside = Q.fleet_daily_oee(spark, sf001).where(F.col("day").between(*window))
    assert found.count() == inside.count() > 0
    assert found.select("machine_id", "day").exceptAll(inside.select("machine_id", "day")).isEmpty()
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    for query in (Q.last_reading_wins, Q.monthly_oee_by_machine, Q.failure_episodes, Q.reading_duplicates_report):
        plan = query(spark, sf001, between=window)._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(event_time,2026-01-05" in plan and "LessThan(event_time,2026-01-21" in plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert Q.daily_oee(spark, sf001, between=("2026-06-01", None)).agg(F.min("day")).first()[0] >= dt.date(2026, 6, 1)
    with pytest.raises(ValueError, match="before it starts"):
        Q.daily_oee(spark, sf001, between=window[::-1])
    with pytest.raises(SystemExit):
        main(["forecast_head", sf001, "--between", *window])
