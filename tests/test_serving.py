"""Forecast requests answered from the stored snapshot, which follows each publish."""

import datetime as dt
import json

from plantcast.operators.forecasts import answer_requests
from plantcast.sources.forecast_store import ForecastStore


def test_answers_follow_the_next_publish(spark, tmp_path):
    store = ForecastStore(spark, str(tmp_path))
    kind = "machine_id string, forecast_date date, oee double"
    asked = [(None, 1), (None, 60), (None, 0), (None, 61), ("m", 2), ("unknown", 5)]
    requests = spark.createDataFrame(asked, "machine_id string, days int")
    for first in (0.1, 0.7):
        rows = [(m, dt.date(2026, 7, d), first + d / 3) for m in (None, "m") for d in (3, 1, 2)]
        store.publish(spark.createDataFrame(rows, kind))
        got = {(r.machine_id, r.days): r for r in answer_requests(store.current(), requests).collect()}
        expected = [{"date": f"2026-07-0{d}", "oee": first + d / 3} for d in (1, 2, 3)]
        for key, n in (((None, 1), 1), ((None, 60), 3), (("m", 2), 2), (("unknown", 5), 0)):
            assert (got[key].status, got[key].n_days) == (200, n)
            assert json.loads(got[key].forecast) == {"forecast": expected[:n]}
        for days in (0, 61):
            assert tuple(got[None, days])[2:] == (400, None, None)
