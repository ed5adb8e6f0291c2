"""The whole ingest, from catalogs to the stored wide table, with a made-up vendor."""

import datetime as dt
import time

import pytest

from plantcast import schemas
from plantcast.plans.ingest import ingest, numbered_requests, outstanding, pull, pull_report, read_answers
from plantcast.sources.signal_store import EmptyOverwriteError, read_signals

# made-up answers: a corrected second, a late item, one without a value, an outage, an error page
ANSWERS = {
    ("a", "7101"): '<item event_time="2026-04-01%2010:00:00.5" value="3600000"/>'
    '<item event_time="2026-04-01%2010:00:00.9" value="1800000"/>'
    '<item event_time="2026-04-03%2000:00:00.0" value="1"/><item event_time="2026-04-01%2011:00:00.0"/>',
    ("b", "7102"): '<item event_time="2026-04-02%2023:59:59.9" value="7200000"/>',
}


def vendor():
    tried = set()

    def send(request):
        pair = (request["machine_id"], request["tag_id"])
        if pair == ("a", "7102"):
            raise TimeoutError
        if pair not in tried:  # every first attempt fails
            tried.add(pair)
            raise ConnectionError
        return (200, ANSWERS[pair]) if pair in ANSWERS else (500, "<html/>")

    return send


def silent_vendor():
    return lambda request: (200, "")


@pytest.fixture(scope="module")
def catalogs(spark):
    machines = spark.createDataFrame([("a", "Mill"), ("b", None)], schemas.MACHINES)
    return machines, spark.createDataFrame([("7101", "setup", 1), ("7102", "repair", 2)], schemas.TAGS)


def test_requests_become_the_wide_table(spark, catalogs, tmp_path):
    requests = numbered_requests(*catalogs, "2026-04-01", "2026-04-02")
    stored = ingest(requests, *catalogs, vendor, str(tmp_path), sleep=lambda s: None)
    assert sorted(map(tuple, stored.collect())) == [
        ("a", "Mill", dt.datetime(2026, 4, 1, 10), 0.5, None),
        ("b", None, dt.datetime(2026, 4, 2, 23, 59, 59), None, 2.0),
    ]
    errors = spark.read.parquet(f"{tmp_path}/fetch_errors").collect()
    assert {(r.machine_id, r.tag_id, r.status) for r in errors} == {("a", "7102", None), ("b", "7101", 500)}
    assert [r.reason for r in spark.read.parquet(f"{tmp_path}/item_rejects").collect()] == ["missing_value"]
    with pytest.raises(EmptyOverwriteError):
        ingest(requests, *catalogs, silent_vendor, str(tmp_path), sleep=lambda s: None)
    assert read_signals(spark, f"{tmp_path}/signals").count() == 2


def test_stopped_pull_is_resumed(spark, catalogs, tmp_path):
    requests = numbered_requests(*catalogs, "2026-04-01", "2026-04-02")
    folder, log = f"{tmp_path}/responses", f"{tmp_path}/log"

    def flaky(broken: bool):
        def make():
            def send(request):
                with open(log, "a") as f:
                    f.write(f"{request['machine_id']}{request['tag_id']}\n")
                if broken and request["machine_id"] == "b" and request["tag_id"] == "7102":
                    time.sleep(6)  # the other tasks are done by now
                    raise SystemExit
                return (200, "") if request["machine_id"] == "a" else (500, "")

            return send

        return make

    with pytest.raises(Exception, match="SystemExit|exited"):
        pull(requests, flaky(True), folder, sleep=lambda s: None, requests_per_task=1)
    kept = {(r.machine_id, r.tag_id) for r in read_answers(spark, folder).where("status = 200").collect()}
    assert kept  # answers of finished tasks outlive the job
    open(log, "w").close()
    answers = pull(requests, flaky(False), folder, sleep=lambda s: None)
    asked = set(open(log).read().split())
    everything = {(m, t) for m in "ab" for t in ("7101", "7102")}
    assert asked == {m + t for m, t in everything - kept}
    report = {(r.machine_id, r.tag_id): r for r in pull_report(requests, answers).collect()}
    assert report.keys() == everything
    assert all(report[p].resumed == (p not in kept) for p in everything)
    assert all(r.status == (200 if m == "a" else 500) for (m, _), r in report.items())
    # another window is another request
    other = numbered_requests(*catalogs, "2026-05-01", "2026-05-02")
    assert outstanding(other, answers).count() == 4
