"""Cleaning and daily OEE against a plain-Python version on generated rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from plantcast import schemas
from plantcast.operators import oee as O
from plantcast.operators import readings as R
from plantcast.states import DEFAULT_BUCKETS

STATES = ["serial_production", "powered_on", "setup", "repair", "powered_off"]
NAMES = STATES + ["Setup ", "spindle_temp"]

row = st.tuples(
    st.integers(0, 40),
    st.sampled_from(["m1", "m2"]),
    st.sampled_from(NAMES),
    st.integers(0, 3 * 24 * 3600 - 1),
    st.integers(0, 999_999),
    st.one_of(st.none(), st.floats(-1e6, 5e6, allow_nan=False)),
)


def python_clean(rows):
    best = {}
    for seq, m, tag, sec, micro, value in rows:
        if tag not in STATES or value is None:
            continue
        key = (m, tag, sec)
        if key not in best or seq > best[key][0]:
            best[key] = (seq, value)
    return best


def python_daily(best):
    sums = defaultdict(lambda: [0.0, 0.0, 0.0])
    for (m, tag, sec), (_, value) in best.items():
        day = sec // 86400
        for i, bucket in enumerate(
            (DEFAULT_BUCKETS.productive, DEFAULT_BUCKETS.operating, DEFAULT_BUCKETS.planned)
        ):
            if tag in bucket:
                sums[(m, day)][i] += value
    out = {}
    for key in {(m, sec // 86400) for (m, _, sec) in best}:
        pr, op, pl = (v / 3_600_000.0 for v in sums[key])
        out[key] = None if op == 0 or pl == 0 else (op / pl) * (pr / op) * 0.95
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=0, max_size=60))
def test_clean_and_daily_match_python(spark, rows):
    # A seq is one landed row, so copies of a seq must carry the same values.
    by_seq = {}
    for r in rows:
        by_seq.setdefault(r[0], r)
    rows = [by_seq[r[0]] for r in rows]
    base = dt.datetime(2024, 1, 1)
    data = [
        (seq, m, tag, base + dt.timedelta(seconds=sec, microseconds=micro), value, 1, base)
        for seq, m, tag, sec, micro, value in rows
    ]
    df = spark.createDataFrame(data, schemas.STATE_READINGS)
    clean = R.last_reading_wins(df, STATES)
    got = {
        (r.machine_id, r.tag_name, int((r.event_time - base).total_seconds())): (r.seq, r.value_ms)
        for r in clean.collect()
    }
    assert got == python_clean(rows)
    expected = python_daily(python_clean(rows))
    daily = {
        (r.machine_id, (r.day - base.date()).days): r.oee
        for r in O.daily_oee(clean, ["machine_id"]).collect()
    }
    assert daily.keys() == expected.keys()
    for k, v in expected.items():
        assert (v is None and daily[k] is None) or math.isclose(daily[k], v, rel_tol=1e-9, abs_tol=1e-12)
