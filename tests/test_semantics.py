"""Small hand-computed cases for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from plantcast import schemas
from plantcast.functions.calendar import calendar_features, holiday_calendar, holiday_flag
from plantcast.operators import oee as O
from plantcast.operators import readings as R
from plantcast.operators import selection as S
from plantcast.operators import windows as W
from plantcast.operators.metrics import regression_metrics
from plantcast.operators.model import linear_predictor, recursive_forecast
from plantcast.operators.scaling import fit_standard_scaling
from plantcast.states import PLANNED_STATES, PRODUCTIVE_STATES, OPERATING_STATES

ALL_STATES = list(PRODUCTIVE_STATES + OPERATING_STATES + PLANNED_STATES) + ["powered_off"]


def responses(spark, bodies):
    rows = [
        (i, "m1", "7101", "121.7101.SCHED_PRIO.HOUR", None, None, dt.datetime(2026, 7, 1, 3, 30, i),
         200, None, body)
        for i, body in enumerate(bodies, start=1)
    ]
    return spark.createDataFrame(rows, schemas.RESPONSES)


def readings(spark, rows):
    return spark.createDataFrame(
        [
            (seq, m, tag, t, v, 20240102, dt.datetime(2024, 1, 2, 3, 30))
            for seq, m, tag, t, v in rows
        ],
        schemas.STATE_READINGS,
    )


def test_last_reading_wins_keeps_the_largest_seq(spark):
    df = readings(
        spark,
        [
            (1, "m1", "setup", dt.datetime(2024, 1, 1, 8, 0, 0, 100000), 3600000.0),
            (2, "m1", "setup", dt.datetime(2024, 1, 1, 8, 0, 0, 900000), 1800000.0),
            (2, "m1", "setup", dt.datetime(2024, 1, 1, 8, 0, 0, 900000), 1800000.0),
            (3, "m1", "Setup ", dt.datetime(2024, 1, 1, 8, 0, 0), 5.0),
            (4, "m1", "setup", dt.datetime(2024, 1, 1, 9, 0, 0), None),
        ],
    )
    got = R.last_reading_wins(df, ["setup"]).collect()
    assert len(got) == 1
    assert got[0].value_ms == 1800000.0 and got[0].seq == 2
    assert got[0].event_time == dt.datetime(2024, 1, 1, 8, 0, 0)


def test_pivot_holds_no_table_of_all_seconds(spark):
    df = readings(spark, [(1, "m", "setup", dt.datetime(2026, 1, 1), 3.6e6)])
    plan = R.pivot_signals(df, ["setup"])._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "HashAggregate" not in plan


def test_pivot_keeps_catalog_columns_without_readings(spark):
    df = readings(spark, [(1, "m1", "setup", dt.datetime(2024, 1, 1, 8, 0, 0), 1800000.0)])
    wide = R.pivot_signals(df, ["serial_production", "setup"])
    assert wide.columns == ["machine_id", "event_time", "serial_production", "setup"]
    row = wide.collect()[0]
    assert row.serial_production is None and row.setup == 0.5


def state_day(spark, values: dict[str, float]):
    rows = [
        (1000 + i, "m1", name, dt.datetime(2024, 1, 1, 8, 0, i), hours * 3_600_000.0)
        for i, (name, hours) in enumerate(values.items())
    ]
    return R.last_reading_wins(readings(spark, rows), ALL_STATES)


@pytest.mark.parametrize(
    "values, expected",
    [
        ({"serial_production": 6, "powered_on": 2, "setup": 2}, 0.57),
        ({"powered_on": 8}, 0.0),
        ({"setup": 8}, None),
        ({"serial_production": 0}, None),
        ({"powered_off": 5}, None),
    ],
)
def test_daily_oee_formula(spark, values, expected):
    got = O.daily_oee(state_day(spark, values), []).collect()[0].oee
    if expected is None:
        assert got is None
    else:
        assert math.isclose(got, expected, rel_tol=1e-12)


def profile_case(spark, zeros, nulls, rows):
    values = [0.0] * zeros + [None] * nulls + [1.0] * (rows - zeros - nulls)
    df = spark.createDataFrame([(v,) for v in values], "x double")
    decisions = S.drop_sparse_columns(S.sparsity_profile(df, ["x"]), ["x"])
    return decisions.collect()[0].kept


def test_sparse_threshold_is_strict_in_double_arithmetic(spark):
    assert profile_case(spark, 7, 0, 10) is True
    assert profile_case(spark, 8, 0, 10) is False
    assert profile_case(spark, 4, 4, 10) is True
    assert profile_case(spark, 63, 0, 90) is False


def test_pruning_the_target_is_an_error(spark):
    df = spark.createDataFrame([(0.0,)] * 9 + [(1.0,)], "oee double")
    decisions = S.drop_sparse_columns(S.sparsity_profile(df, ["oee"]), ["oee"])
    with pytest.raises(ValueError, match="target"):
        S.kept_columns(decisions, "oee")


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 0.1), (1.0, 0.2), (1.0, 0.4)], "c double, oee double")
    r = S.target_correlation(df, ["c"], "oee").collect()[0]
    assert r.r is None
    sel = S.select_exogenous(S.target_correlation(df, ["c"], "oee"), {"c": 1}).collect()[0]
    assert sel.selected is False


def test_lags_count_rows_not_days(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 1, 2), 2.0), (dt.date(2024, 1, 5), 5.0)],
        "day date, oee double",
    )
    got = {r.day: r.oee_lag_1 for r in W.lag_features(df, []).collect()}
    assert got[dt.date(2024, 1, 5)] == 2.0


def test_rolling_mean_and_std_need_full_frames(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, d), float(d)) for d in range(1, 8)], "day date, oee double"
    )
    mean = W.rolling_mean(df, [], "oee", (7,)).orderBy("day").collect()
    std = W.rolling_std(df, [], "oee", (7,)).orderBy("day").collect()
    assert [r.oee_mean_7 for r in mean[:6]] == [None] * 6
    assert mean[6].oee_mean_7 == 4.0
    assert math.isclose(std[6].oee_std_7, 2.160247, rel_tol=1e-6)


def test_one_missing_value_blanks_the_next_window(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), None if i == 99 else 0.5 + i / 1000)
            for i in range(200)]
    df = spark.createDataFrame(rows, "day date, oee double")
    feats = W.target_window_features(df, [])
    complete = W.complete_rows(feats, ["oee"] + W.derived_target_columns()).collect()
    positions = sorted((r.day - dt.date(2024, 1, 1)).days + 1 for r in complete)
    assert len(positions) == 79
    assert positions == list(range(61, 100)) + list(range(161, 201))


def test_chronological_split_of_eleven_rows(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, d),) for d in range(1, 12)], "day date"
    )
    got = W.chronological_split(df, [], 0.2).orderBy("day").collect()
    assert [r.split for r in got] == ["train"] * 8 + ["test"] * 3
    assert [r.row_number for r in got] == list(range(1, 12))


def test_keyed_windows_equal_separate_runs(spark):
    rows = [("a", dt.date(2024, 1, d), float(d)) for d in range(1, 20)]
    rows += [("b", dt.date(2024, 1, d), float(d * d)) for d in range(3, 30, 2)]
    df = spark.createDataFrame(rows, "machine_id string, day date, oee double")
    keyed = {(r.machine_id, r.day): r for r in W.target_window_features(df, ["machine_id"]).collect()}
    for m in ("a", "b"):
        alone = W.target_window_features(df.where(F.col("machine_id") == m).drop("machine_id"), [])
        for r in alone.collect():
            k = keyed[(m, r.day)]
            for c in W.derived_target_columns():
                assert (k[c] is None and r[c] is None) or math.isclose(k[c], r[c], rel_tol=1e-12)


def test_calendar_and_holiday_of_new_year_2021(spark):
    days = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2021, 1, 11),)], "day date")
    cal = {r.day: r for r in calendar_features(days).collect()}[dt.date(2021, 1, 1)]
    assert (cal.day_of_week, cal.week_of_year, cal.is_weekend) == (4, 53, 0)
    listed = spark.createDataFrame(
        [(dt.date(2021, 1, 11), None), (dt.date(2021, 1, 11), "moved"), (dt.date(2030, 5, 5), "x")],
        schemas.HOLIDAYS,
    )
    calendar = holiday_calendar(days, listed)
    assert calendar.count() == 15
    flags = {r.day: r.holiday for r in holiday_flag(days, calendar).collect()}
    assert flags == {dt.date(2021, 1, 1): 1, dt.date(2021, 1, 11): 1}


def test_yeo_johnson_psi_values(spark):
    df = spark.createDataFrame([(3.0,)], "x double")
    got = df.select(
        *[S.psi(F.col("x"), F.lit(lam)).alias(f"l{i}") for i, lam in enumerate([1.0, 0.0, 2.0])]
    ).collect()[0]
    assert math.isclose(got.l0, 3.0) and math.isclose(got.l1, math.log(4.0))
    assert math.isclose(got.l2, 7.5)


def test_yeo_johnson_fit_finds_the_maximiser(spark):
    values = [0.1, 0.5, 1.0, 2.0, 3.5, 7.0, 12.0, 30.0, 0.0, 4.4, 9.1, 60.0]
    df = spark.createDataFrame([("c", v) for v in values], "column_name string, value double")
    lam = S.yeo_johnson_fit(df, ["c"])["c"]
    grid = [i / 1000.0 for i in range(-3000, 3001)]
    best = max(grid, key=lambda g: S.yeo_johnson_loglik(values, g))
    assert abs(lam - best) <= 1e-3 or abs(
        S.yeo_johnson_loglik(values, lam) - S.yeo_johnson_loglik(values, best)
    ) < 1e-6


def test_standard_scale_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    scaling = fit_standard_scaling(df, ["x"])
    got = sorted(r.x for r in scaling.transform(df).collect())
    assert [round(v, 6) for v in got] == [-1.224745, 0.0, 1.224745]


def test_regression_metrics_small_case(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.25, 0.5), (0.75, 0.5)], "oee double, prediction double")
    m = regression_metrics(df, []).collect()[0]
    assert round(m.mae, 6) == 0.166667 and round(m.mse, 6) == 0.041667
    assert round(m.rmse, 6) == 0.204124 and round(m.mape, 6) == 0.444444
    assert abs(m.r2) < 1e-12


def test_recursion_with_a_fixed_predictor(spark):
    seeds = spark.createDataFrame(
        [("m1", dt.date(2024, 1, 31), 1.0, 2.0, 3.0)], "machine_id string, day date, a double, b double, c double"
    )
    out = recursive_forecast(
        seeds, ["machine_id"], ["a", "b", "c"], linear_predictor([0.5, 0.0, 0.25]), horizon=4
    ).orderBy("step").collect()
    assert [r.oee for r in out] == [1.25, 1.3125, 1.828125, 1.08203125]
    assert [r.forecast_date for r in out] == [dt.date(2024, 2, d) for d in range(1, 5)]
