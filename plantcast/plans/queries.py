"""Named queries over a folder of tables.

Each function takes a SparkSession and the folder holding ``<table>.parquet`` datasets
and returns a DataFrame. Jobs that write take an optional output folder, by default a
new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.functions.calendar import calendar_features as add_calendar
from plantcast.functions.calendar import holiday_calendar as expand_holidays
from plantcast.functions.calendar import holiday_flag as add_holiday_flag
from plantcast.operators import forecasts as FC
from plantcast.operators import history as H
from plantcast.operators import oee as O
from plantcast.operators import readings as R
from plantcast.operators import selection as S
from plantcast.operators import windows as W
from plantcast.operators.failures import failure_episodes as episodes_of
from plantcast.operators.metrics import regression_metrics as metrics_of
from plantcast.operators.model import linear_predictor, recursive_forecast
from plantcast.operators.scaling import fit_standard_scaling
from plantcast.plans import forecasting as FJ
from plantcast.plans import leak_free as LF
from plantcast.plans.features import build_features as feature_table
from plantcast.plans.nightly import nightly_run as run_night
from plantcast.session import ensure_checkpoint_dir, side_by_side, workspace_dir
from plantcast.sources import tables as TB
from plantcast.sources.forecast_store import ForecastStore, export_csv
from plantcast.sources.sheet import read_machine_sheet
from plantcast.sources.sheet import scan_signals as read_sheet
from plantcast.sources.signal_store import merge_pull, signal_table
from plantcast.sources.signal_store import write_signals as store_signals
from plantcast.states import RATIO_COLUMNS

FLEET = ["machine_id"]

#: First and last day of a query's readings, as 'YYYY-MM-DD'; None leaves that end open.
Days = tuple[str | None, str | None]
ALL_DAYS: Days = (None, None)


# ---- shared inputs -----------------------------------------------------------------
def catalog_names(spark: SparkSession, source_dir: str) -> list[str]:
    return TB.tag_names(TB.read_tags(spark, source_dir))


def readings_of(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Landed readings whose time lies in a window of days; the filter reaches the scan."""
    start, end = (d and dt.date.fromisoformat(d) for d in between)
    if start and end and start > end:
        raise ValueError(f"the window ends on {end}, before it starts on {start}")
    return R.between_days(TB.read_readings(spark, source_dir), start, end)


def clean_readings(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    return R.last_reading_wins(readings_of(spark, source_dir, between), catalog_names(spark, source_dir))


def plant_daily_from_readings(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    return O.daily_oee(clean_readings(spark, source_dir, between), [])


def fleet_daily_from_readings(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    return O.daily_oee(clean_readings(spark, source_dir, between), FLEET)


def fleet_state_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (machine, day): hours of every catalog state and OEE, from clean readings."""
    names = catalog_names(spark, source_dir)
    hours = O.daily_state_hours(clean_readings(spark, source_dir), FLEET, names)
    return O.add_oee_to_state_hours(hours, FLEET, names)


def sheet_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The plant daily table from the sheet: one row per day, summed states, OEE."""
    names = catalog_names(spark, source_dir)
    return O.daily_rollup(read_sheet(spark, source_dir), names)


def sheet_daily_table(spark: SparkSession, source_dir: str) -> tuple[DataFrame, list[str]]:
    """The daily table D (ratio columns removed) and its state columns in catalog order."""
    daily = sheet_daily(spark, source_dir)
    states = [c for c in daily.columns if c not in ("day", "oee") and c not in RATIO_COLUMNS]
    return daily.select("day", *states, "oee"), states


# ---- readings and OEE --------------------------------------------------------------
def last_reading_wins(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Clean readings: catalog states, value present, last value per machine, state, second."""
    return clean_readings(spark, source_dir, between)


def daily_oee(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Plant-wide productive, operating and planned hours per day and the day's OEE."""
    return plant_daily_from_readings(spark, source_dir, between)


def fleet_daily_oee(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Per-machine daily bucket hours and OEE; summed over machines it gives daily_oee's hours."""
    return fleet_daily_from_readings(spark, source_dir, between)


def oee_rolling_7(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plant OEE per day with its mean over the current and 6 previous rows (all 7 known)."""
    daily = plant_daily_from_readings(spark, source_dir)
    mean_7 = W.rolling_columns("oee", [], (7,), ("mean",))
    return daily.select("day", "oee", *[c.alias(n) for n, c in mean_7.items()])


def monthly_oee_by_machine(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Per machine and month: days, summed bucket hours and the OEE of those sums."""
    return O.monthly_oee(fleet_daily_from_readings(spark, source_dir, between), FLEET).select(
        "machine_id", "month", "days", "productive_hours", "operating_hours", "planned_hours", "oee"
    )


def oee_loss_breakdown(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Monthly availability and performance losses per machine, in hours and ratios."""
    return O.oee_loss_breakdown(fleet_daily_from_readings(spark, source_dir, between), FLEET)


def oee_period_comparison(
    spark: SparkSession, source_dir: str, start_date: str = "2026-04-01", end_date: str = "2026-06-30"
) -> DataFrame:
    """Each machine's OEE in a date window against the equally long window just before it."""
    start, end = dt.date.fromisoformat(start_date), dt.date.fromisoformat(end_date)
    before = start - (end - start) - dt.timedelta(days=1)
    readings = R.between_days(TB.read_readings(spark, source_dir), before, end)
    clean = R.last_reading_wins(readings, catalog_names(spark, source_dir))
    return O.oee_period_comparison(clean, start)


def hourly_state_profile(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """When in the day each state occurs: hours per state and hour of day."""
    return O.hourly_state_profile(clean_readings(spark, source_dir, between))


def state_hours_by_machine(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Hours and clean readings per machine and state, and the state's share of the machine."""
    return O.state_hours_by_machine(clean_readings(spark, source_dir, between))


def downtime_top_machines(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """The ten machines with most repair, breakdown and emergency-stop hours."""
    return O.downtime_top_machines(
        clean_readings(spark, source_dir, between), TB.read_machines(spark, source_dir)
    )


def failure_episodes(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Unbroken runs of failure hours per machine, with the running time before each."""
    return episodes_of(clean_readings(spark, source_dir, between))


def oee_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each machine's daily OEE as known after every landing batch that touched the day."""
    names = catalog_names(spark, source_dir)
    return H.oee_version_history(TB.read_readings(spark, source_dir), names)


def state_sheet_vs_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """State hours of the exported machine sheet against clean readings, to find drift."""
    states = [n for n in catalog_names(spark, source_dir) if n not in RATIO_COLUMNS]
    sheet = read_machine_sheet(spark, source_dir, states)
    return H.sheet_against_readings(sheet, clean_readings(spark, source_dir), states)


def weekday_oee_profile(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Days, days with OEE and mean OEE per weekday (Monday = 0)."""
    return O.weekday_oee_profile(plant_daily_from_readings(spark, source_dir, between))


def holiday_oee_compare(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Days, days with OEE and mean OEE on listed days off against other days."""
    return O.holiday_oee_compare(
        plant_daily_from_readings(spark, source_dir, between), TB.read_holidays(spark, source_dir)
    )


def label_readings(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Clean readings with machine name, tag id and catalog position, values in hours."""
    return R.label_readings(
        clean_readings(spark, source_dir, between),
        TB.read_machines(spark, source_dir),
        TB.read_tags(spark, source_dir),
    )


def pivot_signals(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Wide table of clean readings: one row per machine and second, a column per state."""
    names = catalog_names(spark, source_dir)
    return R.pivot_signals(readings_of(spark, source_dir, between), names)


def write_signals(spark: SparkSession, source_dir: str, output_dir: str | None = None):
    """Overwrite the stored wide history with pivot_signals; returns it read back."""
    out = output_dir or workspace_dir(spark, "signals")
    return store_signals(pivot_signals(spark, source_dir), f"{out}/signals")


def reading_duplicates_report(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Per machine: landed rows, replayed rows, superseded values and kept clean rows."""
    names = catalog_names(spark, source_dir)
    return R.reading_duplicates_report(readings_of(spark, source_dir, between), names)


def reading_value_outliers(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Per machine and state name: missing, negative and longer-than-an-hour values."""
    return R.reading_value_outliers(readings_of(spark, source_dir, between))


def unknown_tag_readings(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """State names outside the catalog, their volume, and the catalog name they likely mean."""
    readings = readings_of(spark, source_dir, between)
    return R.unknown_tag_readings(readings, TB.read_tags(spark, source_dir))


def late_reading_report(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Per landing batch: rows, rows more than a day late, worst lateness, oldest day."""
    return R.late_reading_report(readings_of(spark, source_dir, between))


def machine_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display names shared by different machines once case and outer spaces are ignored."""
    return R.machine_name_collisions(TB.read_machines(spark, source_dir))


def approx_oee_quantiles(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Approximate median and 90th percentile of each machine's daily OEE."""
    daily = fleet_daily_from_readings(spark, source_dir, between).where(F.col("oee").isNotNull())
    return daily.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("oee", [0.5, 0.9], 10000).alias("_q"),
    ).select("machine_id", "days", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_daily_active_machines(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Approximate number of distinct machines with clean readings per day."""
    names = catalog_names(spark, source_dir)
    landed = R.catalog_readings(readings_of(spark, source_dir, between), names)
    return landed.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("machine_id", 0.01).alias("machines")
    )


def approx_state_value_quantiles(spark: SparkSession, source_dir: str, between: Days = ALL_DAYS) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of reported durations per state."""
    clean = clean_readings(spark, source_dir, between)
    return clean.groupBy("tag_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("value_ms", [0.05, 0.5, 0.95], 10000).alias("_q"),
    ).select(
        "tag_name",
        "readings",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )


# ---- per-machine OEE features ------------------------------------------------------
def _fleet_target_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.target_window_features(fleet_daily_from_readings(spark, source_dir), FLEET)


def lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-machine daily OEE and its values 1, 7, 14, 30 and 60 rows earlier."""
    return W.lag_features(fleet_daily_from_readings(spark, source_dir), FLEET)


def rolling_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-machine rolling OEE means over full frames of 7, 14, 30 and 60 rows."""
    return W.rolling_mean(fleet_daily_from_readings(spark, source_dir), FLEET)


def rolling_std(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-machine rolling OEE sample deviations over full frames of 7, 14, 30 and 60 rows."""
    return W.rolling_std(fleet_daily_from_readings(spark, source_dir), FLEET)


def _complete_fleet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    feats = _fleet_target_features(spark, source_dir)
    return W.complete_rows(feats, ["oee"] + W.derived_target_columns())


def drop_incomplete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Machine-days whose OEE and every lag and rolling value are known; fails if none."""
    complete = _complete_fleet_rows(spark, source_dir).select("machine_id", "day", "oee")
    complete = complete.checkpoint()
    W.require_rows(complete, "the per-machine daily table")
    return complete


def _fleet_split(spark: SparkSession, source_dir: str) -> DataFrame:
    complete = _complete_fleet_rows(spark, source_dir)
    return W.chronological_split(complete, FLEET, 0.2)


def chronological_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each machine's complete rows split 80/20 in time order, with their position."""
    return _fleet_split(spark, source_dir).select("machine_id", "day", "row_number", "split")


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 13 OEE-derived features z-scored with all machines' training-row statistics."""
    split = _fleet_split(spark, source_dir).cache()
    cols = W.derived_target_columns()
    scaling = fit_standard_scaling(split.where(F.col("split") == "train"), cols)
    return scaling.transform(split).select("machine_id", "day", "split", *cols)


def latest_feature_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each machine's last complete row, which seeds its forecast, and its row count."""
    complete = _complete_fleet_rows(spark, source_dir).select("machine_id", "day", "oee")
    return W.latest_rows(complete, FLEET)


def future_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 60 forecast dates after each machine's last complete row."""
    return W.future_dates(latest_feature_row(spark, source_dir), FLEET, 60)


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout metrics of the one-day persistence forecast (prediction = yesterday's OEE)."""
    test = _fleet_split(spark, source_dir).where(F.col("split") == "test")
    scored = test.select("machine_id", "oee", F.col("oee_lag_1").alias("prediction"))
    return metrics_of(scored, FLEET)


def mean_baseline_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout metrics of predicting each machine's training-mean OEE."""
    split = _fleet_split(spark, source_dir)
    means = (
        split.where(F.col("split") == "train")
        .groupBy("machine_id")
        .agg(F.avg("oee").alias("prediction"))
    )
    scored = split.where(F.col("split") == "test").join(means, "machine_id")
    return metrics_of(scored.select("machine_id", "oee", "prediction"), FLEET)


def recursive_forecast_fixed_predictor(spark: SparkSession, source_dir: str) -> DataFrame:
    """The recursion with f(x) = 0.5 x[0] + 0.25 x[2] on the five OEE lags of each seed."""
    complete = _complete_fleet_rows(spark, source_dir)
    lags = [f"oee_lag_{k}" for k in W.LAGS]
    seeds = W.latest_rows(complete.select("machine_id", "day", *lags), FLEET)
    predictor = linear_predictor([0.5, 0.0, 0.25])
    return recursive_forecast(seeds, FLEET, lags, predictor, 60).select(
        "machine_id", "step", "forecast_date", "oee"
    )


# ---- sheet, pruning, transforms ----------------------------------------------------
def scan_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported wide sheet read with a catalog-driven schema, NaN cells as NULL."""
    return read_sheet(spark, source_dir)


def daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sheet summed to one row per day over all machines, with the day's OEE."""
    return sheet_daily(spark, source_dir)


def sparsity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and exact zeros of every column of the plant daily table."""
    daily, states = sheet_daily_table(spark, source_dir)
    return S.sparsity_profile(daily, states + ["oee"])


def drop_sparse_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which daily-table columns survive pruning (not mostly null, not mostly zero)."""
    daily, states = sheet_daily_table(spark, source_dir)
    columns = states + ["oee"]
    decisions = S.drop_sparse_columns(S.sparsity_profile(daily, columns), columns).cache()
    S.kept_columns(decisions, "oee")
    return decisions


def _kept_states(spark: SparkSession, source_dir: str) -> tuple[DataFrame, list[str], list[str]]:
    daily, states = sheet_daily_table(spark, source_dir)
    daily = daily.cache()
    columns = states + ["oee"]
    kept = S.kept_columns(S.drop_sparse_columns(S.sparsity_profile(daily, columns), columns), "oee")
    return daily, states, [c for c in kept if c != "oee"]


def yeo_johnson_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson lambda of every kept state column of the daily table."""
    daily, _, kept = _kept_states(spark, source_dir)
    lambdas = S.yeo_johnson_fit(S.long_form(daily, [], kept), kept)
    rows = [(c, float(lambdas[c])) for c in kept]
    return spark.createDataFrame(rows, "column_name string, lambda double")


def _transformed(spark: SparkSession, source_dir: str):
    daily, states, kept = _kept_states(spark, source_dir)
    scaling = S.fit_power_scaling(daily, kept)
    return scaling.transform(daily.select("day", *kept, "oee")), states, kept


def yeo_johnson_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The kept state columns after the fitted power transform and standardisation, long form."""
    transformed, _, kept = _transformed(spark, source_dir)
    return S.long_form(transformed, ["day"], kept)


def target_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each transformed state column with daily OEE."""
    transformed, _, kept = _transformed(spark, source_dir)
    return S.target_correlation(transformed, kept, "oee")


def select_exogenous(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transformed state columns correlated with OEE beyond 0.2, which get lags and windows."""
    transformed, states, kept = _transformed(spark, source_dir)
    positions = {c: i for i, c in enumerate(states + ["oee"], start=1)}
    return S.select_exogenous(S.target_correlation(transformed, kept, "oee"), positions)


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday, month, quarter, day of year, ISO week and weekend flag of every sheet day."""
    days = sheet_daily(spark, source_dir).select("day")
    return add_calendar(days)


def holiday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days off for the years of the sheet: fixed public holidays plus listed days."""
    days = sheet_daily(spark, source_dir).select("day")
    return expand_holidays(days, TB.read_holidays(spark, source_dir))


def holiday_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-off flag of every day of the plant daily table."""
    days = sheet_daily(spark, source_dir).select("day")
    calendar = expand_holidays(days, TB.read_holidays(spark, source_dir))
    return add_holiday_flag(days, calendar)


def build_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The plant-wide split feature table from the sheet."""
    table, _ = feature_table(sheet_daily(spark, source_dir), TB.read_holidays(spark, source_dir))
    return table


def fleet_build_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-machine split feature table from clean readings."""
    table, _ = feature_table(
        fleet_state_daily(spark, source_dir), TB.read_holidays(spark, source_dir), FLEET
    )
    return table


# ---- model -------------------------------------------------------------------------
def _content(*tables: DataFrame) -> str:
    """A fingerprint of the rows of tables, whatever their order; numbers count to six decimals."""
    marks = []
    for t in tables:
        columns = [F.round(c, 6) if kind == "double" else F.col(c) for c, kind in t.dtypes]
        marks.append(t.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first())
    return "-".join(f"{n}.{total or 0}" for n, total in marks)


def _model_dir(spark: SparkSession, name: str, rounds: int, *inputs: DataFrame) -> str:
    """A folder that belongs to a model of these rows; any change of them gives another."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/plantcast/{name}-{rounds}-{_content(*inputs)}"


def _model(spark, name, daily, holidays, keys, output_dir, rounds) -> FJ.TrainedModel:
    """A model fitted on ``daily``, saved in ``output_dir`` or under its inputs' content.

    Without a folder, a model that was saved for the same rows is loaded.
    """
    daily = daily.checkpoint()  # one pass over the readings or the sheet serves all steps
    if output_dir is not None:
        return FJ.train(spark, daily, holidays, f"{output_dir}/model", keys=keys, rounds=rounds)
    folder = _model_dir(spark, name, rounds, daily, holidays)
    if FJ.is_saved(spark, folder):
        return FJ.load(spark, daily, holidays, folder)
    return FJ.train(spark, daily, holidays, folder, keys=keys, rounds=rounds)


def _plant_model(spark: SparkSession, source_dir: str, output_dir: str | None, rounds: int):
    daily, holidays = sheet_daily(spark, source_dir), TB.read_holidays(spark, source_dir)
    return _model(spark, "plant-model", daily, holidays, [], output_dir, rounds)


def train_gbt(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, rounds: int = 300
) -> DataFrame:
    """Fit the trees; returns one row per tree with its weight and node count."""
    model = _plant_model(spark, source_dir, output_dir, rounds)
    nodes = spark.read.parquet(f"{model.model_dir}/trees/data").groupBy("treeID").agg(
        F.count(F.lit(1)).alias("nodes")
    )
    weights = spark.createDataFrame(
        [(i, float(w)) for i, w in enumerate(model.forecaster.model.treeWeights)],
        "treeID int, weight double",
    )
    return weights.join(nodes, "treeID").select(
        F.col("treeID").alias("tree"), "weight", "nodes"
    )


def predict_holdout(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, rounds: int = 300
) -> DataFrame:
    """The plant test rows with actual OEE and the boosted trees' prediction."""
    model = _plant_model(spark, source_dir, output_dir, rounds)
    return FJ.holdout_scores(model).select("day", "oee", "prediction")


def persist_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, rounds: int = 300
) -> DataFrame:
    """Save, reload and rescore: test rows with the fitted and the reloaded prediction."""
    from plantcast.operators.model import FittedForecaster

    model = _plant_model(spark, source_dir, output_dir, rounds)
    loaded = FittedForecaster.load(spark, model.model_dir)
    test = model.table.where(F.col("split") == "test")
    fitted = model.forecaster.score(test).select("day", "oee", "prediction")
    reloaded = loaded.score(test).select("day", F.col("prediction").alias("reloaded_prediction"))
    return fitted.join(reloaded, "day")


def recursive_forecast_job(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, rounds: int = 300
) -> DataFrame:
    """Plant-wide 60-day recursive forecast from the last test row, without publishing."""
    model = _plant_model(spark, source_dir, output_dir, rounds)
    return FJ.forecast_from_model(spark, model, 60).select("step", "forecast_date", "oee")


def _seeded_store(spark: SparkSession, source_dir: str, output_dir: str | None, name: str):
    out = output_dir or workspace_dir(spark, name)
    store = ForecastStore(spark, f"{out}/store")
    return store.seed(
        TB.read_forecast_runs(spark, source_dir), TB.read_forecast_history(spark, source_dir)
    ), out


def train_and_forecast(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, rounds: int = 300
) -> DataFrame:
    """Nightly plant job: features, trees, metrics, saved model, forecast, published run."""
    store, _ = _seeded_store(spark, source_dir, output_dir, "train-and-forecast")
    model = _plant_model(spark, source_dir, output_dir, rounds)
    run = FJ.publish_forecast_run(spark, model, store)
    return run.published.select("forecast_date", "oee")


def _fleet_model(spark: SparkSession, source_dir: str, output_dir: str | None, rounds: int):
    daily, holidays = fleet_state_daily(spark, source_dir), TB.read_holidays(spark, source_dir)
    return _model(spark, "fleet-model", daily, holidays, FLEET, output_dir, rounds)


def fleet_train_and_forecast(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, rounds: int = 300
) -> DataFrame:
    """Nightly fleet job: one model over all machines, a forecast per machine, one run."""
    store, _ = _seeded_store(spark, source_dir, output_dir, "fleet-train-and-forecast")
    model = _fleet_model(spark, source_dir, output_dir, rounds)
    run = FJ.publish_forecast_run(spark, model, store)
    return run.published.select("machine_id", "forecast_date", "oee")


def fleet_predict_holdout(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, rounds: int = 300
) -> DataFrame:
    """Per machine test row: actual OEE, the fleet model's prediction and the two baselines
    (yesterday's OEE and the machine's training mean), so the model's bar is visible."""
    model = _fleet_model(spark, source_dir, output_dir, rounds)
    table = model.table
    means = (
        table.where(F.col("split") == "train")
        .groupBy("machine_id")
        .agg(F.avg("oee").alias("training_mean"))
    )
    scored = model.forecaster.score(table.where(F.col("split") == "test"))
    return scored.join(means, "machine_id", "left").select(
        "machine_id",
        "day",
        "oee",
        "prediction",
        F.col("oee_lag_1").alias("persistence"),
        "training_mean",
    )


def forecast_recursion_drift(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, rounds: int = 300
) -> DataFrame:
    """The recursive forecast against one-step predictions, for the plant and each machine."""
    fits = [
        partial(fit, spark, source_dir, output_dir and f"{output_dir}/{name}", rounds)
        for name, fit in (("plant", _plant_model), ("fleet", _fleet_model))
    ]
    plant, fleet = (FJ.recursion_drift(spark, model) for model in side_by_side(spark, fits))
    return fleet.unionByName(plant.withColumn("machine_id", F.lit(None).cast("string")))


def forecast_with_saved_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    rounds: int = 300,
    days_before: int = 90,
) -> DataFrame:
    """Later days scored, and 60 more forecast, by the plant model saved ``days_before`` earlier.

    The model is trained on the sheet up to that day, unless one is stored already.
    """
    daily, holidays = sheet_daily(spark, source_dir).checkpoint(), TB.read_holidays(spark, source_dir)
    until = FJ.last_complete_day(daily) - dt.timedelta(days=days_before)
    known = daily.where(F.col("day") <= F.lit(until))
    folder = output_dir or _model_dir(spark, "saved-plant-model", rounds, known, holidays)
    FJ.save_model_of(spark, daily, holidays, folder, until, rounds)
    found = FJ.forecast_with_saved_model(spark, daily, holidays, folder)
    state = "serial_production"
    kept = F.col(state) if state in found.columns else F.lit(None).cast("double")
    return found.select("day", "oee", "saved_prediction", "prediction", kept.alias(state))


def leak_free_forecast(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, rounds: int = 300
) -> DataFrame:
    """Each machine's next 60 days, forecast only from what is known by then."""
    daily = fleet_daily_from_readings(spark, source_dir).select(*FLEET, "day", "oee").checkpoint()
    holidays = TB.read_holidays(spark, source_dir)
    folder = output_dir or _model_dir(spark, "leak-free-model", rounds, daily, holidays)
    return LF.leak_free_forecast(spark, daily, holidays, folder, FLEET, rounds).select(
        *FLEET, "forecast_date", "oee", "oee_lag_1", "oee_lag_60", "oee_mean_7", "day_of_week", "holiday"
    )


def backtest_forecast(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, rounds: int = 300
) -> DataFrame:
    """The nightly plant forecast repeated as of 60, 120 and 180 days ago, with actual OEE."""
    out = output_dir or workspace_dir(spark, "backtest")
    daily, holidays = sheet_daily(spark, source_dir), TB.read_holidays(spark, source_dir)
    return FJ.backtest(spark, daily, holidays, out, rounds=rounds)


# ---- forecast store reads ----------------------------------------------------------
def _runs_history(spark: SparkSession, source_dir: str):
    return TB.read_forecast_runs(spark, source_dir), TB.read_forecast_history(spark, source_dir)


def current_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series, the rows of its latest committed run."""
    return FC.current_forecast(*_runs_history(spark, source_dir))


def forecast_head(spark: SparkSession, source_dir: str, days: int = 60) -> DataFrame:
    """The earliest ``days`` dates (1 to 60) of each series' current forecast."""
    return FC.forecast_head(FC.current_forecast(*_runs_history(spark, source_dir)), days)


def forecast_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """One JSON document per series with its current forecast."""
    return FC.forecast_json(forecast_head(spark, source_dir, 60))


def serve_forecast(spark: SparkSession, source_dir: str, days: int = 60) -> DataFrame:
    """The plant's earliest ``days`` forecast dates as one JSON document, as a reader gets it."""
    return FC.serve_forecast(FC.current_forecast(*_runs_history(spark, source_dir)), days)


def forecast_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each series' forecast for a date changed across committed runs."""
    return FC.forecast_revisions(*_runs_history(spark, source_dir))


def orphan_forecast_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs with a publishing fault: uncommitted, empty, or written twice."""
    return FC.orphan_forecast_rows(*_runs_history(spark, source_dir))


def forecast_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Committed forecasts against the OEE that happened, by lead time in days."""
    # One pass over the readings: the plant series is the sum of the machines' hours.
    fleet_daily = fleet_daily_from_readings(spark, source_dir)
    plant = O.plant_from_fleet(fleet_daily).select(
        F.lit(None).cast("string").alias("machine_id"), "day", "oee"
    )
    fleet = fleet_daily.select("machine_id", "day", "oee")
    runs, history = _runs_history(spark, source_dir)
    return FC.forecast_vs_actual(runs, history, plant.unionByName(fleet))


def forecast_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current forecasts with a lower and an upper bound from the errors of earlier ones."""
    runs, _ = _runs_history(spark, source_dir)
    return FC.forecast_bands(runs, current_forecast(spark, source_dir), forecast_vs_actual(spark, source_dir))


def forecast_error_by_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast error per series and lead time in days: how accuracy decays with horizon."""
    return FC.forecast_error_by_lead(forecast_vs_actual(spark, source_dir))


def export_forecast(spark: SparkSession, source_dir: str, output_dir: str | None = None):
    """The plant's current forecast written as one CSV file with a header, read back."""
    out = output_dir or workspace_dir(spark, "export")
    plant = current_forecast(spark, source_dir).where(F.col("machine_id").isNull())
    return export_csv(plant, f"{out}/forecast_csv")


def register_run(spark: SparkSession, source_dir: str, output_dir: str | None = None):
    """Append a new run row with an id above every id in use; returns it read back."""
    store, _ = _seeded_store(spark, source_dir, output_dir, "register-run")
    return store.register_run(store.claim_run_id())


def replace_current_forecast(spark: SparkSession, source_dir: str, output_dir: str | None = None):
    """Materialise the current forecast as a new snapshot swapped in atomically."""
    store, _ = _seeded_store(spark, source_dir, output_dir, "current")
    return store.replace_current()
