"""A fleet forecast from features that are known when the forecast is made.

A row's features are earlier values of its own series and its date's calendar, so the
recursion can build each next row from the forecasts before it, with every value in place.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.functions.calendar import CALENDAR_COLUMNS, calendar_features, holiday_calendar, holiday_flag
from plantcast.operators.model import GBT_ROUNDS, FittedForecaster, fit_forecaster, tree_predictor
from plantcast.operators.windows import (
    LAGS,
    WINDOWS,
    chronological_split,
    complete_rows,
    derived_target_columns,
    future_dates,
    require_rows,
    series_window,
    target_window_features,
)
from plantcast.session import path_exists, ship_by_value

#: Earlier rows that a feature row looks back on.
LOOK_BACK = max(*LAGS, *WINDOWS)
CALENDAR = [*CALENDAR_COLUMNS, "holiday"]
FEATURES = [*derived_target_columns(), *CALENDAR]


def with_calendar(rows: DataFrame, listed_holidays: DataFrame, day_col: str = "day") -> DataFrame:
    """Adds the date's calendar columns and ``holiday``."""
    days_off = holiday_calendar(rows.select(F.col(day_col).alias("day")), listed_holidays)
    return holiday_flag(calendar_features(rows, day_col), days_off, day_col)


def past_features(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys, day, OEE, its lags, and mean and deviation over the rows before each row.

    Rows are those whose own OEE and usual rolling values are known, split in time order.
    """
    w = series_window(keys)
    usual = target_window_features(daily, keys)
    rolling = [f"oee_{part}_{n}" for n in WINDOWS for part in ("mean", "std")]
    # the rows before a row are those of the previous row's usual frame
    usual = usual.withColumns({f"before_{c}": F.lag(c).over(w) for c in rolling})
    split = chronological_split(complete_rows(usual, ["oee", *derived_target_columns()]), keys)
    moved = [F.col(f"before_{c}").alias(c) for c in rolling]
    return split.select(*keys, "day", "oee", *[f"oee_lag_{k}" for k in LAGS], *moved, "split")


def history_features(past: np.ndarray) -> np.ndarray:
    """The features, calendar aside, of the row after ``past`` (series x rows, latest last)."""
    lags = [past[:, -k] for k in LAGS]
    rolling = [f(past[:, -n:]) for n in WINDOWS for f in (lambda x: x.mean(axis=1), lambda x: x.std(axis=1, ddof=1))]
    return np.column_stack([*lags, *rolling])


def train(
    spark: SparkSession, daily: DataFrame, listed_holidays: DataFrame, model_dir: str, keys: Sequence[str], rounds: int
) -> FittedForecaster:
    """Fits and saves one model for all series; records its test errors.

    ``test_errors`` in ``model_dir`` has the median absolute error over all test rows, and
    that of predicting each series' training mean.
    """
    table = with_calendar(past_features(daily, keys), listed_holidays).cache()
    require_rows(table, "the leak-free feature table")
    learned = table.where("split = 'train'")
    forecaster = fit_forecaster(learned, FEATURES, rounds=rounds)
    means = learned.groupBy(*keys).agg(F.avg("oee").alias("training_mean"))
    scored = forecaster.score(table.where("split = 'test'")).join(means, list(keys))

    def median_error(prediction: str):
        return F.percentile(F.abs(F.col("oee") - F.col(prediction)), 0.5)

    errors = scored.agg(
        F.count("*").alias("rows"), median_error("prediction").alias("model"), median_error("training_mean").alias("training_mean")
    )
    errors.write.mode("overwrite").parquet(f"{model_dir}/test_errors")
    forecaster.save(model_dir)
    table.unpersist()
    return forecaster


def forecast(
    daily: DataFrame,
    listed_holidays: DataFrame,
    forecaster: FittedForecaster,
    model_dir: str,
    keys: Sequence[str] = ("machine_id",),
    horizon: int = 60,
) -> DataFrame:
    """Keys, forecast_date, oee and the features of each series' next ``horizon`` days.

    They continue the series after its last complete row; each forecast is the OEE of its
    day for the next ones.
    """
    keys = list(keys)
    complete = complete_rows(target_window_features(daily, keys), ["oee", *derived_target_columns()])
    last = complete.groupBy(*keys).agg(F.max("day").alias("day"))
    until = daily.select(*keys, F.col("day").alias("at"), "oee").join(last, keys).where(F.col("at") <= F.col("day"))
    latest = F.slice(F.sort_array(F.collect_list(F.struct("at", "oee")), asc=False), 1, LOOK_BACK)
    last = until.groupBy(*keys, "day").agg(F.reverse(latest)["oee"].alias("recent")).checkpoint()
    days = with_calendar(future_dates(last, keys, horizon), listed_holidays, "forecast_date")
    ahead = F.sort_array(F.collect_list(F.struct("step", F.array(*[F.col(c).cast("double") for c in CALENDAR]).alias("parts"))))
    calendar = days.groupBy(*keys).agg(F.flatten(F.transform(ahead, lambda d: d["parts"])).alias("calendar"))
    seeds = last.join(calendar, keys).select(*keys, "day", "recent", "calendar")
    predict = tree_predictor(forecaster.ensemble(daily.sparkSession, model_dir), forecaster.scaling)
    ship_by_value()

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            past = np.vstack(pdf["recent"])
            dates = np.vstack(pdf["calendar"]).reshape(len(pdf), horizon, len(CALENDAR))
            for step in range(horizon):
                x = np.hstack([history_features(past), dates[:, step]])
                oee = predict(x)
                out = pdf[keys].copy()
                out["forecast_date"] = (pd.to_datetime(pdf["day"]) + pd.Timedelta(days=step + 1)).dt.date
                out["oee"] = oee
                yield pd.concat([out, pd.DataFrame(x, columns=FEATURES, index=out.index)], axis=1)
                past = np.hstack([past[:, 1:], oee[:, None]])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in seeds.schema.fields if f.name in keys]
    kinds += ["forecast_date date", "oee double", *[f"{c} double" for c in FEATURES]]
    found = seeds.mapInPandas(run, ", ".join(kinds))
    return found.withColumns({c: F.col(c).cast("int") for c in CALENDAR})


def leak_free_forecast(
    spark: SparkSession,
    daily: DataFrame,
    listed_holidays: DataFrame,
    model_dir: str,
    keys: Sequence[str] = ("machine_id",),
    rounds: int = GBT_ROUNDS,
    horizon: int = 60,
) -> DataFrame:
    """The forecast of a model in ``model_dir``, which is trained there if the folder has none."""
    if path_exists(spark, f"{model_dir}/spec/_SUCCESS"):
        forecaster = FittedForecaster.load(spark, model_dir)
    else:
        forecaster = train(spark, daily, listed_holidays, model_dir, keys, rounds)
    return forecast(daily, listed_holidays, forecaster, model_dir, keys, horizon)
