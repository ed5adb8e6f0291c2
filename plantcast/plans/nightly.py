"""The whole night as one job: merge the latest pull, train on the history, publish."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.operators.model import GBT_ROUNDS
from plantcast.operators.oee import daily_rollup
from plantcast.operators.readings import between_days
from plantcast.plans.forecasting import train_and_forecast
from plantcast.sources.forecast_store import ForecastStore
from plantcast.sources.signal_store import merge_pull, read_signals

log = logging.getLogger(__name__)


def update_history(pull: DataFrame, path: str, start: dt.date, end: dt.date) -> str:
    """Merges a pull into the stored history; returns ``merged``, ``empty`` or what failed.

    After an empty or failed pull the history is as it was, which the log says too.
    """
    pulled = between_days(pull, start, end).persist()  # its bodies are parsed once for all steps
    try:
        if pulled.isEmpty():
            log.warning("the pull has no readings from %s to %s; the stored history stays as it was", start, end)
            return "empty"
        merge_pull(pulled, path, start, end)
    except Exception as error:  # whatever broke the pull, the night goes on with what is stored
        log.exception("the pull could not be merged; the stored history stays as it was")
        return f"failed: {type(error).__name__}"
    finally:
        pulled.unpersist()
    return "merged"


def nightly_run(
    spark: SparkSession,
    pull: DataFrame,
    history_path: str,
    start: dt.date,
    end: dt.date,
    state_names: Sequence[str],
    listed_holidays: DataFrame,
    store: ForecastStore,
    output_dir: str,
    rounds: int = GBT_ROUNDS,
) -> DataFrame:
    """day, actual_oee, forecast_oee: the plant's days after a night's work and its new forecast.

    The history under ``history_path`` is brought up to date from the pull, the plant model
    is trained on it and saved in ``output_dir/model`` with its holdout metrics, and the
    60-day forecast is published in ``store``. ``output_dir/pull_status`` says how the pull went.
    """
    status = update_history(pull, history_path, start, end)
    spark.createDataFrame([(start, end, status)], "start date, end date, status string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{output_dir}/pull_status")
    daily = daily_rollup(read_signals(spark, history_path), state_names).checkpoint()
    run = train_and_forecast(spark, daily, listed_holidays, store, f"{output_dir}/model", rounds=rounds)
    actual = daily.select("day", F.col("oee").alias("actual_oee"))
    ahead = run.published.select(F.col("forecast_date").alias("day"), F.col("oee").alias("forecast_oee"))
    return actual.join(ahead, "day", "full_outer").select("day", "actual_oee", "forecast_oee")
