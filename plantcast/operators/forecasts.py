"""Reads over published forecasts.

A series is a ``machine_id`` of the history, or NULL for the whole plant; NULL keys are
matched with null-safe equality. A run counts only once its row is in the run table
(its commit marker), and a retried run's repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_DAYS = 60


def committed_history(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Rows of committed runs, one per (run, series, date)."""
    committed = runs.select("run_id").distinct()
    return (
        history.join(committed, "run_id", "left_semi")
        .groupBy("run_id", "machine_id", "forecast_date")
        .agg(F.max("oee").alias("oee"))
    )


def current_forecast(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Per series, the rows of its committed run with the largest run id.

    The runs that are latest for some series are found first, from two narrow columns, so
    the rows are read from these runs' partitions alone.
    """
    committed = history.select("run_id", "machine_id").join(runs.select("run_id").distinct(), "run_id", "left_semi")
    latest = committed.groupBy("machine_id").agg(F.max("run_id").alias("run_id")).select("run_id").distinct()
    # a number for each run that some series still has its forecast from
    wanted = [r.run_id for r in latest.collect()]
    rows = history.where(F.col("run_id").isin(wanted)).groupBy("run_id", "machine_id", "forecast_date")
    rows = rows.agg(F.max("oee").alias("oee"))
    newest = F.max("run_id").over(Window.partitionBy("machine_id"))
    current = rows.withColumn("_newest", newest).where(F.col("run_id") == F.col("_newest"))
    return current.select("machine_id", "run_id", "forecast_date", "oee")


def check_days(days: int) -> int:
    if isinstance(days, bool) or not isinstance(days, int) or not 1 <= days <= MAX_DAYS:
        raise ValueError(f"days must be an integer from 1 to {MAX_DAYS}, got {days!r}")
    return days


def forecast_head(current: DataFrame, days: int = MAX_DAYS) -> DataFrame:
    """The ``days`` earliest dates of each series, with a 1-based rank.

    ``row_number() <= days`` is planned as a per-group limit before the shuffle.
    """
    check_days(days)
    w = Window.partitionBy("machine_id").orderBy("forecast_date")
    return (
        current.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= days)
        .select("machine_id", "rank", "forecast_date", "oee")
    )


def _entries(df: DataFrame):
    return F.sort_array(
        F.collect_list(
            F.struct(
                F.date_format("forecast_date", "yyyy-MM-dd").alias("date"),
                F.col("oee").alias("oee"),
            )
        )
    )


def forecast_json(head: DataFrame) -> DataFrame:
    """One JSON document per series: {"forecast": [{"date", "oee"}, ...]} by date."""
    return head.groupBy("machine_id").agg(
        F.to_json(F.struct(_entries(head).alias("forecast"))).alias("forecast")
    )


def serve_forecast(current: DataFrame, days: int = MAX_DAYS) -> DataFrame:
    """One row: the plant series' earliest ``days`` dates as JSON, and their count.

    A global aggregation always yields one row, so no forecast gives an empty list.
    """
    head = forecast_head(current.where(F.col("machine_id").isNull()), days)
    return head.agg(
        F.to_json(F.struct(_entries(head).alias("forecast"))).alias("forecast"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
    )


def answer_requests(current: DataFrame, requests: DataFrame) -> DataFrame:
    """Answers requests (machine_id, days) from a stored current forecast.

    Each gets a status, the number of entries and the series' earliest ``days`` dates as
    JSON. A null machine_id asks for the plant. Days outside 1 to 60 give status 400 and no
    forecast; a series without a forecast gives an empty list.
    """
    series = current.groupBy(F.col("machine_id").alias("series")).agg(_entries(current).alias("entries"))
    none = F.array().cast("array<struct<date: string, oee: double>>")
    good = F.col("days").between(1, MAX_DAYS)
    asked = requests.join(series, F.col("machine_id").eqNullSafe(F.col("series")), "left").withColumn(
        "chosen", F.when(good, F.slice(F.coalesce("entries", none), F.lit(1), F.col("days")))
    )
    return asked.select(
        "machine_id",
        "days",
        F.when(good, 200).otherwise(400).alias("status"),
        F.when(good, F.size("chosen")).alias("n_days"),
        F.when(good, F.to_json(F.struct(F.col("chosen").alias("forecast")))).alias("forecast"),
    )


def forecast_revisions(runs: DataFrame, history: DataFrame) -> DataFrame:
    """How each (series, date) forecast moved across committed runs."""
    rows = committed_history(runs, history)
    return rows.groupBy("machine_id", "forecast_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min_by("oee", "run_id").alias("first_oee"),
        F.max_by("oee", "run_id").alias("last_oee"),
        (F.max("oee") - F.min("oee")).alias("spread"),
    )


def forecast_vs_actual(runs: DataFrame, history: DataFrame, actuals: DataFrame) -> DataFrame:
    """Published forecasts next to the OEE that happened, by lead time in days.

    ``actuals`` holds (machine_id, day, oee), machine_id NULL for the plant series.
    """
    rows = committed_history(runs, history)
    made = runs.groupBy("run_id").agg(F.to_date(F.min("created_at")).alias("_made"))
    actual = actuals.where(F.col("oee").isNotNull()).select(
        F.col("machine_id").alias("_m"), F.col("day").alias("_d"), F.col("oee").alias("actual_oee")
    )
    joined = rows.join(made, "run_id").join(
        actual,
        F.col("machine_id").eqNullSafe(F.col("_m")) & (F.col("forecast_date") == F.col("_d")),
        "inner",
    )
    return joined.select(
        "run_id",
        "machine_id",
        "forecast_date",
        F.datediff("forecast_date", "_made").cast("int").alias("lead_days"),
        F.col("oee").alias("forecast_oee"),
        "actual_oee",
        F.abs(F.col("oee") - F.col("actual_oee")).alias("abs_error"),
    )


def orphan_forecast_rows(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Runs with a publishing fault: uncommitted, empty, or duplicated rows."""
    per_date = history.groupBy("run_id", "machine_id", "forecast_date").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_run = per_date.groupBy("run_id").agg(
        F.sum("_n").alias("rows"), (F.max("_n") > 1).alias("_dup")
    )
    committed = runs.select("run_id").distinct().withColumn("_committed", F.lit(True))
    joined = per_run.join(committed, "run_id", "full_outer")
    status = (
        F.when(F.col("_committed").isNull(), F.lit("uncommitted"))
        .when(F.col("rows").isNull(), F.lit("empty"))
        .when(F.col("_dup"), F.lit("duplicated"))
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("run_id", "status", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    )


def forecast_error_by_lead(compared: DataFrame) -> DataFrame:
    """Per series and lead time: forecasts compared, mean absolute error and mean bias.

    ``compared`` is the output of ``forecast_vs_actual``.
    """
    return compared.groupBy("machine_id", "lead_days").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg("abs_error").alias("mae"),
        F.avg(F.col("forecast_oee") - F.col("actual_oee")).alias("bias"),
    )


def forecast_bands(runs: DataFrame, current: DataFrame, compared: DataFrame) -> DataFrame:
    """Each current forecast with bounds from the errors of the series' earlier forecasts.

    ``current`` is the output of ``current_forecast``, ``compared`` that of
    ``forecast_vs_actual``. Errors count by lead week; a week without any takes those of the
    latest earlier week that has some. ``low`` and ``high`` add the errors' 10th and 90th
    percentile to the forecast, and are null where there are no errors.
    """
    series = current.groupBy("machine_id").agg(F.max("run_id").alias("_run"))
    series = series.withColumnRenamed("machine_id", "_series")
    week = F.floor(F.col("lead_days") / 7)
    past = compared.join(series, F.col("machine_id").eqNullSafe(F.col("_series")) & (F.col("run_id") < F.col("_run")))
    by_week = past.groupBy("_series", week.alias("week")).agg(
        F.count("*").alias("n"), F.percentile(F.col("actual_oee") - F.col("forecast_oee"), [0.1, 0.9]).alias("off")
    )
    # one entry for each week of lead time
    weeks = by_week.groupBy("_series").agg(F.sort_array(F.collect_list(F.struct("week", "n", "off"))).alias("weeks"))
    made = runs.groupBy("run_id").agg(F.to_date(F.min("created_at")).alias("_made"))
    rows = current.join(made, "run_id").withColumn("lead_days", F.datediff("forecast_date", "_made").cast("int"))
    rows = rows.join(weeks, F.col("machine_id").eqNullSafe(F.col("_series")), "left").withColumn("_week", week)
    used = F.element_at(F.filter("weeks", lambda w: w["week"] <= F.col("_week")), -1)
    rows = rows.withColumn("_used", F.when(F.exists("weeks", lambda w: w["week"] <= F.col("_week")), used))
    return rows.select(
        "machine_id",
        "forecast_date",
        "lead_days",
        "oee",
        F.coalesce("_used.n", F.lit(0)).alias("n_errors"),
        (F.col("oee") + F.col("_used.off")[0]).alias("low"),
        (F.col("oee") + F.col("_used.off")[1]).alias("high"),
    )
