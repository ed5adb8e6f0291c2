"""Row-based window features, completeness, the chronological split and seeds.

Lags and rolling frames count rows, not calendar days: absent days are not filled. A
rolling value needs a full frame of non-missing values, so one missing value blanks its
own row and the next ``n - 1``. All window expressions of one call share one window
spec, so Spark sorts each series once.

Feature tables need lags and rolling values of many columns. ``series_features`` lets
Spark gather each series and works them out with numpy, since window expressions add up
every frame of every row again, in generated code too large for the JVM to compile.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantcast.session import ship_by_value

LAGS = (1, 7, 14, 30, 60)
WINDOWS = (7, 14, 30, 60)


def series_window(keys: Sequence[str], order: str = "day"):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(order)


def lag_columns(column: str, keys: Sequence[str], lags: Sequence[int] = LAGS) -> dict[str, Column]:
    w = series_window(keys)
    return {f"{column}_lag_{k}": F.lag(column, k).over(w) for k in lags}


def rolling_columns(
    column: str,
    keys: Sequence[str],
    windows: Sequence[int] = WINDOWS,
    stats: Sequence[str] = ("mean", "std"),
) -> dict[str, Column]:
    """``<c>_mean_<n>`` and ``<c>_std_<n>`` over the current row and the n - 1 before it."""
    w = series_window(keys)
    out: dict[str, Column] = {}
    for n in windows:
        frame = w.rowsBetween(1 - n, 0)
        full = F.count(column).over(frame) == F.lit(n)
        for stat in stats:
            if stat == "mean":
                out[f"{column}_mean_{n}"] = F.when(full, F.avg(column).over(frame))
            elif stat == "std":
                out[f"{column}_std_{n}"] = F.when(full, F.stddev_samp(column).over(frame))
            else:
                raise ValueError(f"unknown rolling statistic {stat!r}")
    return out


def lag_features(
    daily: DataFrame, keys: Sequence[str], column: str = "oee", lags: Sequence[int] = LAGS
) -> DataFrame:
    return daily.select(*keys, "day", column).withColumns(lag_columns(column, keys, lags))


def rolling_mean(
    daily: DataFrame, keys: Sequence[str], column: str = "oee", windows: Sequence[int] = WINDOWS
) -> DataFrame:
    cols = rolling_columns(column, keys, windows, stats=("mean",))
    return daily.select(*keys, "day", *[c.alias(n) for n, c in cols.items()])


def rolling_std(
    daily: DataFrame, keys: Sequence[str], column: str = "oee", windows: Sequence[int] = WINDOWS
) -> DataFrame:
    cols = rolling_columns(column, keys, windows, stats=("std",))
    return daily.select(*keys, "day", *[c.alias(n) for n, c in cols.items()])


def feature_names(column: str, lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS) -> list[str]:
    return [f"{column}_lag_{k}" for k in lags] + [f"{column}_{s}_{n}" for n in windows for s in ("mean", "std")]


def rolling_moments(values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample deviation of every ``n`` successive rows, column by column.

    Frames are added up in row order, as Spark's ``avg`` and ``stddev_samp`` do it.
    """
    frames = len(values) - n + 1
    total, centre, squares = (np.zeros((frames, values.shape[1])) for _ in range(3))
    for k in range(n):
        x = values[k : k + frames]
        total += x
        off = x - centre
        step = off / (k + 1.0)
        centre += step
        squares += off * (off - step)
    return total / n, np.sqrt(squares / (n - 1.0))


def series_features(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """``df`` with the lags, rolling means and rolling deviations of several columns.

    The same values as ``lag_columns`` and ``rolling_columns`` give.
    """
    ship_by_value()
    columns = list(columns)
    added = [name for c in columns for name in feature_names(c, lags, windows)]
    schema = T.StructType([*df.schema.fields, *[T.StructField(name, T.DoubleType()) for name in added]])

    def run(series: pa.Table) -> pa.Table:
        series = series.sort_by("day").combine_chunks()
        rows = series.num_rows
        known = np.column_stack([series[c].is_valid().to_numpy() for c in columns])
        values = np.column_stack([series[c].fill_null(0.0).to_numpy() for c in columns])
        found = {}

        def add(kind: str, start: int, new: np.ndarray, valid: np.ndarray) -> None:
            """New values from row ``start`` on, and none before it."""
            for i, c in enumerate(columns):
                padded, missing = np.zeros(rows), np.ones(rows, dtype=bool)
                padded[start:], missing[start:] = new[:, i], ~valid[:, i]
                found[f"{c}_{kind}"] = pa.array(padded, mask=missing)

        for k in lags:
            kept = max(rows - k, 0)
            add(f"lag_{k}", rows - kept, values[:kept], known[:kept])
        count = np.vstack([np.zeros((1, len(columns)), dtype=int), known.cumsum(axis=0)])
        for n in windows:
            if rows < n:
                start, mean, std, full = rows, values[:0], values[:0], known[:0]
            else:
                with np.errstate(all="ignore"):  # infinite hours stay infinite
                    start, (mean, std) = n - 1, rolling_moments(values, n)
                full = count[n:] - count[:-n] == n
            add(f"mean_{n}", start, mean, full)
            add(f"std_{n}", start, std, full)
        return pa.table([*series.columns, *[found[name] for name in added]], names=[*series.column_names, *added])

    return df.groupBy(*keys).applyInArrow(run, schema)


def target_window_features(
    daily: DataFrame,
    keys: Sequence[str],
    column: str = "oee",
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Lags, then per window its mean and std, of one column; ``also`` is kept."""
    return series_features(daily.select(*keys, "day", column, *also), keys, [column], lags, windows)


def derived_target_columns(
    column: str = "oee", lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> list[str]:
    return feature_names(column, lags, windows)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise a clear error when a DataFrame has no rows."""
    if df.isEmpty():
        raise ValueError(
            f"no complete rows remain for {what}: every row misses the target or a lag or "
            "rolling feature (each series needs more than 60 rows after its last missing value)"
        )
    return df


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def chronological_split(
    df: DataFrame,
    keys: Sequence[str],
    test_size: float = 0.2,
    order: str = "day",
    until: dt.date | None = None,
) -> DataFrame:
    """Adds ``row_number`` and ``split``: the first floor(n * (1 - test_size)) rows train.

    ``n`` is the series' row count; the fraction is computed in Python, as the double
    the split rule uses. Rows after the day ``until`` are not counted and are marked
    ``later``.
    """
    if not 0.0 <= test_size <= 1.0:
        raise ValueError("test_size must lie in [0, 1]")
    w = series_window(keys, order)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    train_share = F.lit(float(1.0 - test_size))
    later = F.lit(False) if until is None else F.col(order) > F.lit(until)
    return (
        df.withColumn("row_number", F.row_number().over(w).cast("int"))
        .withColumn("_n", F.count_if(~later).over(whole))
        .withColumn(
            "split",
            F.when(later, F.lit("later"))
            .when(F.col("row_number") <= F.floor(F.col("_n") * train_share), F.lit("train"))
            .otherwise(F.lit("test")),
        )
        .drop("_n")
    )


def latest_rows(df: DataFrame, keys: Sequence[str], order: str = "day") -> DataFrame:
    """The row with the latest ``order`` per series, plus ``rows`` = the series' count.

    A single aggregation: ``max_by`` of the whole row as a struct.
    """
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col(order)).alias("_last"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others], "rows")


def future_dates(seeds: DataFrame, keys: Sequence[str], horizon: int = 60, day_col: str = "day"):
    """``horizon`` consecutive dates after each series' last day, with a 1-based step."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    return seeds.select(
        *keys,
        F.col(day_col).alias("_last_day"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    ).select(
        *keys,
        F.col("step").cast("int").alias("step"),
        F.date_add(F.col("_last_day"), F.col("step")).alias("forecast_date"),
    )
