"""The stored wide signal history, partitioned by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.functions.timecols import month_label, months_between
from plantcast.operators.readings import between_days
from plantcast.sources.versions import VersionedTable


class EmptyOverwriteError(RuntimeError):
    """Raised instead of replacing stored history with an empty result."""


def signal_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, ["month"])


def _refuse_empty(written: DataFrame) -> None:
    if written.isEmpty():
        raise EmptyOverwriteError("the new signal table has no rows; the stored history was left unchanged")


def read_signals(spark: SparkSession, path: str) -> DataFrame:
    """The stored history as it is now: machine columns, time, month, then the states."""
    stored = signal_table(spark, path).read()
    head = [c for c in stored.columns if c in ("machine_id", "machine_name", "event_time")]
    return stored.select(*head, "month", *[c for c in stored.columns if c not in (*head, "month")])


def write_signals(wide: DataFrame, path: str) -> DataFrame:
    """Replace the stored history with ``wide``, partitioned by month; refuse empty.

    Readers see the old or the new history at every moment, and a failed or empty write
    leaves the old one.
    """
    staged = wide.withColumn("month", month_label("event_time"))
    signal_table(wide.sparkSession, path).write(staged, whole=True, check=_refuse_empty)
    return read_signals(wide.sparkSession, path)


def merge_pull(pull: DataFrame, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Replaces what the stored history holds from ``start`` to ``end`` by a pull's values.

    ``pull`` has machine_id, event_time and the history's state columns. A machine and
    state with any pulled value in the window has exactly its pulled values there; others
    keep their stored ones, so an empty pull changes nothing. Only the window's months are
    written, as one new version, and the old ones stay readable until it is complete.
    """
    spark = pull.sparkSession
    head = ["machine_id", "event_time"]
    history = read_signals(spark, path)
    states = [c for c in history.columns if c not in (*head, "month")]
    pulled = between_days(pull, start, end).select(*head, *states)
    if pulled.isEmpty():
        return history
    answered = pulled.groupBy(F.col("machine_id").alias("asked")).agg(
        *[(F.count(s) > 0).alias(f"has_{i}") for i, s in enumerate(states)]
    )
    touched = history.where(F.col("month").between(start.strftime("%Y-%m"), end.strftime("%Y-%m")))
    last = F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz")
    inside = (F.col("event_time") >= F.lit(start).cast("timestamp_ntz")) & (F.col("event_time") < last)
    kept = touched.join(answered, F.col("machine_id").eqNullSafe(F.col("asked")), "left").select(
        *head, *[F.when(~(inside & F.coalesce(f"has_{i}", F.lit(False))), F.col(s)).alias(s) for i, s in enumerate(states)]
    )
    # a second's state has a kept or a pulled value, never both
    merged = kept.unionByName(pulled).groupBy(*head).agg(*[F.max(s).alias(s) for s in states])
    merged = merged.where(F.coalesce(*states).isNotNull()).withColumn("month", month_label("event_time"))
    signal_table(spark, path).write(merged, emptied=[f"month={m}" for m in months_between(start, end)])
    return read_signals(spark, path)
