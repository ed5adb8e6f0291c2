"""Failure episodes per machine, for time-to-repair and time-between-failures reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.timecols import truncate_to_hour
from plantcast.states import DEFAULT_BUCKETS, FAILURE_STATES, MS_PER_HOUR


def failure_episodes(
    clean: DataFrame,
    failure_states: Sequence[str] = FAILURE_STATES,
    running_states: Sequence[str] = DEFAULT_BUCKETS.operating,
) -> DataFrame:
    """One row per longest unbroken run of failure hours of a machine.

    A failure hour is a clock hour whose failure states sum to more than 0; an hour
    without readings ends an episode. ``running_hours_before`` counts the running states
    since the previous episode and is null for a machine's first. Readings are summed per
    machine and hour first, so the windows hold at most 24 rows per machine and day.
    """

    def total(states: Sequence[str]) -> Column:
        value = F.when(F.col("tag_name").isin(list(states)), F.col("value_ms"))
        return F.coalesce(F.sum(value), F.lit(0.0))

    hourly = clean.groupBy("machine_id", truncate_to_hour("event_time").alias("hour")).agg(
        total(failure_states).alias("failure_ms"), total(running_states).alias("running_ms")
    )
    by_hour = Window.partitionBy("machine_id").orderBy("hour")
    failed, one_hour = F.col("failure_ms") > 0, F.expr("INTERVAL 1 HOUR")
    goes_on = F.lag(failed).over(by_hour) & (F.lag("hour").over(by_hour) + one_hour == F.col("hour"))
    begins = failed & ~F.coalesce(goes_on, F.lit(False))
    # hours after an episode carry its number up to the next one
    numbered = hourly.withColumn("begins", begins.cast("int")).withColumn(
        "episode", F.sum("begins").over(by_hour)
    )
    episodes = numbered.groupBy("machine_id", "episode").agg(
        F.min(F.when(failed, F.col("hour"))).alias("started_at"),
        (F.max(F.when(failed, F.col("hour"))) + one_hour).alias("ended_at"),
        F.count_if(failed).cast("int").alias("clock_hours"),
        (F.sum(F.when(failed, F.col("failure_ms"))) / F.lit(MS_PER_HOUR)).alias("failure_hours"),
        (F.coalesce(F.sum(F.when(~failed, F.col("running_ms"))), F.lit(0.0)) / F.lit(MS_PER_HOUR)).alias("running"),
    )
    before = F.lag("running").over(Window.partitionBy("machine_id").orderBy("episode"))
    return (
        episodes.withColumn("running_hours_before", F.when(F.col("episode") > 1, before))
        .where("episode > 0")
        .select(
            "machine_id", "started_at", "ended_at", "clock_hours", "failure_hours", "running_hours_before"
        )
    )
