"""Time buckets, OEE and the daily tables.

OEE = (operating / planned) * (productive / operating) * factor. The terms are not
cancelled: a day with no operating time has unknown OEE, not zero. ``try_divide``
returns NULL for a zero divisor, which is exactly that rule, and does not throw under
ANSI mode.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.timecols import month_label, weekday_monday_zero
from plantcast.states import DEFAULT_BUCKETS, FAILURE_STATES, MS_PER_HOUR, StateBuckets


def oee_expr(productive: Column, operating: Column, planned: Column, factor: float) -> Column:
    """(operating / planned) * (productive / operating) * factor, NULL on a zero divisor."""
    return F.try_divide(operating, planned) * F.try_divide(productive, operating) * F.lit(factor)


def bucket_sum(columns: Sequence[str], available: Sequence[str]) -> Column:
    """Sum of the bucket's state columns; absent states count 0."""
    terms = [F.coalesce(F.col(c), F.lit(0.0)) for c in columns if c in available]
    if not terms:
        return F.lit(0.0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def with_buckets_and_oee(
    df: DataFrame, buckets: StateBuckets = DEFAULT_BUCKETS, target: str = "oee"
) -> DataFrame:
    """Adds productive, operating and planned hours and OEE from per-state hour columns."""
    cols = df.columns
    productive = bucket_sum(buckets.productive, cols)
    operating = bucket_sum(buckets.operating, cols)
    planned = bucket_sum(buckets.planned, cols)
    return (
        df.withColumn("productive_hours", productive)
        .withColumn("operating_hours", operating)
        .withColumn("planned_hours", planned)
        .withColumn(
            target,
            oee_expr(
                F.col("productive_hours"),
                F.col("operating_hours"),
                F.col("planned_hours"),
                buckets.factor,
            ),
        )
    )


def daily_state_hours(
    clean: DataFrame, keys: Sequence[str], state_names: Sequence[str]
) -> DataFrame:
    """Per (keys, day): hours in each catalog state, 0 when the state has no reading.

    Milliseconds are summed first and divided once. One hash aggregate with one
    conditional sum per state; partial aggregation shrinks the data to
    keys x day x partition before the shuffle.
    """
    aggs = [
        (
            F.coalesce(
                F.sum(F.when(F.col("tag_name") == F.lit(name), F.col("value_ms"))), F.lit(0.0)
            )
            / F.lit(MS_PER_HOUR)
        ).alias(name)
        for name in state_names
    ]
    return clean.withColumn("day", F.to_date("event_time")).groupBy(*keys, "day").agg(*aggs)


def daily_oee(
    clean: DataFrame,
    keys: Sequence[str] = (),
    buckets: StateBuckets = DEFAULT_BUCKETS,
) -> DataFrame:
    """Per (keys, day) with at least one clean reading: bucket hours and OEE.

    Only the bucket sums are aggregated (three conditional sums), so other catalog
    states make a day appear without entering the formula. A ``day`` column is used if
    the readings have one.
    """
    hour = F.lit(MS_PER_HOUR)

    def bucket(states: Sequence[str]) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("tag_name").isin(list(states)), F.col("value_ms"))), F.lit(0.0)
        ) / hour

    keys = list(keys)
    dated = clean if "day" in clean.columns else clean.withColumn("day", F.to_date("event_time"))
    out = (
        dated.groupBy(*keys, "day")
        .agg(
            bucket(buckets.productive).alias("productive_hours"),
            bucket(buckets.operating).alias("operating_hours"),
            bucket(buckets.planned).alias("planned_hours"),
        )
    )
    return out.select(
        *keys,
        "day",
        "productive_hours",
        "operating_hours",
        "planned_hours",
        oee_expr(
            F.col("productive_hours"),
            F.col("operating_hours"),
            F.col("planned_hours"),
            buckets.factor,
        ).alias("oee"),
    )


def plant_from_fleet(fleet_daily: DataFrame, buckets: StateBuckets = DEFAULT_BUCKETS):
    """Plant daily hours and OEE from per-machine daily rows (sums over machines).

    Lets one pass over the readings serve both the fleet and the plant series.
    """
    out = fleet_daily.groupBy("day").agg(
        F.sum("productive_hours").alias("productive_hours"),
        F.sum("operating_hours").alias("operating_hours"),
        F.sum("planned_hours").alias("planned_hours"),
    )
    return out.withColumn(
        "oee",
        oee_expr(
            F.col("productive_hours"),
            F.col("operating_hours"),
            F.col("planned_hours"),
            buckets.factor,
        ),
    )


def daily_rollup(
    sheet: DataFrame,
    state_names: Sequence[str],
    keys: Sequence[str] = (),
    buckets: StateBuckets = DEFAULT_BUCKETS,
) -> DataFrame:
    """Sum the wide sheet to one row per (keys, day); null and NaN cells count 0."""
    aggs = [
        F.coalesce(F.sum(F.nanvl(F.col(c), F.lit(None).cast("double"))), F.lit(0.0)).alias(c)
        for c in state_names
    ]
    summed = (
        sheet.withColumn("day", F.to_date("event_time")).groupBy(*keys, "day").agg(*aggs)
    )
    with_oee = with_buckets_and_oee(summed, buckets)
    return with_oee.select(*keys, "day", *state_names, "oee")


def add_oee_to_state_hours(
    hours: DataFrame,
    keys: Sequence[str],
    state_names: Sequence[str],
    buckets: StateBuckets = DEFAULT_BUCKETS,
) -> DataFrame:
    """Adds OEE to per-state daily hours and keeps keys, day, states, oee."""
    return with_buckets_and_oee(hours, buckets).select(*keys, "day", *state_names, "oee")


def monthly_oee(daily: DataFrame, keys: Sequence[str], buckets: StateBuckets = DEFAULT_BUCKETS):
    """Per (keys, month): days and summed bucket hours, OEE of the sums."""
    keys = list(keys)
    out = (
        daily.withColumn("month", month_label("day"))
        .groupBy(*keys, "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("productive_hours").alias("productive_hours"),
            F.sum("operating_hours").alias("operating_hours"),
            F.sum("planned_hours").alias("planned_hours"),
        )
    )
    return out.withColumn(
        "oee",
        oee_expr(
            F.col("productive_hours"),
            F.col("operating_hours"),
            F.col("planned_hours"),
            buckets.factor,
        ),
    )


def oee_summary(daily: DataFrame, group: Column, name: str) -> DataFrame:
    """days, days with OEE, and mean of non-null OEE per value of a grouping column."""
    return (
        daily.withColumn(name, group)
        .groupBy(name)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count("oee").alias("days_with_oee"),
            F.avg("oee").alias("mean_oee"),
        )
    )


def weekday_oee_profile(daily: DataFrame) -> DataFrame:
    return oee_summary(daily, weekday_monday_zero("day").cast("int"), "weekday")


def holiday_oee_compare(daily: DataFrame, days_off: DataFrame) -> DataFrame:
    """OEE summary of days off (holiday = 1) against other days (holiday = 0).

    The days-off table is reduced to distinct days before the join, so repeated
    entries never repeat a daily row.
    """
    off = days_off.select("day").distinct().withColumn("is_off", F.lit(1))
    flagged = daily.join(off, "day", "left")
    return oee_summary(flagged, F.coalesce(F.col("is_off"), F.lit(0)).cast("int"), "holiday")


def state_hours_by_machine(clean: DataFrame) -> DataFrame:
    """Hours and readings per (machine, state) and the state's share of the machine."""
    per_state = clean.groupBy("machine_id", "tag_name").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.sum("value_ms") / F.lit(MS_PER_HOUR)).alias("hours"),
    )
    total = Window.partitionBy("machine_id")
    return per_state.withColumn(
        "share", F.try_divide(F.col("hours"), F.sum("hours").over(total))
    )


def downtime_top_machines(
    clean: DataFrame,
    machines: DataFrame,
    top: int = 10,
    failure_states: Sequence[str] = FAILURE_STATES,
) -> DataFrame:
    """The ``top`` machines by failure downtime, ties by machine id; a top-k report."""
    down = (
        clean.where(F.col("tag_name").isin(list(failure_states)))
        .groupBy("machine_id")
        .agg((F.sum("value_ms") / F.lit(MS_PER_HOUR)).alias("downtime_hours"))
    )
    ranked = down.orderBy(F.col("downtime_hours").desc(), F.col("machine_id").asc()).limit(top)
    names = machines.select("machine_id", "machine_name").dropDuplicates(["machine_id"])
    order = Window.orderBy(F.col("downtime_hours").desc(), F.col("machine_id").asc())
    return (
        ranked.join(names, "machine_id", "left")
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .select("rank", "machine_id", "machine_name", "downtime_hours")
    )


def oee_loss_breakdown(daily: DataFrame, keys: Sequence[str], buckets: StateBuckets = DEFAULT_BUCKETS):
    """Per (keys, month): planned time split into availability loss, performance loss and
    productive time, with the availability and performance ratios behind OEE."""
    monthly = monthly_oee(daily, keys, buckets)
    return monthly.select(
        *keys,
        "month",
        "days",
        "planned_hours",
        (F.col("planned_hours") - F.col("operating_hours")).alias("availability_loss_hours"),
        (F.col("operating_hours") - F.col("productive_hours")).alias("performance_loss_hours"),
        "productive_hours",
        F.try_divide(F.col("operating_hours"), F.col("planned_hours")).alias("availability"),
        F.try_divide(F.col("productive_hours"), F.col("operating_hours")).alias("performance"),
        "oee",
    )


def hourly_state_profile(clean: DataFrame) -> DataFrame:
    """Per (state, hour of day): readings, hours, and the hour's share of the state's hours."""
    per_hour = clean.groupBy("tag_name", F.hour("event_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        (F.sum("value_ms") / F.lit(MS_PER_HOUR)).alias("hours"),
    )
    total = Window.partitionBy("tag_name")
    return per_hour.withColumn("share", F.try_divide(F.col("hours"), F.sum("hours").over(total)))


def oee_period_comparison(
    clean: DataFrame,
    start: dt.date,
    keys: Sequence[str] = ("machine_id",),
    buckets: StateBuckets = DEFAULT_BUCKETS,
) -> DataFrame:
    """Per series, planned hours and OEE from ``start`` on, those before it, and the change.

    Each side's OEE follows from its summed hours. A side without readings has 0 hours and
    unknown OEE.
    """
    chosen = F.col("event_time") >= F.lit(start).cast("timestamp_ntz")

    def hours(inside: Column, states: Sequence[str]) -> Column:
        counted = F.when(inside & F.col("tag_name").isin(list(states)), F.col("value_ms"))
        return F.coalesce(F.sum(counted), F.lit(0.0)) / F.lit(MS_PER_HOUR)

    sides = {"": chosen, "previous_": ~chosen}
    groups = {"productive": buckets.productive, "operating": buckets.operating, "planned": buckets.planned}
    sums = [hours(i, states).alias(f"{side}{g}_hours") for side, i in sides.items() for g, states in groups.items()]
    total = clean.groupBy(*keys).agg(*sums)
    for side in sides:
        parts = [F.col(f"{side}{g}_hours") for g in groups]
        total = total.withColumn(f"{side}oee", oee_expr(*parts, buckets.factor))
    return total.select(
        *keys,
        "planned_hours",
        "oee",
        "previous_planned_hours",
        "previous_oee",
        (F.col("oee") - F.col("previous_oee")).alias("change"),
    )
