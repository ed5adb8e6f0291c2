"""How stored readings changed over time, and how they differ from the exported sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.timecols import truncate_to_second
from plantcast.operators.oee import oee_expr
from plantcast.operators.readings import catalog_readings
from plantcast.states import DEFAULT_BUCKETS, MS_PER_HOUR, StateBuckets

#: Milliseconds are summed as decimals, so that taking a value back leaves exactly zero.
EXACT = "decimal(28,6)"


def oee_version_history(
    readings: DataFrame, state_names: Sequence[str], buckets: StateBuckets = DEFAULT_BUCKETS
) -> DataFrame:
    """Each machine's daily OEE as it was known after every landing batch.

    A batch with any reading of a machine and day makes a version of it. Each reading
    adds the difference to the value that it replaces, and a version is the sum of all
    differences so far, so no batch is joined with the batches before it.
    """
    landed = (
        catalog_readings(readings, state_names)
        .groupBy("machine_id", "tag_name", truncate_to_second("event_time").alias("event_time"), "batch_id")
        .agg(F.max_by("value_ms", "seq").cast(EXACT).alias("value"), F.max("seq").alias("seq"))
    )
    earlier = (
        Window.partitionBy("machine_id", "tag_name", "event_time")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    known, known_seq = F.max_by("value", "seq").over(earlier), F.max("seq").over(earlier)
    wins = known_seq.isNull() | (F.col("seq") > known_seq)
    change = F.when(wins, F.col("value") - F.coalesce(known, F.lit(0)))
    changes = landed.withColumn("change", change.cast(EXACT))

    def summed(states: Sequence[str]) -> Column:
        return F.sum(F.when(F.col("tag_name").isin(list(states)), F.col("change")))

    groups = {
        "productive_hours": buckets.productive,
        "operating_hours": buckets.operating,
        "planned_hours": buckets.planned,
    }
    per_batch = changes.groupBy("machine_id", F.to_date("event_time").alias("day"), "batch_id").agg(
        *[summed(states).alias(name) for name, states in groups.items()]
    )
    by_batch = Window.partitionBy("machine_id", "day").orderBy("batch_id")
    hours = {
        name: F.coalesce(F.sum(name).over(by_batch), F.lit(0)).cast("double") / F.lit(MS_PER_HOUR)
        for name in groups
    }
    versions = per_batch.select(
        "machine_id",
        "day",
        "batch_id",
        F.row_number().over(by_batch).alias("version"),
        *[c.alias(name) for name, c in hours.items()],
    )
    return versions.withColumn("oee", oee_expr(*map(F.col, groups), buckets.factor))


def sheet_against_readings(sheet: DataFrame, clean: DataFrame, states: Sequence[str]) -> DataFrame:
    """Hours of each state per machine and day in the exported sheet and in clean readings.

    ``sheet`` holds machine_id, event_time and a column per state, in which null, NaN and
    0 mean "not present". A source without any row of a machine and day has null hours
    there. Differences under 0.0001 hours are rounding and count as 0.
    """
    day = F.to_date("event_time").alias("day")
    present = {s: F.when(~F.isnan(s) & (F.col(s) != 0), F.col(s)) for s in states}
    exported = sheet.groupBy("machine_id", day).agg(
        F.struct(*[F.sum(c).alias(s) for s, c in present.items()]).alias("sheet")
    )
    read = {s: F.when(F.col("tag_name") == s, F.col("value_ms")) for s in states}
    measured = clean.groupBy("machine_id", day).agg(
        F.struct(*[(F.sum(c) / F.lit(MS_PER_HOUR)).alias(s) for s, c in read.items()]).alias("readings")
    )
    # one row per machine and day from each source, brought together by an aggregate
    both = exported.unionByName(measured, allowMissingColumns=True).groupBy("machine_id", "day").agg(
        F.max("sheet").alias("sheet"), F.max("readings").alias("readings")
    )
    rows = F.array(
        *[F.struct(F.lit(s).alias("tag_name"), F.col("sheet")[s].alias("a"), F.col("readings")[s].alias("b")) for s in states]
    )
    long = both.select("machine_id", "day", "sheet", "readings", F.inline(rows)).where("a IS NOT NULL OR b IS NOT NULL")
    zero = F.lit(0.0)
    difference = F.coalesce("a", zero) - F.coalesce("b", zero)
    return long.select(
        "machine_id",
        "day",
        "tag_name",
        F.when(F.col("sheet").isNotNull(), F.coalesce("a", zero)).alias("sheet_hours"),
        F.when(F.col("readings").isNotNull(), F.coalesce("b", zero)).alias("reading_hours"),
        F.when(F.abs(difference) < 0.0001, zero).otherwise(difference).alias("diff_hours"),
    )
