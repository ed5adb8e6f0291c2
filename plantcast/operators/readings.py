"""Cleaning and profiling of landed state readings.

A landed reading is (seq, machine, state name, time, milliseconds). Replayed files repeat
rows with the same ``seq``; corrections arrive later with a larger ``seq`` for the same
machine, second and state. Every operator here is order-independent: the result does not
depend on how rows are split into files, batches or partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.functions.timecols import truncate_to_second
from plantcast.states import MS_PER_HOUR

# Readings that one task sorts in memory, at some 150 bytes each.
READINGS_PER_PARTITION = 1_000_000


def catalog_readings(readings: DataFrame, state_names: Sequence[str]) -> DataFrame:
    """Rows whose state is a catalog name (exact match) and whose value is present.

    The catalog list becomes an ``IN`` filter, which the Parquet scan takes as a
    pushed-down predicate.
    """
    return readings.where(
        F.col("tag_name").isin(list(state_names)) & F.col("value_ms").isNotNull()
    )


def between_days(readings: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Readings of the days from ``start`` to ``end``, both included, however late they landed.

    Without a start or an end, the window is open there. A correction has the second of the
    reading it replaces, so the filter may come before ``last_reading_wins``; there it
    reaches the scan.
    """
    if start is not None:
        readings = readings.where(F.col("event_time") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        readings = readings.where(F.col("event_time") < F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz"))
    return readings


def last_reading_wins(readings: DataFrame, state_names: Sequence[str], also: Sequence[str] = ()) -> DataFrame:
    """One clean reading per (machine, state, second): the value with the largest ``seq``.

    Exact replays share a ``seq`` and agree, so ``max_by`` is deterministic. The
    aggregation buffer is fixed-width, so Spark plans a hash aggregate with map-side
    partial aggregation. ``also`` names further columns to keep, which must follow from
    the machine and second; readings that lie together by them need no further shuffle.
    """
    return (
        catalog_readings(readings, state_names)
        .select(
            *also,
            "machine_id",
            "tag_name",
            truncate_to_second("event_time").alias("event_time"),
            "value_ms",
            "seq",
        )
        .groupBy(*also, "machine_id", "tag_name", "event_time")
        .agg(
            F.max_by("value_ms", "seq").alias("value_ms"),
            F.max("seq").alias("seq"),
        )
    )


def label_readings(clean: DataFrame, machines: DataFrame, tags: DataFrame) -> DataFrame:
    """Clean readings with machine name, catalog tag id and position, values in hours."""
    names = machines.select("machine_id", "machine_name").where(F.col("machine_id").isNotNull())
    catalog = tags.select("tag_name", "tag_id", "tag_pos")
    return (
        clean.join(names, "machine_id", "left")
        .join(catalog, "tag_name", "inner")
        .select(
            "machine_id",
            "machine_name",
            "tag_id",
            "tag_name",
            "tag_pos",
            "event_time",
            (F.col("value_ms") / F.lit(MS_PER_HOUR)).alias("hours"),
        )
    )


def gather(readings: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Readings of equal keys in one partition each, of about ``READINGS_PER_PARTITION`` at most.

    The session's number of shuffle partitions is fixed, so with it alone a task's memory
    would grow with the history.
    """
    needed = -(-rows // READINGS_PER_PARTITION)
    if needed > int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return readings.repartition(needed, *keys)
    return readings.repartition(*keys)


def pivot_signals(readings: DataFrame, state_names: Sequence[str]) -> DataFrame:
    """Wide table: one row per (machine, second), one hours column per catalog state.

    De-duplication and pivot run as one aggregation: for each state, the largest
    (``seq``, value) of that state's rows has the value received last. A state with no
    readings still gets its (all-null) column, in catalog order.

    Readings are shuffled as they are and aggregated in key order. A hash aggregate would
    hold two numbers per state for every second of a task's input.
    """
    keys = ["machine_id", "event_time"]
    landed = catalog_readings(readings, state_names).select(
        "machine_id",
        truncate_to_second("event_time").alias("event_time"),
        "tag_name",
        F.when(F.col("seq").isNotNull(), F.struct("seq", "value_ms")).alias("landed"),
    )
    aggs = [
        (F.max(F.when(F.col("tag_name") == F.lit(name), F.col("landed")))["value_ms"] / F.lit(MS_PER_HOUR)).alias(name)
        for name in state_names
    ]
    return gather(landed, keys, readings.count()).groupBy(*keys).agg(*aggs)


def distinct_landed(readings: DataFrame) -> DataFrame:
    """One row per ``seq``: replayed copies of a landed row are the same row."""
    return readings.dropDuplicates(["seq"])


def reading_duplicates_report(readings: DataFrame, state_names: Sequence[str]) -> DataFrame:
    """Per machine: all rows, replayed rows, superseded candidates and kept clean rows.

    Copies of a row agree in every field, so rows are counted as they are, then per machine,
    state and second, where one clean row is kept, and then per machine.
    """
    fields = ["machine_id", "tag_name", "event_time"]
    landed = readings.groupBy("seq", *fields, "value_ms").agg(F.count("*").alias("copies"))
    candidate = F.col("tag_name").isin(list(state_names)) & F.col("value_ms").isNotNull()
    per_second = landed.groupBy("machine_id", "tag_name", truncate_to_second("event_time").alias("second")).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("landed"), F.count_if(candidate).alias("candidates")
    )
    counts = per_second.groupBy("machine_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("landed").alias("landed"),
        F.sum("candidates").alias("candidates"),
        F.count_if(F.col("candidates") > 0).alias("kept_rows"),
    )
    return counts.select(
        "machine_id",
        "rows",
        (F.col("rows") - F.col("landed")).alias("replayed_rows"),
        (F.col("candidates") - F.col("kept_rows")).alias("superseded_rows"),
        "kept_rows",
    )


def reading_value_outliers(readings: DataFrame) -> DataFrame:
    """Per (machine, state as written): missing, negative and longer-than-an-hour values."""
    hour = F.lit(MS_PER_HOUR)
    odd = F.col("value_ms").isNull() | (F.col("value_ms") < 0) | (F.col("value_ms") > hour)
    # Copies share a seq and agree, so filtering before de-duplication is exact and
    # only the few odd rows are shuffled.
    return (
        distinct_landed(readings.where(odd))
        .groupBy("machine_id", "tag_name")
        .agg(
            F.count_if(F.col("value_ms").isNull()).alias("missing"),
            F.count_if(F.col("value_ms") < 0).alias("negative"),
            F.count_if(F.col("value_ms") > hour).alias("over_hour"),
        )
        .where((F.col("missing") + F.col("negative") + F.col("over_hour")) > 0)
    )


def unknown_tag_readings(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """State names that match no catalog name exactly, with the likely catalog name.

    ``trim`` only strips spaces, so surrounding tabs and newlines are removed with a
    white-space pattern before the inner runs are collapsed.
    """
    catalog = tags.select("tag_name").where(F.col("tag_name").isNotNull()).distinct()
    unknown = (
        distinct_landed(readings.join(catalog, "tag_name", "left_anti"))
        .groupBy("tag_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("machine_id").alias("machines"),
        )
    )
    key = F.regexp_replace(
        F.lower(F.regexp_replace(F.col("tag_name"), r"^\s+|\s+$", "")), r"\s+", "_"
    )
    suggestions = F.broadcast(catalog.select(F.col("tag_name").alias("suggested")))
    return (
        unknown.withColumn("name_key", key)
        .join(suggestions, F.col("name_key") == F.col("suggested"), "left")
        .select("tag_name", "rows", "machines", "suggested")
    )


def late_reading_report(readings: DataFrame) -> DataFrame:
    """Per landing batch: rows, rows more than one day late, worst lateness, oldest day."""
    lateness = F.datediff(F.to_date("landed_at"), F.to_date("event_time"))
    return (
        distinct_landed(readings)
        .withColumn("lateness_days", lateness)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lateness_days") > 1).alias("late_rows"),
            F.max("lateness_days").cast("int").alias("max_lateness_days"),
            F.min(F.to_date("event_time")).alias("oldest_event_day"),
        )
    )


def machine_name_collisions(machines: DataFrame) -> DataFrame:
    """Display names shared by different machines, ignoring case and surrounding space."""
    key = F.lower(F.regexp_replace(F.col("machine_name"), r"^\s+|\s+$", ""))
    return (
        machines.where(F.col("machine_name").isNotNull())
        .withColumn("name_key", key)
        .groupBy("name_key")
        .agg(
            F.count_distinct("machine_id").alias("machines"),
            F.count_distinct("machine_name").alias("variants"),
        )
        .where(F.col("machines") >= 2)
    )
