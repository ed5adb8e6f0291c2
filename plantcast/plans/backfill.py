"""Recomputing a date window of a stored daily OEE table after corrections landed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.functions.timecols import month_label, months_between
from plantcast.operators.oee import daily_oee
from plantcast.operators.readings import between_days, last_reading_wins
from plantcast.sources.versions import VersionedTable
from plantcast.streaming.refresh import daily_schema, read_daily


def backfill_daily_oee(
    readings: DataFrame,
    state_names: Sequence[str],
    table: VersionedTable,
    start: dt.date,
    end: dt.date,
    keys: Sequence[str] = ("machine_id",),
) -> DataFrame:
    """Replaces the stored days from ``start`` to ``end`` by what all readings now give for them.

    Other days keep their stored values. Only the window's readings are scanned and only
    its months are written; readers see the old table until all new days are complete.
    """
    if start > end:
        raise ValueError(f"the window ends on {end}, before it starts on {start}")
    clean = last_reading_wins(between_days(readings, start, end), state_names)
    fresh = daily_oee(clean, keys).withColumn("month", month_label("day"))
    months = months_between(start, end)
    stored = table.read(daily_schema(keys)).where(F.col("month").isin(months))
    others = stored.where(~F.col("day").between(F.lit(start), F.lit(end)))
    table.write(others.unionByName(fresh), emptied=[f"month={m}" for m in months])
    return read_daily(table, keys)
