"""Explicit schemas of the stored tables.

Times carry no zone, so every timestamp is ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MACHINES = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("machine_name", T.StringType()),
    ]
)

TAGS = T.StructType(
    [
        T.StructField("tag_id", T.StringType()),
        T.StructField("tag_name", T.StringType()),
        T.StructField("tag_pos", T.IntegerType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("tag_id", T.StringType()),
        T.StructField("signal", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

STATE_READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("tag_name", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("value_ms", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

HOLIDAYS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("label", T.StringType()),
    ]
)

FORECAST_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

FORECAST_HISTORY = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("oee", T.DoubleType()),
    ]
)

CLEAN_READINGS = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("tag_name", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("value_ms", T.DoubleType()),
        T.StructField("seq", T.LongType()),
    ]
)

FIXED_TABLES = {
    "machines": MACHINES,
    "tags": TAGS,
    "responses": RESPONSES,
    "state_readings": STATE_READINGS,
    "holidays": HOLIDAYS,
    "forecast_runs": FORECAST_RUNS,
    "forecast_history": FORECAST_HISTORY,
}


def sheet_schema(tag_names: list[str]) -> T.StructType:
    """Schema of the wide state sheet: name, time, then one double per catalog state."""
    fields = [
        T.StructField("machine_name", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
    ]
    fields += [T.StructField(name, T.DoubleType()) for name in tag_names]
    return T.StructType(fields)
