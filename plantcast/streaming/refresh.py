"""Stream jobs over landing batches of state readings.

Landing batches are Parquet files in a folder, read with ``readStream`` and processed
with ``foreachBatch``; ``trigger(availableNow=True)`` processes what has landed and
stops, and the checkpoint lets the next run resume after the last committed batch.
No watermark is used: rows land up to 60 days after their event and none may be
dropped, so every step recomputes from stored data instead of holding state.

Each micro-batch is idempotent, so a replayed batch (after a restart, or a file
delivered twice) leaves the results as they were:

- raw rows are appended by event month; copies are equal in ``seq`` and count once;
- derived rows are recomputed from stored data for the keys the batch touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantcast import schemas
from plantcast.functions.timecols import month_label, truncate_to_second
from plantcast.operators.oee import daily_oee
from plantcast.operators.readings import between_days, catalog_readings, last_reading_wins
from plantcast.sources.versions import VersionedTable
from plantcast.streaming.merge import merge_latest, replace_keys

# Landing files per micro-batch: one new batch a day in steady state; a backlog is
# caught up in large micro-batches, since each micro-batch costs a few small jobs.
DEFAULT_FILES_PER_TRIGGER = 1000
# Hash buckets per month of the clean readings table; size it so one (month, bucket)
# partition holds about a file's worth of rows (about 1 GB) at the deployed volume.
DEDUP_BUCKETS = 4


def landing_stream(
    spark: SparkSession, landing_dir: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    return (
        spark.readStream.schema(schemas.STATE_READINGS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream job failed: {query.exception()}")


RAW_SCHEMA = T.StructType(
    list(schemas.STATE_READINGS.fields) + [T.StructField("month", T.StringType())]
)

CLEAN_SCHEMA = T.StructType(
    list(schemas.CLEAN_READINGS.fields)
    + [T.StructField("month", T.StringType()), T.StructField("bucket", T.IntegerType())]
)


def daily_schema(keys: Sequence[str]) -> T.StructType:
    fields = [T.StructField(k, T.StringType()) for k in keys]
    fields += [T.StructField("day", T.DateType())]
    fields += [
        T.StructField(c, T.DoubleType())
        for c in ("productive_hours", "operating_hours", "planned_hours", "oee")
    ]
    return T.StructType(fields + [T.StructField("month", T.StringType())])


def in_time_order(batch: DataFrame) -> DataFrame:
    """Rows of a batch as they are stored, so that scans can skip by time.

    They stay in the tasks that read them: a batch holds few months, and a shuffle would
    write every raw row once more.
    """
    return batch.sortWithinPartitions("month", "event_time")


def recomputed_days(stored: DataFrame, touched: DataFrame, state_names: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Daily OEE of the ``touched`` (keys, day) pairs from stored readings with their ``day``.

    With keys, the readings are shuffled once, by key and day: picking the touched ones,
    cleaning and summing all work within these groups. Without keys a day would be too
    large a group, so cleaning spreads it over machines, states and seconds.
    """
    keys = list(keys)
    landed = catalog_readings(stored, state_names).select("machine_id", "tag_name", "event_time", "value_ms", "seq", "day")
    if keys:
        landed = landed.repartition(*keys, "day")
    landed = landed.join(touched, [*keys, "day"], "left_semi")
    return daily_oee(last_reading_wins(landed, state_names, also=["day"]), keys)


def refresh_daily_oee(
    spark: SparkSession,
    landing_dir: str,
    state_names: Sequence[str],
    output_dir: str,
    keys: Sequence[str] = (),
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Keep the daily OEE table (plant-wide or per key) current; returns it read back.

    Per micro-batch: append the raw rows, recompute the touched (keys, day) pairs from every
    stored reading of those days (the scan is pruned by month and time) and replace exactly
    those rows in the daily table, whose readers see the table before or after the batch.
    """
    keys = list(keys)
    names = list(state_names)
    raw_path = f"{output_dir}/readings"
    daily = VersionedTable(spark, f"{output_dir}/daily", ["month"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("month", month_label("event_time")).persist()
        try:
            in_time_order(batch).write.mode("append").partitionBy("month").parquet(raw_path)
            touched = batch.select(*keys, F.to_date("event_time").alias("day"), "month").distinct()
            touched = touched.checkpoint(eager=True)
        finally:
            batch.unpersist()
        first, last = touched.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        stored = spark.read.schema(RAW_SCHEMA).parquet(raw_path)
        stored = stored.where(F.col("month").between(first.strftime("%Y-%m"), last.strftime("%Y-%m")))
        stored = between_days(stored, first, last).withColumn("day", F.to_date("event_time"))
        fresh = recomputed_days(stored, touched.drop("month"), names, keys).withColumn("month", month_label("day"))
        replace_keys(fresh, touched, daily, [*keys, "day"])

    _run(landing_stream(spark, landing_dir, files_per_trigger), handle, f"{output_dir}/_checkpoint")
    return read_daily(daily, keys)


def read_daily(daily: VersionedTable, keys: Sequence[str]) -> DataFrame:
    cols = [*keys, "day", "productive_hours", "operating_hours", "planned_hours", "oee"]
    if not daily.exists():
        raise RuntimeError("the stream processed no batch; the daily table was never written")
    return daily.read(daily_schema(keys)).select(*cols)


def dedup_partitions(df: DataFrame, buckets: int = DEDUP_BUCKETS) -> DataFrame:
    """Partition columns of the clean readings table: event month and a key-hash bucket.

    Every batch has late rows for most days of the two months before it, so single days
    would be rewritten just the same, in thirty times as many folders.
    """
    return df.withColumn("month", month_label("event_time")).withColumn(
        "bucket",
        F.pmod(F.xxhash64("machine_id", "tag_name"), F.lit(buckets)).cast("int"),
    )


def refresh_clean_readings(
    spark: SparkSession,
    landing_dir: str,
    state_names: Sequence[str],
    output_dir: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    buckets: int = DEDUP_BUCKETS,
) -> DataFrame:
    """Merge landing batches into the clean readings table; returns it read back.

    A batch row replaces the stored row of its (machine, state, second) only when its
    ``seq`` is larger, so the final table equals ``last_reading_wins`` over everything
    landed, in any batch split and order.
    """
    names = list(state_names)
    table = VersionedTable(spark, f"{output_dir}/clean_readings", ["month", "bucket"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        candidates = catalog_readings(batch, names).select(
            "machine_id",
            "tag_name",
            truncate_to_second("event_time").alias("event_time"),
            "value_ms",
            "seq",
        )
        keyed = dedup_partitions(candidates, buckets)
        merge_latest(keyed, table, ["machine_id", "tag_name", "event_time", "month", "bucket"], "seq")

    _run(landing_stream(spark, landing_dir, files_per_trigger), handle, f"{output_dir}/_checkpoint")
    return table.read(CLEAN_SCHEMA).select("machine_id", "tag_name", "event_time", "value_ms", "seq")
