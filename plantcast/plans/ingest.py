"""The nightly ingest as one job: requests, vendor answers, parsed items, wide table."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantcast.operators import ingest as IN
from plantcast.session import path_exists, unique_suffix
from plantcast.sources.signal_store import write_signals


def numbered_requests(machines: DataFrame, tags: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """The request grid of valid catalogs, with a request_id; other catalogs stop the job."""
    IN.validate_tag_catalog(tags)
    IN.require_valid_catalogs(machines, tags)
    grid = IN.request_grid(machines, tags, start_date, end_date)
    return grid.withColumn("request_id", F.concat_ws("/", "machine_id", "signal"))


ANSWERS = T.StructType(
    [T.StructField("job", T.IntegerType()), T.StructField("request_id", T.StringType()), *IN.FETCH_SCHEMA.fields]
)
#: What identifies a request within a pull.
REQUEST = ["machine_id", "tag_id", "window_start", "window_end"]


def read_answers(spark: SparkSession, folder: str) -> DataFrame:
    """All stored answers and failures of a pull, with the number of the job that asked."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], ANSWERS)
    return spark.read.schema(ANSWERS).parquet(folder)


def outstanding(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """The requests without a stored answer of status 200."""
    return requests.join(answers.where("status = 200"), REQUEST, "left_anti")


def pull(
    requests: DataFrame,
    make_transport: Callable[[], IN.Transport],
    folder: str,
    sleep: Callable[[float], None] = time.sleep,
    requests_per_task: int = 100,
) -> DataFrame:
    """Sends the requests that a folder of answers still lacks, and returns all its answers.

    Answers are stored task by task, so a pull that stops keeps those of every finished
    task, and the next one for the same folder goes on from there.
    """
    spark = requests.sparkSession
    known = read_answers(spark, folder)
    job = 1 + (known.agg(F.max("job")).first()[0] or 0)
    missing = outstanding(requests, known) if job > 1 else requests
    tasks = 1 + missing.count() // requests_per_task
    fetched = IN.fetch_signals(missing, make_transport, partitions=tasks, sleep=sleep)
    answers = fetched.select(F.lit(job).alias("job"), F.col("request_id").cast("string"), *ANSWERS.fieldNames()[2:])
    # this committer moves a task's files into the folder when the task ends, not when the job does
    by_task = "mapreduce.fileoutputcommitter.algorithm.version"
    answers.write.mode("append").option(by_task, "2").parquet(folder)
    return read_answers(spark, folder)


def pull_report(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Per request: whether a later job asked for it again or first, all attempts, last status."""
    asked = answers.groupBy(*REQUEST).agg(
        (F.max("job") > 1).alias("resumed"),
        F.sum("attempts").cast("int").alias("attempts"),
        F.max_by("status", "job").alias("status"),
    )
    return requests.join(asked, REQUEST, "left").select(
        "machine_id", "tag_id", F.coalesce("resumed", F.lit(False)).alias("resumed"), F.coalesce("attempts", F.lit(0)).alias("attempts"), "status"
    )


def store_answers(answers: DataFrame, machines: DataFrame, tags: DataFrame, output_dir: str) -> DataFrame:
    """Turns a complete pull's answers into the stored wide table, errors and rejects.

    In ``output_dir``, ``fetch_errors`` has the requests without a good answer,
    ``item_rejects`` the items that are no readings, with the reason, and ``signals`` the
    wide table. Readings outside their request's window are left out. Without any reading
    the stored table stays as it was and the job fails.
    """
    IN.fetch_error_report(answers).write.mode("overwrite").parquet(f"{output_dir}/fetch_errors")
    parsed = IN.parsed_items(answers)
    IN.rejects_of(parsed).write.mode("overwrite").parquet(f"{output_dir}/item_rejects")
    windows = answers.where("status = 200").select("request_id", "window_start", "window_end").distinct()
    asked_for = F.col("event_time").between(F.col("window_start"), F.col("window_end"))
    valid = IN.valid_of(parsed).join(windows, "request_id").where(asked_for)
    wide = IN.wide_from_items(valid, machines, tags)
    return write_signals(wide, f"{output_dir}/signals").drop("month")


def ingest(
    requests: DataFrame,
    machines: DataFrame,
    tags: DataFrame,
    make_transport: Callable[[], IN.Transport],
    output_dir: str,
    sleep: Callable[[float], None] = time.sleep,
    resume: str | None = None,
) -> DataFrame:
    """Sends ``numbered_requests`` and stores the answers as the wide table.

    Every answer is stored in ``output_dir/responses`` under the pull's name, by default a
    new one. ``resume`` names an earlier pull that stopped: only what it still lacks is
    asked for.
    """
    folder = f"{output_dir}/responses/{resume or unique_suffix()}"
    answers = pull(requests, make_transport, folder, sleep)
    return store_answers(answers, machines, tags, output_dir)
