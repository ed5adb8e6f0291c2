"""The forecast store: run table, forecast history and the materialised current table.

Layout under one root folder:

- ``runs/run_id=<id>/``: one row per committed run (the commit marker).
- ``history/run_id=<id>/``: a run's forecast rows.
- ``current/v=<version>/``: snapshots of the current forecast; readers take the
  highest version. A snapshot is written to a staging folder and renamed into place in
  one file-system step, so a reader sees the old or the new table, never a partial one.
- ``claims/``: one empty file for each run id and version that a job has taken.

Publishing writes history first, the run row second, and the current snapshot last; until
the run row exists the run is invisible to every reader. A retried run replaces its own
folder instead of adding copies. Several jobs may publish at once: each claims its own run
id, and claims its snapshot's version only when its run is registered, so the highest
version has every run that was registered before it was claimed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantcast import schemas
from plantcast.operators.forecasts import current_forecast
from plantcast.session import claim_path, list_dirs, list_files, path_exists, rename_path, unique_suffix

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("oee", T.DoubleType()),
    ]
)


class ForecastStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.runs_path = f"{self.root}/runs"
        self.history_path = f"{self.root}/history"
        self.current_path = f"{self.root}/current"

    # ---- reads -------------------------------------------------------------------
    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def runs(self) -> DataFrame:
        return self._read(self.runs_path, schemas.FORECAST_RUNS).select("run_id", "created_at")

    def history(self) -> DataFrame:
        return self._read(self.history_path, schemas.FORECAST_HISTORY).select(
            "run_id", "machine_id", "forecast_date", "oee"
        )

    def current(self) -> DataFrame:
        """The latest materialised snapshot of the current forecast."""
        versions = sorted(d for d in list_dirs(self.spark, self.current_path) if d.startswith("v="))
        if not versions:
            return self.spark.createDataFrame([], CURRENT_SCHEMA)
        return self.spark.read.schema(CURRENT_SCHEMA).parquet(
            f"{self.current_path}/{versions[-1]}"
        )

    # ---- writes ------------------------------------------------------------------
    def seed(self, runs: DataFrame, history: DataFrame) -> ForecastStore:
        """Load existing run and history tables into the store layout, unless it has them."""
        if not path_exists(self.spark, f"{self.runs_path}/_SUCCESS"):
            tables = {self.history_path: (history, schemas.FORECAST_HISTORY), self.runs_path: (runs, schemas.FORECAST_RUNS)}
            for path, (table, schema) in tables.items():
                rows = table.select(*schema.fieldNames()).hint("rebalance", "run_id")
                rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)
        return self

    def _ids_in_use(self) -> list[int]:
        folders = list_dirs(self.spark, self.runs_path) + list_dirs(self.spark, self.history_path)
        taken = [d.removeprefix("run_id=") for d in folders if d.startswith("run_id=")]
        taken += [f.removeprefix("run-") for f in list_files(self.spark, f"{self.root}/claims") if f.startswith("run-")]
        return [int(x) for x in taken if x.isdigit()]

    def next_run_id(self) -> int:
        """1 + the largest run id of a run, a history (uncommitted ids count) or a claim."""
        return 1 + max(self._ids_in_use(), default=0)

    def claim_run_id(self) -> int:
        """A run id above every id in use, which no other job gets."""
        run_id = self.next_run_id()
        while not claim_path(self.spark, f"{self.root}/claims/run-{run_id}"):
            run_id += 1
        return run_id

    def append_history(self, run_id: int, forecast: DataFrame) -> DataFrame:
        """Write a run's rows under its run id; a retry replaces them. Returns them read back."""
        rows = forecast.select(
            F.col("machine_id").cast("string"), F.col("forecast_date").cast("date"), F.col("oee").cast("double")
        )
        rows.write.mode("overwrite").parquet(f"{self.history_path}/run_id={int(run_id)}")
        return self.history().where(F.col("run_id") == F.lit(int(run_id)))

    def register_run(self, run_id: int, created_at: dt.datetime | None = None) -> DataFrame:
        """Append the run row, the commit marker. Returns it read back."""
        stamp = created_at or dt.datetime.now()
        row = self.spark.createDataFrame([(stamp,)], "created_at timestamp_ntz").coalesce(1)
        row.write.mode("overwrite").parquet(f"{self.runs_path}/run_id={int(run_id)}")
        return self.runs().where(F.col("run_id") == F.lit(int(run_id)))

    def replace_current(self) -> DataFrame:
        """Materialise current_forecast as a new snapshot, swapped in atomically."""
        versions = [d[2:] for d in list_dirs(self.spark, self.current_path) if d.startswith("v=")]
        version = 1 + max(map(int, versions), default=0)
        while not claim_path(self.spark, f"{self.root}/claims/current-{version}"):
            version += 1
        # read after the claim, so a higher version never has fewer runs
        snapshot = current_forecast(self.runs(), self.history()).select("machine_id", "forecast_date", "oee")
        staging = f"{self.current_path}/_staging-{unique_suffix()}"
        snapshot.write.mode("error").parquet(staging)
        rename_path(self.spark, staging, f"{self.current_path}/v={version:012d}")
        return self.current()

    def publish(
        self,
        forecast: DataFrame,
        run_id: int | None = None,
        created_at: dt.datetime | None = None,
    ) -> tuple[int, DataFrame]:
        """History first, then the run row, then the current snapshot.

        A forecast without rows is not registered and leaves the current one as it is.
        """
        rid = self.claim_run_id() if run_id is None else int(run_id)
        written = self.append_history(rid, forecast)
        if not written.isEmpty():
            self.register_run(rid, created_at)
            self.replace_current()
        return rid, written


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write (date, oee) rows as one comma-separated file with a header; read it back.

    One output file is the feature, so the (small, one-series) frame is coalesced to
    one partition after sorting.
    """
    (
        df.select(F.col("forecast_date").alias("date"), "oee")
        .orderBy("date")
        .coalesce(1)
        .write.mode("error")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    schema = T.StructType(
        [T.StructField("date", T.DateType()), T.StructField("oee", T.DoubleType())]
    )
    return (
        df.sparkSession.read.schema(schema)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", False)
        .csv(path)
    )
