"""Intermediate tables of a job, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plantcast.session import workspace_dir


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Writes a DataFrame as Parquet in a new shared folder and reads it back.

    Later steps start from these files, so a lost executor costs no earlier work.
    """
    path = workspace_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
