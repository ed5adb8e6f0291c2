"""Readers for the stored tables, each with an explicit schema.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the fixed-schema tables."""
    return spark.read.schema(schemas.FIXED_TABLES[name]).parquet(table_path(source_dir, name))


def read_machines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "machines")


def read_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "tags")


def read_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "state_readings")


def read_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "responses")


def read_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "holidays")


def read_forecast_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "forecast_runs")


def read_forecast_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "forecast_history")


def tag_names(tags: DataFrame) -> list[str]:
    """Catalog state names in catalog order (``tag_pos``): the columns of the wide table."""
    rows = tags.where(F.col("tag_name").isNotNull()).select("tag_name", "tag_pos").collect()
    ordered = sorted(rows, key=lambda r: (r.tag_pos is None, r.tag_pos, r.tag_name))
    names: list[str] = []
    for r in ordered:
        if r.tag_name not in names:
            names.append(r.tag_name)
    return names


def tag_rows(tags: DataFrame) -> list[tuple[str, str, int]]:
    """(tag_id, tag_name, tag_pos) of the catalog in catalog order.

    Each becomes a column of the wide table, so the catalog is as small as a schema.
    """
    rows = tags.select("tag_id", "tag_name", "tag_pos").collect()
    rows = sorted(rows, key=lambda r: (r.tag_pos is None, r.tag_pos, str(r.tag_id)))
    return [(r.tag_id, r.tag_name, r.tag_pos) for r in rows]
