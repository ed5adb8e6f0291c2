"""Reader for the exported wide state sheet.

The sheet has the machine name, the reported time and one hours column per catalog
state. It is read with an explicit schema built from the tag catalog, so a catalog
state missing from the file becomes an all-null column and the columns follow catalog
order. NaN cells mean "not present" and become NULL; zeros stay zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.schemas import sheet_schema
from plantcast.sources.tables import read_tags, table_path, tag_names


def conform_sheet(sheet: DataFrame, names: list[str]) -> DataFrame:
    """Machine name, time, then each catalog state with NaN turned into NULL."""
    cols = [
        F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
        if c in sheet.columns
        else F.lit(None).cast("double").alias(c)
        for c in names
    ]
    return sheet.select("machine_name", "event_time", *cols)


def read_machine_sheet(spark: SparkSession, source_dir: str, names: list[str]) -> DataFrame:
    """The sheet exported with machine ids: machine_id, event_time and the states ``names``."""
    fields = ["machine_id string", "event_time timestamp_ntz", *[f"`{n}` double" for n in names]]
    return spark.read.schema(", ".join(fields)).parquet(table_path(source_dir, "machine_sheet"))


def scan_signals(spark: SparkSession, source_dir: str, table: str = "state_sheet") -> DataFrame:
    names = tag_names(read_tags(spark, source_dir))
    sheet = spark.read.schema(sheet_schema(names)).parquet(table_path(source_dir, table))
    return conform_sheet(sheet, names)
