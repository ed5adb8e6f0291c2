"""Partitioned Parquet tables whose partitions are replaced whole while readers go on.

A write puts the new partitions into a folder of their own, ``version=<number>...``, which
one rename makes visible. Readers take each partition from the newest version that has it,
so at every moment they see the table before or after a write. Nothing stored is changed or
deleted; ``superseded`` lists what no new reader takes any more.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plantcast.session import hadoop_fs, list_dirs, make_dir, rename_path, unique_suffix


class VersionedTable:
    """A table under ``path`` with one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str, partition_cols: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_cols = list(partition_cols)

    def _versions(self) -> list[str]:
        return sorted(d for d in list_dirs(self.spark, self.path) if d.startswith("version="))

    def exists(self) -> bool:
        return bool(self._versions())

    def _folders(self) -> tuple[list[str], list[str]]:
        """Folders of the newest and of older versions of each partition."""
        fs, pattern = hadoop_fs(self.spark, f"{self.path}/version=*" + "/*=*" * len(self.partition_cols))
        newest: dict[str, str] = {}
        older = []
        whole = max((v for v in self._versions() if v.endswith("-whole")), default="")
        for status in sorted(fs.globStatus(pattern) or [], key=lambda s: s.getPath().toString()):
            folder = status.getPath().toString()
            version, _, partition = folder.partition("/version=")[2].partition("/")
            if f"version={version}" < whole:
                older.append(folder)
                continue
            if partition in newest:
                older.append(newest[partition])
            newest[partition] = folder
        return list(newest.values()), older

    def superseded(self) -> list[str]:
        """Partition folders that newer versions have replaced."""
        return self._folders()[1]

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The table as it is now; later writes don't change what the result reads."""
        folders, _ = self._folders()
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"no table is stored under {self.path}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", self.path)
        return (reader.schema(schema) if schema else reader).parquet(*folders).drop("version")

    def write(
        self,
        rows: DataFrame,
        whole: bool = False,
        emptied: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replaces the partitions present in ``rows``, or the ``whole`` table.

        ``rows`` may read from the table itself. ``emptied`` names partitions, such as
        ``month=2026-04``, that are replaced even if no row of theirs is left. ``check``
        sees the written rows before readers do, and its error leaves the table as it was.
        """
        staged = f"{self.path}/_staged-{unique_suffix()}"
        # large partitions are split over tasks, small ones share one
        rows.hint("rebalance", *self.partition_cols).write.partitionBy(*self.partition_cols).parquet(staged)
        if check:
            check(self.spark.read.schema(rows.schema).parquet(staged))
        for partition in emptied:
            make_dir(self.spark, f"{staged}/{partition}")
        number = max((int(v[8:20]) for v in self._versions()), default=0) + 1
        kind = "whole" if whole else "part"
        rename_path(self.spark, staged, f"{self.path}/version={number:012d}-{unique_suffix()}-{kind}")
