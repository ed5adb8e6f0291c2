"""Changing single rows of partitioned tables by replacing the partitions they lie in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.sources.versions import VersionedTable


def _stored_partitions(table: VersionedTable, like: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored rows of the touched partitions: their range prunes the scan, a semi join is exact."""
    columns = table.partition_cols
    bounds = touched.agg(F.struct(*map(F.min, columns)), F.struct(*map(F.max, columns))).first()
    stored = table.read(like.schema)
    for c, low, high in zip(columns, *bounds, strict=True):
        stored = stored.where(F.col(c).between(F.lit(low), F.lit(high)))
    return stored.join(touched, columns, "left_semi")


def replace_keys(
    new_rows: DataFrame, touched_keys: DataFrame, table: VersionedTable, key_cols: Sequence[str]
) -> None:
    """Stored rows whose key is touched are replaced by ``new_rows`` (possibly none).

    ``touched_keys`` carries the key and partition columns of every touched key.
    """
    touched = touched_keys.select(*table.partition_cols).distinct()
    if touched.isEmpty():
        return
    merged = new_rows
    emptied: list[str] = []
    if table.exists():
        old = _stored_partitions(table, new_rows, touched)
        merged = old.join(touched_keys.select(*key_cols).distinct(), list(key_cols), "left_anti").unionByName(new_rows)
        # one row for each touched partition
        emptied = ["/".join(f"{c}={v}" for c, v in r.asDict().items()) for r in touched.collect()]
    table.write(merged, emptied=emptied)


def merge_latest(batch: DataFrame, table: VersionedTable, key_cols: Sequence[str], order_col: str) -> None:
    """Upsert: per key keep the row with the largest ``order_col`` of stored and new rows."""
    touched = batch.select(*table.partition_cols).distinct()
    if touched.isEmpty():
        return
    rows = batch
    if table.exists():
        rows = _stored_partitions(table, batch, touched).unionByName(batch)
    others = [c for c in batch.columns if c not in key_cols and c != order_col]
    latest = rows.groupBy(*key_cols).agg(
        *[F.max_by(c, order_col).alias(c) for c in others], F.max(order_col).alias(order_col)
    ).select(*batch.columns)
    table.write(latest)
