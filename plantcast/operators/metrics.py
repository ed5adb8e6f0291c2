"""Holdout error metrics in one aggregation.

MAE, MSE, RMSE, MAPE (a fraction, dividing by max(|y|, machine epsilon)) and R^2
(NULL when the actuals have no variance). Grouping by the series keys gives
per-series rows; a second, global aggregation gives the overall row with NULL keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAPE_FLOOR = 2.220446049250313e-16


def _metric_aggs(y: str, p: str):
    err = F.col(y) - F.col(p)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err) / F.greatest(F.abs(F.col(y)), F.lit(MAPE_FLOOR))).alias("mape"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
    ]


def _finish(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(
        *keys,
        "rows",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mape",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def regression_metrics(
    scored: DataFrame, keys: Sequence[str] = (), y: str = "oee", p: str = "prediction"
) -> DataFrame:
    """Per-series metrics plus one overall row whose key columns are NULL."""
    keys = list(keys)
    overall = _finish(scored.agg(*_metric_aggs(y, p)), [])
    if not keys:
        return overall
    per_key = _finish(scored.groupBy(*keys).agg(*_metric_aggs(y, p)), keys)
    key_types = {f.name: f.dataType for f in scored.schema.fields}
    overall = overall.select(
        *[F.lit(None).cast(key_types[k]).alias(k) for k in keys], *overall.columns
    )
    return per_key.unionByName(overall)
