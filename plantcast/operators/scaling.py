"""Z-scoring with training-row statistics.

MLlib's ``StandardScaler`` uses the sample deviation and does not centre by default;
this scaler centres and divides by the population deviation (1 for a zero deviation),
as column expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values whose mean and deviation one pass over the rows works out.
VALUES_PER_PASS = 16


@dataclass
class StandardScaling:
    columns: list[str]
    means: list[float]
    stds: list[float]

    def scale_values(self) -> list[float]:
        return [s if s and s > 0 else 1.0 for s in self.stds]

    def expressions(self) -> dict[str, Column]:
        return {
            c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
            for c, m, s in zip(self.columns, self.means, self.scale_values())
        }

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())

    def to_json(self) -> dict:
        return {"columns": self.columns, "means": self.means, "stds": self.stds}

    @staticmethod
    def from_json(d: dict) -> StandardScaling:
        return StandardScaling(list(d["columns"]), list(d["means"]), list(d["stds"]))


def moments(df: DataFrame, values: dict[str, Column]) -> tuple[dict[str, float], dict[str, float]]:
    """Mean and population deviation of each value over the rows; 0 where there is none.

    A pass takes a few values, as the JVM does not compile the code of an aggregate with
    hundreds of functions. ``df`` should be cached.
    """
    means, stds = {}, {}
    names = list(values)
    for i in range(0, len(names), VALUES_PER_PASS):
        some = names[i : i + VALUES_PER_PASS]
        row = df.agg(*[f(values[c]) for c in some for f in (F.avg, F.stddev_pop)]).first()
        means |= {c: float(m or 0.0) for c, m in zip(some, row[::2])}
        stds |= {c: float(s or 0.0) for c, s in zip(some, row[1::2])}
    return means, stds


def fit_standard_scaling(train: DataFrame, columns: Sequence[str]) -> StandardScaling:
    """Mean and population deviation of each column over the given (training) rows."""
    columns = list(columns)
    means, stds = moments(train, {c: F.col(c) for c in columns})
    return StandardScaling(columns, [means[c] for c in columns], [stds[c] for c in columns])
