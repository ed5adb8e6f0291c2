"""Column pruning, the Yeo-Johnson power transform and exogenous selection.

These are fit steps over the daily table: each one reduces the data to per-column
statistics (a few numbers per column) on the executors, and only those statistics reach
the driver, where they become column expressions for the next step. Profiles and
correlations are returned in long form (one row per column) so their schema is fixed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.operators.scaling import moments

SPARSE_SHARE = 0.7
CORRELATION_CUT = 0.2
LAMBDA_LOW = -10.0
LAMBDA_HIGH = 10.0
GRID_POINTS = 21
GRID_ROUNDS = 6
_EPS = 1e-12


def long_form(df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(ids..., column_name, value) with one row per id row and column, nulls kept."""
    return df.select(
        *id_cols,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ),
    )


def sparsity_profile(daily: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, nulls and exact zeros."""
    return (
        long_form(daily, [], columns)
        .groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("value").isNull()).alias("nulls"),
            F.count_if(F.col("value") == F.lit(0.0)).alias("zeros"),
        )
    )


def drop_sparse_columns(
    profile: DataFrame, columns: Sequence[str], share: float = SPARSE_SHARE
) -> DataFrame:
    """``kept`` is false when nulls or zeros exceed ``share`` of the rows (double arithmetic).

    ``position`` is the column's 1-based place in ``columns``.
    """
    positions = F.create_map(
        *[x for i, c in enumerate(columns, start=1) for x in (F.lit(c), F.lit(i))]
    )
    limit = F.col("rows").cast("double") * F.lit(float(share))
    sparse = (F.col("nulls").cast("double") > limit) | (F.col("zeros").cast("double") > limit)
    return profile.select(
        "column_name",
        positions[F.col("column_name")].cast("int").alias("position"),
        (~sparse).alias("kept"),
    )


class UnusableTargetError(ValueError):
    """The target is mostly null or zero, so pruning would drop it."""


def kept_columns(decisions: DataFrame, target: str) -> list[str]:
    """Collect the kept names in position order; fail when the target would be dropped."""
    rows = decisions.select("column_name", "position", "kept").collect()
    by_name = {r.column_name: r for r in rows}
    if target in by_name and not by_name[target].kept:
        raise UnusableTargetError(
            f"the target column {target!r} is mostly null or zero and would be pruned; "
            "the daily table cannot train a model"
        )
    return [r.column_name for r in sorted(rows, key=lambda r: r.position) if r.kept]


def psi(x: Column, lam: Column) -> Column:
    """Yeo-Johnson transform of x at lambda (column expressions)."""
    pos = F.when(F.abs(lam) < _EPS, F.log1p(x)).otherwise(F.expm1(lam * F.log1p(x)) / lam)
    two = F.lit(2.0) - lam
    neg = F.when(F.abs(two) < _EPS, -F.log1p(-x)).otherwise(-F.expm1(two * F.log1p(-x)) / two)
    return F.when(x >= 0, pos).otherwise(neg)


def _grid(center: float, half: float, low: float, high: float, points: int) -> list[float]:
    step = 2.0 * half / (points - 1)
    values = []
    for i in range(points):
        v = min(max(center - half + i * step, low), high)
        v = round(v, 12)
        if v not in values:
            values.append(v)
    return values


def yeo_johnson_fit(
    values: DataFrame,
    columns: Sequence[str],
    low: float = LAMBDA_LOW,
    high: float = LAMBDA_HIGH,
    points: int = GRID_POINTS,
    rounds: int = GRID_ROUNDS,
) -> dict[str, float]:
    """Maximum-likelihood lambda per column by a shrinking grid search.

    ``values`` is long form (column_name, value); nulls are ignored. Each round is one
    aggregate over the values, with a variance for every grid point of a column, from
    which the log-likelihood ``-n/2 ln var_pop(psi) + (lambda - 1) sum sign(x) log1p(|x|)``
    follows. The best point per column is the centre of the next, ten times finer grid.
    A constant column gets lambda 1.
    """
    data = values.where(F.col("value").isNotNull() & F.col("column_name").isin(list(columns)))
    size = F.log1p(F.abs("value"))
    data = data.select("column_name", "value", F.signum("value").alias("sign"), size.alias("size")).cache()
    try:
        spread = data.groupBy("column_name").agg(
            F.min("value"), F.max("value"), F.count("value"), F.sum(F.col("sign") * F.col("size"))
        )
        stats = {name: (n, log_sum) for name, lo, hi, n, log_sum in spread.collect() if lo != hi}
        centers = {c: (low + high) / 2.0 for c in columns if c in stats}
        half = (high - low) / 2.0
        for _ in range(rounds if centers else 0):
            grids = {c: _grid(center, half, low, high, points) for c, center in centers.items()}

            def powers(of_lambda, grids=grids) -> Column:
                # next to 0 the transform is the logarithm, which a tiny power gives as well
                rows = {c: [p if abs(p) > _EPS else 1e-9 for p in map(of_lambda, g)] for c, g in grids.items()}
                arrays = {c: F.expr(f"array({', '.join(f'{p!r}D' for p in r)})") for c, r in rows.items()}
                return F.create_map(*[x for c, r in arrays.items() for x in (F.lit(c), r)])[F.col("column_name")]

            # psi is sign * expm1(p * size) / p, with p = lambda from 0 up and 2 - lambda below
            power = F.when(F.col("sign") < 0, powers(lambda lam: 2.0 - lam)).otherwise(powers(lambda lam: lam))
            tried = data.where(F.col("column_name").isin(list(grids))).select("column_name", "sign", "size", power.alias("power"))
            at = [F.get("power", F.lit(i)) for i in range(points)]
            spreads = [F.var_pop(F.col("sign") * F.expm1(p * F.col("size")) / p) for p in at]
            for name, *found in tried.groupBy("column_name").agg(*spreads).collect():
                n, log_sum = stats[name]
                scores = [
                    (-n / 2.0 * math.log(var) + (lam - 1.0) * log_sum, lam)
                    for lam, var in zip(grids[name], found)
                    if var is not None and 0.0 < var < math.inf
                ]
                centers[name] = max(scores)[1] if scores else centers[name]
            half = max(half / 10.0, 1e-12)
    finally:
        data.unpersist()
    return {c: centers.get(c, 1.0) for c in columns}


def yeo_johnson_loglik(values: Sequence[float], lam: float) -> float:
    """Log-likelihood of one column at lambda, in plain Python (for checks)."""
    def one(v: float) -> float:
        if v >= 0:
            return math.log1p(v) if abs(lam) < _EPS else math.expm1(lam * math.log1p(v)) / lam
        two = 2.0 - lam
        return -math.log1p(-v) if abs(two) < _EPS else -math.expm1(two * math.log1p(-v)) / two

    ps = [one(v) for v in values]
    n = len(ps)
    mean = sum(ps) / n
    var = sum((p - mean) ** 2 for p in ps) / n
    return -n / 2.0 * math.log(var) + (lam - 1.0) * sum(
        math.copysign(1.0, v) * math.log1p(abs(v)) if v != 0 else 0.0 for v in values
    )


@dataclass
class PowerScaling:
    """Fitted lambdas and the mean and population deviation of each transformed column."""

    lambdas: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]

    def expressions(self) -> dict[str, Column]:
        out = {}
        for c, lam in self.lambdas.items():
            p = psi(F.col(c).cast("double"), F.lit(float(lam)))
            centred = p - F.lit(float(self.means[c]))
            sd = self.stds[c]
            out[c] = centred / F.lit(float(sd)) if sd and sd > 0 else centred
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())

    def to_json(self) -> dict:
        return {"lambdas": self.lambdas, "means": self.means, "stds": self.stds}

    @staticmethod
    def from_json(d: dict) -> PowerScaling:
        return PowerScaling(dict(d["lambdas"]), dict(d["means"]), dict(d["stds"]))


def fit_power_scaling(df: DataFrame, columns: Sequence[str], **grid) -> PowerScaling:
    """Fit lambdas on ``df``'s columns, then the mean and deviation of each psi column."""
    columns = list(columns)
    if not columns:
        return PowerScaling({}, {}, {})
    lambdas = yeo_johnson_fit(long_form(df, [], columns), columns, **grid)
    exprs = {c: psi(F.col(c).cast("double"), F.lit(float(lambdas[c]))) for c in columns}
    means, stds = moments(df, exprs)
    return PowerScaling(lambdas, means, stds)


def target_correlation(
    df: DataFrame, columns: Sequence[str], target: str = "oee"
) -> DataFrame:
    """Pearson r of each column with the target over rows with a non-null target.

    NULL when either side has zero variance (never NaN, never an error).
    """
    t = F.col("_target")
    long = long_form(df.where(F.col(target).isNotNull()).withColumn("_target", F.col(target)),
                     ["_target"], columns)
    stats = long.where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.covar_pop("value", t).alias("cov"),
        F.var_pop("value").alias("var_x"),
        F.var_pop(t).alias("var_y"),
    )
    r = F.when(
        (F.col("var_x") > 0) & (F.col("var_y") > 0),
        F.col("cov") / (F.sqrt(F.col("var_x")) * F.sqrt(F.col("var_y"))),
    )
    present = F.array(*[F.lit(c) for c in columns]) if columns else F.array().cast("array<string>")
    names = df.sparkSession.range(1).select(F.explode(present).alias("column_name"))
    return names.join(stats.select("column_name", r.alias("r")), "column_name", "left")


def select_exogenous(
    correlations: DataFrame, positions: dict[str, int], cut: float = CORRELATION_CUT
) -> DataFrame:
    """Adds position and ``selected`` = |r| > cut (strict; NULL r is not selected)."""
    pos = F.create_map(*[x for c, p in positions.items() for x in (F.lit(c), F.lit(p))])
    return correlations.select(
        "column_name",
        pos[F.col("column_name")].cast("int").alias("position"),
        "r",
        F.coalesce(F.abs(F.col("r")) > F.lit(float(cut)), F.lit(False)).alias("selected"),
    )


def selected_columns(selection: DataFrame) -> list[str]:
    rows = selection.where("selected").select("column_name", "position").collect()
    return [r.column_name for r in sorted(rows, key=lambda r: r.position)]
