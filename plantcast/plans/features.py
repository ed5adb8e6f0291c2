"""The daily feature table: pruning, power transform, selection, lags, windows, calendar.

Fitted once over all series (a DataFrame has one schema): which columns survive
pruning, the power-transform parameters and the selected exogenous columns. Lags,
windows and the chronological split are counted within each series.

Feature order (the recursive forecast depends on it): the kept state columns; for each
lag, the target's lag then each selected column's; for each window, the target's mean
and std, then each selected column's mean and std; six calendar columns; holiday.
That is ``K + 13 * (1 + E) + 7`` features for K kept and E selected columns.

These steps reproduce the nightly job, including its target leakage: same-day state
hours are features, rolling OEE includes the current day, and pruning, lambdas and
selection are fitted on all rows before the split. Holdout metrics therefore flatter
the model and are not a forecast-accuracy estimate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.functions.calendar import CALENDAR_COLUMNS, calendar_features, holiday_calendar
from plantcast.functions.calendar import holiday_flag as add_holiday_flag
from plantcast.operators import selection as S
from plantcast.operators.windows import (
    LAGS,
    WINDOWS,
    chronological_split,
    complete_rows,
    require_rows,
    series_features,
)
from plantcast.states import RATIO_COLUMNS


@dataclass
class FeatureSpec:
    """Everything that was fitted on a daily table, so that later days get the same columns.

    ``fitted_until`` is the last day that the fit has seen.
    """

    keys: list[str]
    target: str
    candidates: list[str]
    kept_states: list[str]
    scaling: S.PowerScaling
    selected: list[str]
    feature_names: list[str]
    test_size: float
    fitted_until: dt.date | None = None

    def to_json(self) -> dict:
        return {
            "keys": self.keys,
            "target": self.target,
            "candidates": self.candidates,
            "kept_states": self.kept_states,
            "scaling": self.scaling.to_json(),
            "selected": self.selected,
            "feature_names": self.feature_names,
            "test_size": self.test_size,
            "fitted_until": self.fitted_until and self.fitted_until.isoformat(),
        }

    @staticmethod
    def from_json(saved: dict) -> FeatureSpec:
        until = saved["fitted_until"]
        values = {
            **saved,
            "scaling": S.PowerScaling.from_json(saved["scaling"]),
            "fitted_until": until and dt.date.fromisoformat(until),
        }
        return FeatureSpec(**values)


def feature_columns(
    kept_states: Sequence[str],
    selected: Sequence[str],
    target: str = "oee",
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
) -> list[str]:
    names = list(kept_states)
    for k in lags:
        names += [f"{target}_lag_{k}"] + [f"{c}_lag_{k}" for c in selected]
    for n in windows:
        names += [f"{target}_mean_{n}", f"{target}_std_{n}"]
        for c in selected:
            names += [f"{c}_mean_{n}", f"{c}_std_{n}"]
    return names + list(CALENDAR_COLUMNS) + ["holiday"]


def candidate_columns(daily: DataFrame, keys: Sequence[str], target: str) -> list[str]:
    """State columns of the daily table that may become features (ratios excluded)."""
    skip = set(keys) | {"day", target} | set(RATIO_COLUMNS)
    return [c for c in daily.columns if c not in skip]


def fit_pruning(daily: DataFrame, columns: Sequence[str], target: str) -> list[str]:
    profile = S.sparsity_profile(daily, list(columns) + [target])
    decisions = S.drop_sparse_columns(profile, list(columns) + [target])
    return S.kept_columns(decisions, target)


def fit_features(
    daily: DataFrame, keys: Sequence[str] = (), target: str = "oee", test_size: float = 0.2
) -> FeatureSpec:
    """Fits pruning, power transforms and selection on all rows of a daily table."""
    keys = list(keys)
    candidates = candidate_columns(daily, keys, target)
    kept_states = [c for c in fit_pruning(daily, candidates, target) if c != target]
    scaling = S.fit_power_scaling(daily, kept_states)
    correlations = S.target_correlation(scaling.transform(daily.select(*kept_states, target)), kept_states, target)
    positions = {c: i for i, c in enumerate(candidates + [target], start=1)}
    selected = S.selected_columns(S.select_exogenous(correlations, positions))
    names = feature_columns(kept_states, selected, target)
    until = daily.agg(F.max("day")).first()[0]
    return FeatureSpec(keys, target, candidates, kept_states, scaling, selected, names, test_size, until)


def apply_features(daily: DataFrame, listed_holidays: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The feature table of a daily table by an earlier fit; nothing is fitted.

    Has keys, day, the target, the features in spec order, row_number and split. Rows up to
    the last fitted day are split as they were at the fit, and those after it are ``later``.
    """
    keys, target = spec.keys, spec.target
    missing = [c for c in [*keys, "day", target, *spec.kept_states] if c not in daily.columns]
    if missing:
        raise ValueError(f"the daily table lacks columns that the features were fitted on: {', '.join(missing)}")
    transformed = spec.scaling.transform(daily.select(*keys, "day", *spec.kept_states, target))
    windowed = series_features(transformed, keys, [target] + spec.selected)
    years = holiday_calendar(daily.select("day"), listed_holidays)
    with_calendar = add_holiday_flag(calendar_features(windowed), years)
    complete = complete_rows(with_calendar, [target] + spec.feature_names)
    split = chronological_split(complete, keys, spec.test_size, until=spec.fitted_until)
    return split.select(*keys, "day", target, *spec.feature_names, "row_number", "split")


def build_features(
    daily: DataFrame,
    listed_holidays: DataFrame,
    keys: Sequence[str] = (),
    target: str = "oee",
    test_size: float = 0.2,
) -> tuple[DataFrame, FeatureSpec]:
    """The split feature table and its fitted spec.

    ``daily`` holds keys, day, per-state hours and the target.
    """
    daily = daily.drop(*[c for c in RATIO_COLUMNS if c in daily.columns]).cache()
    spec = fit_features(daily, keys, target, test_size)
    return apply_features(daily, listed_holidays, spec), spec


def require_feature_rows(table: DataFrame) -> DataFrame:
    return require_rows(table, "the feature table")
