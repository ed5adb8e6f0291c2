"""The fitted steps as ``pyspark.ml`` stages, so they compose in an ML ``Pipeline``.

Each estimator reduces the data to per-column statistics; its model applies them as
column expressions. Fitted values are Params, so ``save``/``load`` persist them with
the default ML writer.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from plantcast.operators.scaling import StandardScaling, fit_standard_scaling
from plantcast.operators.selection import PowerScaling, fit_power_scaling


class _Fitted(Params):
    means = Param(Params._dummy(), "means", "column means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "column deviations", TypeConverters.toListFloat)


class YeoJohnsonModel(Model, HasInputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each input column by its standardised Yeo-Johnson transform."""

    lambdas = Param(Params._dummy(), "lambdas", "fitted lambdas", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, lambdas=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def scaling(self) -> PowerScaling:
        cols = self.getInputCols()
        return PowerScaling(
            dict(zip(cols, self.getOrDefault(self.lambdas))),
            dict(zip(cols, self.getOrDefault(self.means))),
            dict(zip(cols, self.getOrDefault(self.stds))),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.scaling().transform(dataset)


class YeoJohnsonEstimator(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a maximum-likelihood lambda per column, then the psi mean and deviation."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> YeoJohnsonModel:
        cols = self.getInputCols()
        fitted = fit_power_scaling(dataset, cols)
        return YeoJohnsonModel(
            inputCols=cols,
            lambdas=[fitted.lambdas[c] for c in cols],
            means=[fitted.means[c] for c in cols],
            stds=[fitted.stds[c] for c in cols],
        )


class StandardScaleModel(Model, HasInputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population deviation, dividing by 1 for a zero deviation."""

    @keyword_only
    def __init__(self, inputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def scaling(self) -> StandardScaling:
        return StandardScaling(
            list(self.getInputCols()),
            list(self.getOrDefault(self.means)),
            list(self.getOrDefault(self.stds)),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.scaling().transform(dataset)


class StandardScaleEstimator(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Centres and scales with the population deviation of the fitting rows."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> StandardScaleModel:
        fitted = fit_standard_scaling(dataset, self.getInputCols())
        return StandardScaleModel(
            inputCols=fitted.columns, means=fitted.means, stds=fitted.stds
        )
