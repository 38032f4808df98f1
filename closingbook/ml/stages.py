"""Persistable fit/apply stages (pyspark.ml Estimator and Model) for imputation and scaling.

The fitted statistics live in Params, so ``PipelineModel.save`` and ``load`` carry
them, and a replay applies the saved numbers without touching the fitting data.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbook.operators.quantiles import medians


class _Fitted(Params):
    values = Param(Params._dummy(), "values", "fitted value per input column",
                   typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted scale per input column",
                   typeConverter=TypeConverters.toListFloat)


class MedianFill(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls with each column's exact median (mean of the two middles for an even count)."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MedianFillModel":
        cols = self.getInputCols()
        middle = medians(df, cols)
        return MedianFillModel(inputCols=cols, values=[float(middle[c]) for c in cols])


class MedianFillModel(Model, HasInputCols, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        vals = self.getOrDefault(self.values)
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in
                               zip(self.getInputCols(), vals)})


class PopulationStandardScale(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """(x − mean)/std with the population std, 1 when it is 0. Spark's own scaler uses the sample std."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PopulationStandardScaleModel":
        cols = self.getInputCols()
        row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
        stds = [float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0 for c in cols]
        return PopulationStandardScaleModel(inputCols=cols, values=[float(row[f"m_{c}"]) for c in cols],
                                            scales=stds)


class PopulationStandardScaleModel(Model, HasInputCols, _Fitted, DefaultParamsReadable,
                                   DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, values=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        means, stds = self.getOrDefault(self.values), self.getOrDefault(self.scales)
        return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s)
                               for c, m, s in zip(self.getInputCols(), means, stds)})
