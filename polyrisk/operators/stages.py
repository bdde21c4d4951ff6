"""pyspark.ml pipeline stages wrapping the fits, so a fitted unit can be saved.

* ``Standardizer``: z-scores with population deviation (divisor 1 for a constant column).
* ``PrincipalComponents``: centred, unwhitened PCA of the standardized input.
* ``PenalizedLogistic``: the C-form logistic objective, exact optimum.

Fitted state is kept in plain list-valued params, so ``Pipeline.save`` /
``PipelineModel.load`` persist and restore a unit without refitting. Every
transform is a JVM-side array expression.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyrisk.functions.columns import dot, literal_array, sigmoid
from polyrisk.operators.encode import fit_moments
from polyrisk.operators.logistic import LogisticSpec, fit_logistic
from polyrisk.operators.moments import grouped_gram, pooled_covariance
from polyrisk.operators.reduce import Projection, eigen


class _ArrayInOut(HasInputCol, HasOutputCol):
    pass


class StandardizerModel(Model, _ArrayInOut, DefaultParamsReadable, DefaultParamsWritable):
    mean = Param(Params._dummy(), "mean", "training means", typeConverter=TypeConverters.toListFloat)
    divisor = Param(Params._dummy(), "divisor", "training deviations, 1 where 0",
                    typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, mean=None, divisor=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        m, d = self.getOrDefault(self.mean), self.getOrDefault(self.divisor)
        z = F.zip_with(F.zip_with(F.col(self.getInputCol()), literal_array(m), lambda x, a: x - a),
                       literal_array(d), lambda v, s: v / s)
        return df.withColumn(self.getOutputCol(), z)


class Standardizer(Estimator, _ArrayInOut, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCol="features", outputCol="z"):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="z")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> StandardizerModel:
        mom = fit_moments(df, self.getInputCol())
        return StandardizerModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                                 mean=[float(v) for v in mom.mean], divisor=[float(v) for v in mom.divisor])


class PrincipalComponentsModel(Model, _ArrayInOut, DefaultParamsReadable, DefaultParamsWritable):
    k = Param(Params._dummy(), "k", "number of components", typeConverter=TypeConverters.toInt)
    weights = Param(Params._dummy(), "weights", "p x k loadings, row-major",
                    typeConverter=TypeConverters.toListFloat)
    center = Param(Params._dummy(), "center", "training mean of the input",
                   typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, k=None, weights=None, center=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        k = self.getOrDefault(self.k)
        if k == 0:
            return df.withColumn(self.getOutputCol(), F.col(self.getInputCol()))
        center = np.asarray(self.getOrDefault(self.center))
        w = np.asarray(self.getOrDefault(self.weights)).reshape(len(center), k)
        proj = Projection(center, np.ones(len(center)), w)
        return df.withColumn(self.getOutputCol(), proj.scores(self.getInputCol()))


class PrincipalComponents(Estimator, _ArrayInOut, DefaultParamsReadable, DefaultParamsWritable):
    k = Param(Params._dummy(), "k", "number of components (0 = pass through)", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="z", outputCol="pc", k=10):
        super().__init__()
        self._setDefault(inputCol="z", outputCol="pc", k=10)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PrincipalComponentsModel:
        k = self.getOrDefault(self.k)
        col = self.getInputCol()
        if k == 0:
            return PrincipalComponentsModel(inputCol=col, outputCol=self.getOutputCol(), k=0,
                                            weights=[], center=[])
        mom = fit_moments(df, col)
        # PCA of the input as given; upstream stages standardize it
        grams = grouped_gram(df, col, None, [None], mom.mean)
        n, m, cov = pooled_covariance(list(grams.values()))
        p = len(m)
        if k > p:
            raise ValueError(f"{k} components requested but only {p} features")
        _, vecs = eigen(cov)
        return PrincipalComponentsModel(inputCol=col, outputCol=self.getOutputCol(), k=k,
                                        weights=[float(v) for v in vecs[:, :k].ravel()],
                                        center=[float(v) for v in (m + mom.mean)])


class PenalizedLogisticModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    intercept = Param(Params._dummy(), "intercept", "intercept", typeConverter=TypeConverters.toFloat)
    coef = Param(Params._dummy(), "coef", "coefficients", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, intercept=None, coef=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        eta = F.lit(self.getOrDefault(self.intercept)) + dot(self.getInputCol(), self.getOrDefault(self.coef))
        return df.withColumn(self.getOutputCol(), sigmoid(eta))


class PenalizedLogistic(Estimator, HasInputCol, HasOutputCol, HasLabelCol,
                        DefaultParamsReadable, DefaultParamsWritable):
    c = Param(Params._dummy(), "c", "inverse penalty C", typeConverter=TypeConverters.toFloat)
    balanced = Param(Params._dummy(), "balanced", "balanced class weights", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol="pc", outputCol="prob", labelCol="y", c=1.0, balanced=False):
        super().__init__()
        self._setDefault(inputCol="pc", outputCol="prob", labelCol="y", c=1.0, balanced=False)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PenalizedLogisticModel:
        spec = LogisticSpec(key="m", c=self.getOrDefault(self.c), balanced=self.getOrDefault(self.balanced),
                            standardize=False)
        fit = fit_logistic(df, [spec], self.getInputCol(), self.getLabelCol())["m"]
        a, b = fit.raw_form()
        return PenalizedLogisticModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                                      intercept=float(a), coef=[float(v) for v in b])
