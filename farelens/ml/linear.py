"""Exact least squares and ridge regression from distributed sufficient statistics.

Each Arrow batch of feature rows contributes its Gram matrix ``A^T A`` for
``A = [1, x, y]``; Spark sums those (p + 2)^2 numbers across the cluster and the
driver solves one small system. Work is one pass over the data and the driver only
ever sees a matrix whose size depends on the number of features, not rows.

One-hot blocks that cover every training row are collinear with the intercept, so
the unpenalised system is singular. The solve then uses the pseudo-inverse of the
centred Gram matrix: every least-squares minimiser gives the same fitted values, and
this picks the one of smallest norm. Ridge adds ``alpha * I`` to the centred matrix,
leaving the intercept unpenalised.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions here run inside Python workers; ship them by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Eigenvalues below this fraction of the largest are treated as exact zeros.
RANK_TOLERANCE = 1e-9


def gram_matrix(dataset: DataFrame, features: str, label: str) -> np.ndarray:
    """Sum over rows of ``a a^T`` with ``a = [1, x, y]``, computed batch by batch."""
    data = dataset.select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("y"))

    def partial(batches):
        total = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy())
            a = np.column_stack([np.ones(len(pdf)), x, pdf["y"].to_numpy(dtype=float)])
            g = a.T @ a
            total = g if total is None else total + g
        if total is not None:
            yield pd.DataFrame({"g": [total.ravel()]})

    parts = data.mapInPandas(partial, "g array<double>")
    row = parts.select(Summarizer.sum(array_to_vector("g")).alias("s")).first()
    if row is None or row["s"] is None:
        raise ValueError("no rows to fit")
    flat = row["s"].toArray()
    k = int(round(np.sqrt(flat.size)))
    return flat.reshape(k, k)


def solve_from_gram(g: np.ndarray, alpha: float = 0.0) -> tuple[np.ndarray, float]:
    """Weights and intercept minimising squared error plus ``alpha * |w|^2``."""
    n = g[0, 0]
    p = g.shape[0] - 2
    sx, sy = g[0, 1 : p + 1], g[0, p + 1]
    mu, ybar = sx / n, sy / n
    sxx = g[1 : p + 1, 1 : p + 1] - n * np.outer(mu, mu)
    sxy = g[1 : p + 1, p + 1] - n * mu * ybar
    if alpha > 0:
        w = np.linalg.solve(sxx + alpha * np.eye(p), sxy)
    else:
        vals, vecs = np.linalg.eigh((sxx + sxx.T) / 2)
        keep = vals > RANK_TOLERANCE * max(vals.max(), 0.0)
        w = vecs[:, keep] @ ((vecs[:, keep].T @ sxy) / vals[keep])
    return w, float(ybar - mu @ w)


class LeastSquares(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Linear regression with intercept; ``regParam`` is the ridge penalty on the weights."""

    regParam = Param(Params._dummy(), "regParam", "L2 penalty on the weights", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", regParam=0.0):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", regParam=0.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "LeastSquaresModel":
        g = gram_matrix(dataset, self.getFeaturesCol(), self.getLabelCol())
        w, b = solve_from_gram(g, self.getOrDefault(self.regParam))
        return LeastSquaresModel(
            featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(),
            coefficients=[float(v) for v in w], intercept=b,
        )


class LeastSquaresModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    coefficients = Param(Params._dummy(), "coefficients", "weights", typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", predictionCol="prediction", coefficients=None, intercept=0.0):
        super().__init__()
        self._setDefault(featuresCol="features", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        w = F.array(*[F.lit(float(v)) for v in self.getOrDefault(self.coefficients)])
        x = vector_to_array(F.col(self.getFeaturesCol()))
        dot = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return dataset.withColumn(self.getPredictionCol(), F.lit(self.getOrDefault(self.intercept)) + dot)
