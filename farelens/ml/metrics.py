"""Holdout metrics on the log and dollar scales, one aggregate per model.

R2 is on the log scale; MAE and RMSE compare dollars (exp(x) - 1). Accuracy is
``max(0, 100 * (1 - MAE / mean actual dollars))`` for every model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ["model", "n", "r2", "mae_log", "mae", "rmse", "mape", "accuracy"]


def holdout_metrics(predictions: DataFrame, label: str = "price_log", prediction: str = "predicted_log",
                    group: str = "model") -> DataFrame:
    """n, r2, mae_log, mae, rmse, mape and accuracy per ``group``."""
    y, p = F.col(label), F.col(prediction)
    dollars_y, dollars_p = F.expm1(y), F.expm1(p)
    err = dollars_y - dollars_p
    sse = F.sum((y - p) * (y - p))
    sst = F.var_pop(y) * F.count(y)
    g = predictions.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        (F.lit(1.0) - F.try_divide(sse, sst)).alias("r2"),
        F.avg(F.abs(y - p)).alias("mae_log"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.when(dollars_y != 0, F.abs(err / dollars_y)))).alias("mape"),
        F.avg(dollars_y).alias("_mean_y"),
    )
    acc = F.greatest(F.lit(0.0), F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("mae"), F.col("_mean_y"))))
    return g.withColumn("accuracy", acc).select(F.col(group).alias("model"), *METRIC_COLUMNS[1:])
