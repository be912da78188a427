"""Baseline predictors and the evaluation tables built on them.

Three predictors fitted on the training rows, which SQL can state exactly: the mean
log fare, the mean per cabin (else the global mean) and the mean per cabin and stops
(else the cabin mean). Their group means are tiny tables (one row per cabin and stop
count), computed in one pass and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.price import inverse_log_price
from farelens.ml.metrics import METRIC_COLUMNS, holdout_metrics
from farelens.ml.split import test_rows, train_rows, with_split
from farelens.operators.dims import settled
from farelens.operators.features import processed_flights
from farelens.sources.tables import Catalog

BASELINE_PREDICTORS = ["global_mean", "cabin_mean", "cabin_stops_mean"]


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """model, flight_id, price_log, predicted_log for each baseline predictor on the test rows."""
    rows = with_split(processed_flights(Catalog(spark, data_dir).offers())).where(F.col("price_log").isNotNull())
    train, test = train_rows(rows), test_rows(rows)
    means = settled(train.groupingSets([[], ["cabin"], ["cabin", "stops"]], "cabin", "stops").agg(
        F.avg("price_log").alias("mean"), F.grouping_id().alias("level")
    ))
    overall = means.where("level = 3").agg(F.max("mean").alias("g"))
    by_cabin = means.where("level = 1").select("cabin", F.col("mean").alias("c"))
    by_cabin_stops = means.where("level = 0").select("cabin", "stops", F.col("mean").alias("cs"))
    t = (
        test.select("flight_id", "cabin", "stops", "price_log")
        .crossJoin(F.broadcast(overall))
        .join(by_cabin, "cabin", "left")
        .join(by_cabin_stops, ["cabin", "stops"], "left")
    )
    preds = {
        "global_mean": F.col("g"),
        "cabin_mean": F.coalesce("c", "g"),
        "cabin_stops_mean": F.coalesce("cs", "c", "g"),
    }
    parts = F.array(*[F.struct(F.lit(k).alias("model"), v.alias("predicted_log")) for k, v in preds.items()])
    return t.select("flight_id", "price_log", F.explode(parts).alias("p")).select(
        "p.model", "flight_id", "price_log", "p.predicted_log"
    )


def holdout_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout R2, MAE, RMSE, MAPE and accuracy of the three baseline predictors."""
    return holdout_metrics(baseline_predictions(spark, data_dir)).select(*METRIC_COLUMNS)


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and cabin-mean predicted fares of every test offer, on both scales."""
    p = baseline_predictions(spark, data_dir).where(F.col("model") == "cabin_mean")
    return p.select(
        "flight_id", F.col("price_log").alias("actual_log"), "predicted_log",
        inverse_log_price("price_log").alias("actual_price"), inverse_log_price("predicted_log").alias("predicted_price"),
    )


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar and log residuals of the cabin-mean predictor on the test rows."""
    p = predicted_vs_actual(spark, data_dir)
    return p.select(
        "flight_id", (F.col("actual_price") - F.col("predicted_price")).alias("residual"),
        (F.col("actual_log") - F.col("predicted_log")).alias("residual_log"),
    )


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of log residuals, and the actual fare range, per predictor."""
    p = baseline_predictions(spark, data_dir)
    r = F.col("price_log") - F.col("predicted_log")
    actual = inverse_log_price("price_log")
    return p.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(r).alias("mean_residual_log"),
        F.stddev_pop(r).alias("std_residual_log"),
        F.min(actual).alias("min_actual_price"),
        F.max(actual).alias("max_actual_price"),
    )


_BASELINE_CTE = """
s AS (SELECT *, CASE WHEN price > -1 THEN ln(1 + price) END AS price_log,
             CASE WHEN CAST('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20
                  THEN 'test' ELSE 'train' END AS split
      FROM (SELECT * REPLACE (CASE WHEN isnan(price) THEN NULL ELSE price END AS price) FROM flight_offers)),
r AS (SELECT * FROM s WHERE price_log IS NOT NULL),
g AS (SELECT avg(price_log) AS g FROM r WHERE split = 'train'),
c AS (SELECT cabin, avg(price_log) AS c FROM r WHERE split = 'train' AND cabin IS NOT NULL GROUP BY cabin),
cs AS (SELECT cabin, stops, avg(price_log) AS cs FROM r WHERE split = 'train' AND cabin IS NOT NULL AND stops IS NOT NULL
       GROUP BY cabin, stops),
t AS (SELECT r.flight_id, r.price_log, g.g, c.c, cs.cs FROM r CROSS JOIN g
      LEFT JOIN c ON c.cabin = r.cabin LEFT JOIN cs ON cs.cabin = r.cabin AND cs.stops = r.stops WHERE r.split = 'test'),
p AS (SELECT 'global_mean' AS model, flight_id, price_log, g AS predicted_log FROM t
      UNION ALL SELECT 'cabin_mean', flight_id, price_log, coalesce(c, g) FROM t
      UNION ALL SELECT 'cabin_stops_mean', flight_id, price_log, coalesce(cs, c, g) FROM t)"""

HOLDOUT_METRICS_SQL = f"""
WITH {_BASELINE_CTE},
m AS (SELECT model, count(*) AS n,
        avg(abs(price_log - predicted_log)) AS mae_log,
        avg(abs((exp(price_log) - 1) - (exp(predicted_log) - 1))) AS mae,
        sqrt(avg(((exp(price_log) - 1) - (exp(predicted_log) - 1)) ^ 2)) AS rmse,
        100 * avg(CASE WHEN exp(price_log) - 1 <> 0 THEN abs(((exp(price_log) - 1) - (exp(predicted_log) - 1)) / (exp(price_log) - 1)) END) AS mape,
        avg(exp(price_log) - 1) AS mean_y,
        sum((price_log - predicted_log) ^ 2) AS sse, var_pop(price_log) * count(*) AS sst
      FROM p GROUP BY model)
SELECT model, CAST(n AS BIGINT) AS n, 1 - sse / sst AS r2, mae_log, mae, rmse, mape,
       greatest(0, 100 * (1 - mae / mean_y)) AS accuracy
FROM m
"""

PREDICTED_VS_ACTUAL_SQL = f"""
WITH {_BASELINE_CTE}
SELECT flight_id, price_log AS actual_log, predicted_log, exp(price_log) - 1 AS actual_price,
       exp(predicted_log) - 1 AS predicted_price FROM p WHERE model = 'cabin_mean'
"""

RESIDUALS_SQL = f"""
WITH {_BASELINE_CTE}
SELECT flight_id, (exp(price_log) - 1) - (exp(predicted_log) - 1) AS residual, price_log - predicted_log AS residual_log
FROM p WHERE model = 'cabin_mean'
"""

RESIDUAL_SUMMARY_SQL = f"""
WITH {_BASELINE_CTE}
SELECT model, CAST(count(*) AS BIGINT) AS n, avg(price_log - predicted_log) AS mean_residual_log,
       stddev_pop(price_log - predicted_log) AS std_residual_log,
       min(exp(price_log) - 1) AS min_actual_price, max(exp(price_log) - 1) AS max_actual_price
FROM p GROUP BY model
"""
