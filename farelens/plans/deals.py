"""Current offers priced below what the default fare model expects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelens.functions.price import inverse_log_price, null_if_nan
from farelens.ml.models import PREDICTION
from farelens.operators.features import processed_flights
from farelens.plans.feeds import offer_feed_upsert_stream
from farelens.plans.modelling import DEFAULT_ROUNDS, FareModels


def best_deals(priced: DataFrame, per_route: int = 10) -> DataFrame:
    """The ``per_route`` offers of each directed route with the highest discount on ``predicted_price``.

    Offers without seats, a fare or an airport are no deals. Spark cuts each route to its best
    offers before the shuffle, so a busy route is no burden to one task.
    """
    price, predicted = F.col("price"), F.col("predicted_price")
    deals = priced.withColumn("price", null_if_nan("price")).where(
        F.col("from_airport").isNotNull() & F.col("to_airport").isNotNull()
        & (price > 0) & (F.col("available_seats") >= 1) & (predicted > price)
    ).withColumn("discount", 1 - price / predicted)
    route = Window.partitionBy("from_airport", "to_airport").orderBy(F.col("discount").desc(), "flight_id")
    return deals.withColumn("rank", F.row_number().over(route)).where(F.col("rank") <= per_route).select(
        "from_airport", "to_airport", "rank", "flight_id", "price", "predicted_price", "discount"
    )


def fare_deals(spark: SparkSession, data_dir: str, model: str = "boosting_light", rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Ten deals per directed route among the offers as the feed has updated them."""
    current = offer_feed_upsert_stream(spark, data_dir).withColumn("price", null_if_nan("price"))
    scored = FareModels(spark, data_dir, rounds=rounds).score(processed_flights(current), model)
    return best_deals(scored.withColumn("predicted_price", inverse_log_price(PREDICTION)))
