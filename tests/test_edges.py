"""Edge rows built by the tests themselves."""

from pyspark.sql import functions as F

from farelens.ml.models import model_from_choice
from farelens.operators import features, profile
from farelens.operators.market import market_kpis

OFFER_SCHEMA = (
    "flight_id long, airline string, from_airport string, to_airport string, departure_time string, "
    "arrival_time string, duration_minutes long, stops long, cabin string, price double, available_seats long"
)


def offer(fid, airline="A", src="X", dst="Y", dep="08:00", arr="10:00", minutes=120, stops=0, cabin="Economy",
          price=100.0, seats=10):
    return (fid, airline, src, dst, dep, arr, minutes, stops, cabin, price, seats)


def test_duplicates_ignore_the_identifier(spark):
    df = spark.createDataFrame([offer(1), offer(2), offer(3), offer(4, price=None), offer(5, price=None), offer(6, cabin="economy")], OFFER_SCHEMA)
    r = profile.duplicate_count(df).first()
    assert (r.row_count, r.distinct_rows, r.duplicate_rows) == (6, 3, 3)


def test_route_frequency_and_count_with_missing_airports(spark):
    df = spark.createDataFrame([offer(1, src="A", dst="B"), offer(2, src="A", dst="B"), offer(3, src="B", dst="A"),
                                offer(4, src="A", dst=None)], OFFER_SCHEMA)
    got = {r.flight_id: r.route_frequency for r in features.route_frequency(df).collect()}
    assert got == {1: 2, 2: 2, 3: 1, 4: None}
    assert market_kpis(df).first().routes == 2


def test_model_choice_mapping(spark):
    choices = ["LightGBM", "LightGBM (Recommended ★)", "lightgbm", "XGBoost", "xgboost", "Random Forest", None]
    df = spark.createDataFrame([(c,) for c in choices], "model string")
    got = [r[0] for r in df.select(model_from_choice(F.col("model"))).collect()]
    assert got == ["boosting_light", "boosting_light", "random_forest", "boosting_deep", "random_forest",
                   "random_forest", "random_forest"]
