"""Refreshed model versions, folds, deals and the layout of training rows."""

import pytest
from farelens.ml.models import  make_regressor
from farelens.ml.split import fixed_layout, train_rows
from farelens.plans import deals
from farelens.plans.modelling import FareModels

ROUNDS = 4


def test_offers_without_a_usable_fare_are_no_deals(spark):
    rows = [(1, "A", "B", 50.0, 1, 100.0), (2, "A", "B", float("nan"), 1, 100.0), (3, "A", "B", 40.0, 0, 100.0), (4, "A", None, 40.0, 1, 100.0),
            (5, "A", "B", 0.0, 1, 100.0), (6, "A", "B", 100.0, 1, 100.0), (7, "A", "B", 40.0, 1, None), (0, "A", "B", 50.0, 2, 100.0)]
    priced = spark.createDataFrame(rows, "flight_id long, from_airport string, to_airport string, price double, available_seats long, predicted_price double")
    assert [(r["rank"], r.flight_id, r.discount) for r in deals.best_deals(priced).orderBy("rank").collect()] == [(1, 0, 0.5), (2, 1, 0.5)]


def test_forest_does_not_depend_on_the_partitions_of_its_input(spark, sf0001):
    rows = train_rows(FareModels(spark, sf0001, rounds=ROUNDS).prepared())
    first, second = (make_regressor("random_forest", 3).fit(fixed_layout(rows.repartition(n), rows.count())) for n in (2, 7))
    assert first.toDebugString.split("\n", 1)[1] == second.toDebugString.split("\n", 1)[1]


def test_large_layouts_have_few_partitions(spark):
    rows = spark.range(100).withColumnRenamed("id", "flight_id")
    sizes = {count: fixed_layout(rows, count).rdd.getNumPartitions() for count in (100, 3_000_000, 30_000_000)}
    assert sizes == {100: 8, 3_000_000: 24, 30_000_000: 30}
