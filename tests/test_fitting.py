"""Fitted state comes from training rows only; importances find a planted signal."""

import random

from pyspark.ml.feature import VectorAssembler

from farelens.ml.encoders import CORE_LAYOUT
from farelens.ml.models import make_regressor
from farelens.ml.split import train_rows, with_split
from farelens.operators.features import processed_flights
from farelens.operators.profile import select_by_type
from farelens.sources.tables import Catalog


def _stages(model):
    out = []
    for st in model.stages:
        params = {p.name: v for p, v in st.extractParamMap().items() if p.name in ("vocabulary", "means", "deviations")}
        labels = getattr(st, "labelsArray", None)
        out.append((type(st).__name__, params, labels))
    return out


def test_preprocessing_ignores_test_rows(spark, sf0001):
    rows = with_split(processed_flights(Catalog(spark, sf0001).offers()))
    complete = rows.dropna(subset=["price_log", "airline", "from_airport", "to_airport", "cabin", "stops",
                                   "duration_minutes", "available_seats"])
    # Test rows rewritten to values no training row has: the fitted state must not move.
    altered = complete.selectExpr(
        "*", "CASE WHEN split = 'test' THEN 'ZZZ-TEST' ELSE airline END AS a2",
        "CASE WHEN split = 'test' THEN stops + 100 ELSE stops END AS s2",
    ).drop("airline", "stops").withColumnRenamed("a2", "airline").withColumnRenamed("s2", "stops")
    a = CORE_LAYOUT.pipeline().fit(train_rows(complete))
    b = CORE_LAYOUT.pipeline().fit(train_rows(altered))
    assert _stages(a) == _stages(b)


def test_forest_ranks_planted_signal_first(spark):
    rnd = random.Random(9)
    rows = []
    for _ in range(600):
        x = [rnd.random() for _ in range(5)]
        rows.append((*x, 3.0 * x[2] + 0.01 * rnd.random()))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double, price_log double")
    data = VectorAssembler(inputCols=["a", "b", "c", "d", "e"], outputCol="features").transform(df)
    forest = make_regressor("random_forest", rounds=20).fit(data)
    imp = forest.featureImportances.toArray()
    assert imp.argmax() == 2 and abs(imp.sum() - 1.0) < 1e-9


def test_select_by_type(spark, sf0001):
    offers = Catalog(spark, sf0001).offers()
    assert select_by_type(offers, "numeric").columns == ["flight_id", "duration_minutes", "stops", "price", "available_seats"]
    assert "airline" in select_by_type(offers, "string").columns


def test_tree_memory_budget_follows_the_heap(spark):
    from farelens.ml.models import _megabytes, tree_memory_budget

    assert [_megabytes(t) for t in ["1g", "512m", "2048k", "1.5g", "16G"]] == [1024, 512, 2, 1536, 16384]
    budget = tree_memory_budget(spark)
    assert 16 <= budget <= 512
