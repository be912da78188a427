"""Fitted transforms, exact least squares and metrics on small built tables."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from farelens.ml.encoders import CORE_LAYOUT, PopulationScaler, RareToOther, one_hot_stages
from farelens.ml.linear import LeastSquares
from farelens.ml.metrics import holdout_metrics


def test_rare_to_other_keeps_top_values_with_ties_by_value(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "x string")
    model = RareToOther(inputCols=["x"], outputCols=["y"], topN=2).fit(train)
    assert model.getVocabulary() == [["a", "b"]]
    apply = spark.createDataFrame([("a",), ("b",), ("c",), ("z",), (None,)], "x string")
    assert [r.y for r in model.transform(apply).collect()] == ["a", "b", "OTHER", "OTHER", "OTHER"]


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (None, 7.0)], "x double, c double")
    out = PopulationScaler(inputCols=["x", "c"], outputCols=["xz", "cz"]).fit(df).transform(df).collect()
    assert [r.xz for r in out[:3]] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert out[3].xz is None and [r.cz for r in out] == [0.0] * 4


def test_one_hot_unseen_and_missing_are_zeros(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    apply = spark.createDataFrame([("a",), ("c",), ("z",), (None,)], "k string")
    model = Pipeline(stages=one_hot_stages(["k"])).fit(train)
    got = [r[0] for r in model.transform(apply).select(vector_to_array("k_oh")).collect()]
    assert got == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def _design(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    cat = rng.integers(0, 3, n)
    x = rng.normal(0, 1, n)
    # Two complete one-hot blocks: collinear with the intercept, as in the fare features.
    onehot = np.eye(3)[cat]
    other = np.eye(2)[rng.integers(0, 2, n)]
    X = np.column_stack([x, onehot, other])
    y = 1.5 + 2.0 * x + np.array([0.0, 0.7, -0.4])[cat] + rng.normal(0, 0.1, n)
    rows = [(Vectors.dense(r.tolist()), float(t)) for r, t in zip(X, y)]
    return X, y, spark.createDataFrame(rows, ["features", "label"])



def test_least_squares_fitted_values_equal_numpy(spark):
    X, y, df = _design(spark)
    model = LeastSquares(labelCol="label").fit(df)
    got = np.array([r.prediction for r in model.transform(df).collect()])
    A = np.column_stack([np.ones(len(y)), X])
    coef, *_ = np.linalg.lstsq(A, y, rcond=None)
    assert np.allclose(got, A @ coef, atol=1e-9)


def test_ridge_equals_closed_form_with_free_intercept(spark):
    X, y, df = _design(spark, seed=2)
    model = LeastSquares(labelCol="label", regParam=1.0).fit(df)
    got = np.array([r.prediction for r in model.transform(df).collect()])
    mu, ybar = X.mean(axis=0), y.mean()
    Xc = X - mu
    w = np.linalg.solve(Xc.T @ Xc + np.eye(X.shape[1]), Xc.T @ (y - ybar))
    assert np.allclose(got, ybar + Xc @ w, atol=1e-9)


def test_metrics_fixture(spark):
    rows = [("m", float(np.log1p(a)), float(np.log1p(p))) for a, p in [(100, 110), (200, 190), (300, 330)]]
    df = spark.createDataFrame(rows, "model string, price_log double, predicted_log double")
    r = holdout_metrics(df).first()
    assert r.r2 == pytest.approx(0.966305, abs=1e-6)
    assert r.mae == pytest.approx(16.666667, abs=1e-6)
    assert r.rmse == pytest.approx(19.148542, abs=1e-6)
    assert r.mape == pytest.approx(8.333333, abs=1e-6)
    assert r.accuracy == pytest.approx(91.666667, abs=1e-6)


def test_percentage_error_is_positive_for_negative_fares(spark):
    rows = [("m", float(np.log1p(a)), float(np.log1p(p))) for a, p in [(-0.5, -0.25), (100, 150)]]
    assert holdout_metrics(spark.createDataFrame(rows, "model string, price_log double, predicted_log double")).first().mape == pytest.approx(50)


def test_preprocessing_with_python_stages_saves_and_loads(spark, tmp_path):
    rows = [("A", "X", "Y", "Economy", 0, 100, 5, "Morning", "Night", 5.0),
            ("B", "Y", "X", "Business", 1, 200, 50, "Evening", "Morning", 6.0),
            ("A", "X", "Z", "First", 2, 300, 150, "Night", "Afternoon", 7.0)]
    df = spark.createDataFrame(rows, "airline string, from_airport string, to_airport string, cabin string, "
                                     "stops long, duration_minutes long, available_seats long, "
                                     "departure_period string, arrival_period string, price_log double")
    model = CORE_LAYOUT.pipeline().fit(df)
    full = PipelineModel(stages=list(model.stages) + [LeastSquares(labelCol="price_log", predictionCol="p").fit(model.transform(df))])
    full.write().save(str(tmp_path / "m"))
    loaded = PipelineModel.load(str(tmp_path / "m"))
    a = [r.p for r in full.transform(df).collect()]
    b = [r.p for r in loaded.transform(df).collect()]
    assert a == b
    names = CORE_LAYOUT.slot_names(model)
    width = model.transform(df).select(F.size(vector_to_array("features"))).first()[0]
    assert len(names) == width and names[:3] == ["stops", "duration_minutes", "available_seats"]
    assert "airline_A" in names and "cabin_Business" in names


def test_assembler_keeps_rows_with_missing_numbers(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "x double")
    out = VectorAssembler(inputCols=["x"], outputCol="v", handleInvalid="keep").transform(df).collect()
    assert len(out) == 2


def test_least_squares_takes_the_stored_rows_as_they_lie(spark, sf0001, monkeypatch):
    from farelens.plans import modelling

    def sorted_rows(*_):
        raise AssertionError("sums of squares need no sorted rows")

    monkeypatch.setattr(modelling, "fixed_layout", sorted_rows)
    models = modelling.FareModels(spark, sf0001)
    assert all(models.fit_regressor(name) for name in ("linear_regression", "ridge_regression"))


def test_boosting_takes_the_stored_rows_as_they_lie(spark, sf0001, monkeypatch):
    from farelens.plans import modelling

    def sorted_rows(*_):
        raise AssertionError("sums per range need no sorted rows")

    monkeypatch.setattr(modelling, "fixed_layout", sorted_rows)
    assert modelling.FareModels(spark, sf0001, rounds=2).fit_regressor("boosting_light")
