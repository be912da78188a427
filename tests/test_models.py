"""Laws of the stored models on the smallest tables: quality floor, agreement between
jobs, store reuse, and the save-and-reload round trip."""

import pytest
from pyspark.sql import functions as F

from farelens.ml.models import APP_MODELS, MODEL_ORDER
from farelens.plans import modelling


@pytest.fixture(scope="module")
def board(spark, sf0001):
    return {r.model: r for r in modelling.model_leaderboard(spark, sf0001).collect()}


def test_every_model_beats_floor_and_mean(spark, sf0001, board):
    assert set(board) == set(MODEL_ORDER)
    assert len({r.n for r in board.values()}) == 1
    for r in board.values():
        assert r.r2 > 0.7, r
        assert r.accuracy == pytest.approx(max(0.0, r.accuracy))
    assert board["boosting_light"].r2 >= board["linear_regression"].r2 - 0.05


def test_best_model_and_score_checks_follow_the_leaderboard(spark, sf0001, board):
    best = modelling.best_model(spark, sf0001).collect()
    assert len(best) == 1 and best[0].r2 == max(r.r2 for r in board.values())
    for r in modelling.score_checks(spark, sf0001).collect():
        assert r.suspicious == (board[r.model].r2 > 0.95) and r.gap_pct == pytest.approx(100 * (board[r.model].r2 - 0.8935))


def test_train_price_models_reports_app_models(spark, sf0001, board):
    out = {r.model: r for r in modelling.train_price_models(spark, sf0001).collect()}
    assert set(out) == set(APP_MODELS)
    for m in APP_MODELS:
        assert out[m].r2 == pytest.approx(board[m].r2, abs=1e-12)


def test_batch_predict_agrees_with_evaluation(spark, sf0001):
    report = modelling.evaluation_report(spark, sf0001).where(F.col("model") == "boosting_light")
    batch = modelling.batch_predict(spark, sf0001)
    joined = report.join(batch.withColumnRenamed("predicted_log", "b"), "flight_id")
    assert joined.where(F.abs(F.col("predicted_log") - F.col("b")) > 1e-9).count() == 0
    per_id = batch.groupBy("flight_id").agg(F.countDistinct("predicted_log").alias("k"))
    assert per_id.where(F.col("k") > 1).count() == 0
    assert batch.count() == spark.read.parquet(f"{sf0001}/flight_offers.parquet").count()


def test_roundtrip_predictions_identical(spark, sf0001):
    rows = modelling.model_roundtrip(spark, sf0001).collect()
    assert rows and all(r.pred_saved == r.pred_loaded for r in rows)


def test_store_reuses_artifacts(spark, sf0001):
    listed = modelling.load_or_train_models(spark, sf0001).collect()
    assert all(r.reused for r in listed)


def test_importances_sum_to_one(spark, sf0001):
    fm = modelling.FareModels(spark, sf0001)
    imp = fm.regressor("random_forest").featureImportances.toArray()
    assert imp.min() >= 0 and imp.sum() == pytest.approx(1.0)
    top = modelling.feature_importance(spark, sf0001).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a.importance >= b.importance for a, b in zip(top, top[1:]))


def test_residual_bins_hold_every_scored_row(spark, sf0001):
    scored = modelling.FareModels(spark, sf0001).row_counts()["test_rows"]
    bins = modelling.residual_histogram(spark, sf0001).groupBy("model").agg(F.sum("count").alias("n"), F.count("bin").alias("k")).collect()
    assert len(bins) == 3 and all(r.n == scored and r.k == 50 for r in bins)
