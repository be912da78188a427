"""Statistics against brute-force NumPy versions on small built tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.operators import stats
from farelens.operators.frequencies import summarize_frequencies, value_frequencies


def test_order_statistics_force_several_passes(spark, monkeypatch):
    rng = np.random.default_rng(7)
    # Heavy ties (a third of rows share one value), outliers and negatives.
    values = np.concatenate([rng.normal(100, 30, 4000), np.full(2500, 55.5), rng.normal(5000, 10, 30), [-3.0, 0.0]])
    monkeypatch.setattr(stats, "SELECT_COLLECT_LIMIT", 50)
    monkeypatch.setattr(stats, "SELECT_BINS", 8)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double")
    got = stats.exact_quantiles(df, ["x"], [0.0, 0.25, 0.5, 0.75, 1.0, 0.333])["x"]
    assert got[0] == len(values)
    want = np.quantile(values, [0.0, 0.25, 0.5, 0.75, 1.0, 0.333])
    assert np.allclose(got[1], want, rtol=0, atol=1e-9)


def test_quantiles_of_empty_and_single_columns(spark):
    df = spark.createDataFrame([(None, 4.0), (None, None)], "a double, b double")
    got = stats.exact_quantiles(df, ["a", "b"], [0.25, 0.75])
    assert got["a"] == (0, [None, None])
    assert got["b"] == (1, [4.0, 4.0])


def test_summaries_from_frequencies_match_numpy(spark):
    rng = np.random.default_rng(9)
    hot = np.concatenate([np.full(3000, 7.25), rng.integers(-50, 400, 4000) / 4, [1e6]])
    rows = [("hot", float(v)) for v in hot] + [("one", 3.0), ("none", None), ("nan", float("nan")), ("nan", 2.0), ("nan", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    counted = df.groupBy("g", F.nanvl("v", F.lit(None)).alias("x")).agg(F.count("*").alias("n"))
    got = {r.g: r for r in summarize_frequencies(counted, [0, 0.1, 0.5, 0.999, 1], ["g"]).collect()}
    assert np.allclose(got["hot"].quantiles, np.quantile(hot, [0, 0.1, 0.5, 0.999, 1]), rtol=1e-12)
    assert got["hot"]["count"] == len(hot) and got["hot"].std == pytest.approx(hot.std(ddof=1), rel=1e-12)
    assert got["one"].quantiles == [3.0] * 5 and got["one"].std is None
    assert got["none"]["count"] == 0 and got["none"].min is None and got["none"].quantiles == [None] * 5
    assert (got["nan"].mean, got["nan"].min, got["nan"].max) == (3.0, 2.0, 4.0)


def test_iqr_fences_fixture(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "price_log double")
    row = stats.iqr_fences(spark, df).first()
    assert (row.q1, row.q3, row.lower_fence, row.upper_fence) == (1.75, 4.75, -2.75, 9.25)


def test_histogram_counts_and_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    rows = sorted(stats.histogram(df, {"x": "x"}, 2).collect(), key=lambda r: r.bin)
    assert [(r.bin, r.bin_low, r.bin_high, r["count"]) for r in rows] == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]


def test_histogram_of_constant_series_widens(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = stats.histogram(df, {"x": "x"}, 50).collect()
    assert len(rows) == 50 and sum(r["count"] for r in rows) == 2
    assert min(r.bin_low for r in rows) == 2.5


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = rng.lognormal(6, 0.7, 3000)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    rows = sorted(stats.histogram(df, {"x": "x"}, 50).collect(), key=lambda r: r.bin)
    counts, _ = np.histogram(values, bins=50)
    assert [r["count"] for r in rows] == counts.tolist()


def test_histogram_auto_bin_rule(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(0, 1, 1000)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    rows = stats.histogram_auto(spark, value_frequencies(df, {"x": "x"})).collect()
    n, r = len(values), values.max() - values.min()
    q1, q3 = np.quantile(values, [0.25, 0.75])
    width = min(r / (math.log2(n) + 1), 2 * (q3 - q1) / n ** (1 / 3))
    assert len(rows) == math.ceil(r / width)
    assert sum(row["count"] for row in rows) == n


def test_kde_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.normal(0, 1, 400), rng.normal(40, 0.5, 50)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    rows = sorted(stats.kde_curve(value_frequencies(df, {"x": "x"}), 200).collect(), key=lambda r: r.point)
    n, s = len(values), values.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(values.min(), values.max(), 200)
    dens = np.exp(-((grid[:, None] - values[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert len(rows) == 200
    assert np.allclose([r.density for r in rows], dens, rtol=1e-9, atol=1e-300)
    assert np.allclose([r.x for r in rows], grid, rtol=1e-12)


def test_kde_skips_constant_series(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "x double")
    assert stats.kde_curve(value_frequencies(df, {"x": "x"})).count() == 0


def test_correlations_pairwise_complete_and_constant(spark):
    rows = [(1.0, 2.0, 5.0, 1.0), (2.0, 4.1, 5.0, None), (3.0, 5.9, 5.0, 3.0), (None, 1.0, 5.0, 2.0), (4.0, 8.2, 5.0, 0.5)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    ab = np.array([(1.0, 2.0), (2.0, 4.1), (3.0, 5.9), (4.0, 8.2)])
    assert out[("a", "b")] == pytest.approx(np.corrcoef(ab.T)[0, 1], abs=1e-12)
    assert out[("a", "b")] == out[("b", "a")]
    assert out[("a", "c")] is None and out[("c", "c")] is None
    assert out[("a", "a")] == 1.0
    ad = np.array([(1.0, 1.0), (3.0, 3.0), (4.0, 0.5)])
    assert out[("a", "d")] == pytest.approx(np.corrcoef(ad.T)[0, 1], abs=1e-12)


def test_correlations_survive_large_offsets_and_partly_constant_columns(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(0, 1, 3000) + 1e7
    b = a * 0.5 + rng.normal(0, 1, 3000)
    rows = [(float(x), float(y), 0.1 if k % 2 else None) for k, (x, y) in enumerate(zip(a, b))] + [(None, 1.0, 9.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    got = {(r.col_a, r.col_b): r.r for r in stats.pair_pearson(df, [("a", "b"), ("a", "c"), ("b", "c")]).collect()}
    assert got["a", "b"] == pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-8)
    assert got["a", "c"] is None and got["b", "c"] is not None
    empty = stats.pair_pearson(df.where("a = 3"), [("a", "b")]).collect()
    assert empty[0].r is None
