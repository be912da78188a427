"""Sketch-based jobs stay within their stated error of the exact answers."""

import math
import os

import numpy as np
import pandas as pd

from farelens.plans import exploration, market, profiling


def test_approx_cardinality_within_five_percent(spark, sf001):
    exact = {r.column_name: r.distinct_values for r in profiling.column_cardinality(spark, sf001).collect()}
    approx = {r.column_name: r.distinct_estimate for r in profiling.approx_column_cardinality(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= math.ceil(0.05 * n), c


def _ranks(values, v):
    """1-based ascending ranks that value v occupies among sorted values."""
    lo = int(np.searchsorted(values, v, side="left")) + 1
    hi = int(np.searchsorted(values, v, side="right"))
    return lo, hi


def test_approx_fences_rank_error(spark, sf001):
    df = pd.read_parquet(os.path.join(sf001, "flight_offers.parquet"))
    price = df.price.where(~np.isnan(df.price))
    logs = np.sort(np.log1p(price[price > -1].dropna().to_numpy()))
    n = len(logs)
    r = exploration.approx_iqr_fences(spark, sf001).first()
    for q, v in ((0.25, r.q1), (0.75, r.q3)):
        lo, hi = _ranks(logs, v)
        assert lo <= hi, "value must be present"
        assert min(abs(k - q * n) for k in (lo, hi)) <= 0.001 * n or lo <= q * n <= hi
    assert r.iqr == r.q3 - r.q1 and r.lower_fence == r.q1 - 1.5 * r.iqr


def test_approx_median_rank_error(spark, sf001):
    df = pd.read_parquet(os.path.join(sf001, "flight_offers.parquet"))
    df["price"] = df.price.where(~np.isnan(df.price))
    groups = {}
    for kind, col in (("departure", "departure_time"), ("arrival", "arrival_time")):
        for key, g in df[df[col].notna()].groupby(col):
            groups[(kind, key)] = np.sort(g.price.dropna().to_numpy())
    got = {(r.time_kind, r.clock_time): r.median_estimate for r in market.approx_median_price_by_clock_time(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        n = len(values)
        if n == 0:
            assert got[k] is None
            continue
        lo, hi = _ranks(values, got[k])
        assert lo <= hi
        assert min(abs(rank - n / 2) for rank in range(lo, hi + 1)) <= max(1, 0.01 * n)
