"""Jobs stay exact when one carrier, route and clock time hold a third of all rows."""

import numpy as np
import pandas as pd
import pytest

from farelens.operators import features, market, profile, stats


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(21)
    n = 30000
    hot = rng.random(n) < 1 / 3
    pdf = pd.DataFrame({
        "flight_id": np.arange(n, dtype="int64"),
        "airline": np.where(hot, "HOT AIR", rng.choice(["A", "B", "C", "D"], n)),
        "from_airport": np.where(hot, "HHH", rng.choice(["AAA", "BBB", "CCC"], n)),
        "to_airport": np.where(hot, "JJJ", rng.choice(["AAA", "BBB", "CCC"], n)),
        "departure_time": np.where(hot, "08:00", rng.choice(["06:10", "9:15", "23:59"], n)),
        "arrival_time": np.where(hot, "10:00", rng.choice(["07:00", "12:30"], n)),
        "duration_minutes": rng.integers(30, 600, n).astype("int64"),
        "stops": rng.integers(0, 3, n).astype("int64"),
        "cabin": rng.choice(["Economy", "Business"], n),
        "price": np.round(rng.lognormal(6, 0.5, n), 2),
        "available_seats": rng.integers(0, 300, n).astype("int64"),
    })
    pdf.loc[::97, "price"] = np.nan  # missing fares, made up for the test
    pdf.loc[::89, "from_airport"] = None
    pdf = pd.concat([pdf, pdf.iloc[:500]], ignore_index=True)  # repeated rows
    df = spark.createDataFrame(pdf).repartition(16)
    return pdf, df


def test_kpis_and_grouped_means(spark, skewed):
    pdf, df = skewed
    k = market.market_kpis(df).first()
    assert k.flights == len(pdf) and k.airlines == pdf.airline.nunique()
    assert k.mean_price == pytest.approx(pdf.price.mean(), rel=1e-12)
    routes = pdf.dropna(subset=["from_airport", "to_airport"]).groupby(["from_airport", "to_airport"]).ngroups
    assert k.routes == routes
    got = {r.airline: r.mean_price for r in market.mean_price_by(df, "airline").collect()}
    want = pdf.groupby("airline").price.mean().to_dict()
    assert got.keys() == want.keys() and all(got[a] == pytest.approx(want[a], rel=1e-12) for a in want)


def test_route_frequency_keeps_rows(spark, skewed):
    pdf, df = skewed
    out = features.route_frequency(df).toPandas()
    assert len(out) == len(pdf)
    sizes = pdf.dropna(subset=["from_airport", "to_airport"]).groupby(["from_airport", "to_airport"]).size()
    hot = out[(out.from_airport == "HHH") & (out.to_airport == "JJJ")]
    assert (hot.route_frequency == sizes[("HHH", "JJJ")]).all()
    assert out[out.from_airport.isna()].route_frequency.isna().all()


def test_exact_medians_and_quartiles(spark, skewed):
    pdf, df = skewed
    got = {(r.time_kind, r.clock_time): r.median_price for r in market.median_price_by_clock_time(df).collect()}
    assert got[("departure", "08:00")] == pytest.approx(pdf[pdf.departure_time == "08:00"].price.median(), abs=1e-9)
    q = stats.exact_quantiles(df, ["price", "flight_id"], [0.25, 0.5, 0.75])
    assert np.allclose(q["price"][1], pdf.price.dropna().quantile([0.25, 0.5, 0.75]).to_numpy(), atol=1e-9)
    assert np.allclose(q["flight_id"][1], pdf.flight_id.quantile([0.25, 0.5, 0.75]).to_numpy(), atol=1e-9)


def test_duplicates_and_top_values(spark, skewed):
    pdf, df = skewed
    r = profile.duplicate_count(df).first()
    assert r.duplicate_rows == int(pdf.drop(columns="flight_id").duplicated().sum())
    top = profile.top_categories(df, ["airline"], 2).collect()
    assert [t.value for t in top] == ["HOT AIR"] + [pdf.airline[pdf.airline != "HOT AIR"].value_counts().sort_index().sort_values(ascending=False, kind="stable").index[0]]
