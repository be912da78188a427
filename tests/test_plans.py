"""Physical plans: pruned scans, pushed filters, JVM-side expressions, bounded top-k."""

import contextlib
import io
from farelens.plans import baselines, exploration, market, requests
from farelens.sources.tables import Catalog


# Physical operators that run Python code per row or per batch.
PYTHON_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF"]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_kpis_read_only_needed_columns(spark, sf0001):
    text = plan(market.market_kpis(spark, sf0001))
    assert "ReadSchema: struct<airline:string,from_airport:string,to_airport:string,duration_minutes:bigint,price:double>" in text


def test_comparable_offers_are_cut_before_the_shuffle(spark, sf0001):
    text = plan(requests.similar_flights_batch(spark, sf0001))
    assert text.count("WindowGroupLimit") >= 2


def test_no_python_in_sql_expressible_jobs(spark, sf0001):
    for job in [market.market_dashboard, market.route_fare_summary, exploration.iqr_outliers,
                exploration.kde_curve, requests.validate_requests, requests.quote_labels]:
        text = plan(job(spark, sf0001))
        for operator in PYTHON_OPERATORS:
            assert operator not in text, (job.__name__, operator)


def test_offers_stay_in_place_when_a_lookup_is_small(spark, sf0001):
    for job in (exploration.route_frequency, baselines.predicted_vs_actual, baselines.residuals):
        text = plan(job(spark, sf0001))
        assert "BroadcastHashJoin" in text and "hashpartitioning" not in text, job.__name__


def test_offers_are_shuffled_when_a_lookup_is_large(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        found = exploration.route_frequency(spark, sf0001)
        assert "hashpartitioning" in plan(found)
        assert found.count() == Catalog(spark, sf0001).offers().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
