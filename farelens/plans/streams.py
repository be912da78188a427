"""Continuous quoting job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens import workspace
from farelens.plans.modelling import FareModels
from farelens.sources.tables import Catalog
from farelens.streaming.quotes import run_quote_stream


def quote_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price arriving quote requests once each with models trained once; return all quotes."""
    cat = Catalog(spark, data_dir)
    key = workspace.input_fingerprint(spark, cat.path("quote_requests"), cat.path("flight_offers"))
    root = workspace.area(spark, data_dir, "quote_stream", key)
    models = FareModels(spark, data_dir)
    return run_quote_stream(spark, data_dir, "quote_requests.parquet", root, models, Catalog(spark, data_dir).offers())
