"""The value frequencies of an offer table, counted once and kept for all jobs that need them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens import workspace
from farelens.ml.store import ArtifactStore
from farelens.operators.features import processed_flights
from farelens.operators.frequencies import value_frequencies
from farelens.sources.tables import Catalog, table_path

COUNTED = ["price", "price_log", "duration_minutes", "stops", "available_seats"]


def offer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``series, x, n`` of the offers' numeric columns and log fare; written on first use."""
    key = workspace.input_fingerprint(spark, table_path(data_dir, "flight_offers"))
    store = ArtifactStore(spark, workspace.area(spark, data_dir, "frequencies"), key)

    def build(location: str) -> None:
        offers = processed_flights(Catalog(spark, data_dir).offers())
        value_frequencies(offers, {c: c for c in COUNTED}).write.parquet(location)

    return store.table("offers", build)[0]
