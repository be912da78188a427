"""Read offers from the first of several candidate locations that exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from farelens.sources.csv_offers import read_offer_csv
from farelens.sources.tables import read_offers


def read_first_available(spark: SparkSession, candidates: list[str]) -> DataFrame:
    """Offers from the first readable candidate (``.csv`` as offer CSV, else Parquet).

    Only a missing path moves on to the next candidate; any other error is raised.
    """
    for path in candidates:
        try:
            if path.lower().endswith(".csv"):
                df = read_offer_csv(spark, path)
            else:
                df = read_offers(spark, path)
            return df
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
    raise FileNotFoundError(f"none of the offer sources exists: {candidates}")
