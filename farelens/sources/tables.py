"""Typed readers for the four input tables.

Paths are always arguments. ``read_*`` functions return lazy DataFrames; nothing is
scanned until an action runs, so Catalyst prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farelens.functions.price import null_if_nan

# Columns of an offer, in the order offer files list them.
OFFER_COLUMNS = [
    "flight_id",
    "airline",
    "from_airport",
    "to_airport",
    "departure_time",
    "arrival_time",
    "duration_minutes",
    "stops",
    "cabin",
    "price",
    "available_seats",
]

OFFER_SCHEMA = (
    "flight_id bigint, airline string, from_airport string, to_airport string, "
    "departure_time string, arrival_time string, duration_minutes bigint, stops bigint, "
    "cabin string, price double, available_seats bigint"
)

REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, airline string, from_airport string, "
    "to_airport string, departure_time string, arrival_time string, duration_minutes bigint, "
    "stops bigint, cabin string, available_seats bigint, model string"
)

FEED_SCHEMA = "feed_file string, line_no bigint, received_at timestamp, line string"

AIRPORT_SCHEMA = "code string, name string, city string, country string"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_offers(spark: SparkSession, path: str) -> DataFrame:
    """Offer table with a NaN price read as NULL; every row, copies included."""
    df = spark.read.parquet(path)
    return df.withColumn("price", null_if_nan("price"))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Quote requests, all rows, retries included."""
    return spark.read.parquet(path)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; a retried request repeats its row exactly."""
    return requests.dropDuplicates(["request_id"])


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Airport dimension: code (unique), name, city, country."""
    return spark.read.parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw offer feed lines: feed_file, line_no, received_at, line."""
    return spark.read.parquet(path)


class Catalog:
    """The tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def offers(self) -> DataFrame:
        return read_offers(self.spark, self.path("flight_offers"))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("quote_requests"))

    def airports(self) -> DataFrame:
        return read_airports(self.spark, self.path("airports"))

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.path("offer_feed"))

    def manifest(self) -> DataFrame:
        """What the sender says of each feed file: feed_file, issued_at, line_count."""
        return self.spark.read.parquet(self.path("feed_manifest"))
