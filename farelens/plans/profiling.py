"""Profiling jobs over the offer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import profile
from farelens.plans.frequencies import offer_frequencies
from farelens.plans.sqlviews import OFFERS_CTE
from farelens.sources.tables import Catalog


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, and each column's type and non-null count."""
    return profile.table_info(Catalog(spark, data_dir).offers())


TABLE_INFO_SQL = f"""
WITH {OFFERS_CTE}, n AS (SELECT count(*) AS row_count FROM offers),
cols AS (
  SELECT 'flight_id' AS column_name, 'bigint' AS data_type, count(flight_id) AS non_null FROM offers
  UNION ALL SELECT 'airline', 'string', count(airline) FROM offers
  UNION ALL SELECT 'from_airport', 'string', count(from_airport) FROM offers
  UNION ALL SELECT 'to_airport', 'string', count(to_airport) FROM offers
  UNION ALL SELECT 'departure_time', 'string', count(departure_time) FROM offers
  UNION ALL SELECT 'arrival_time', 'string', count(arrival_time) FROM offers
  UNION ALL SELECT 'duration_minutes', 'bigint', count(duration_minutes) FROM offers
  UNION ALL SELECT 'stops', 'bigint', count(stops) FROM offers
  UNION ALL SELECT 'cabin', 'string', count(cabin) FROM offers
  UNION ALL SELECT 'price', 'double', count(price) FROM offers
  UNION ALL SELECT 'available_seats', 'bigint', count(available_seats) FROM offers
)
SELECT column_name, data_type, CAST(non_null AS BIGINT) AS non_null, CAST(row_count AS BIGINT) AS row_count,
       CAST(11 AS BIGINT) AS column_count
FROM cols, n
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column (NaN fares count as missing)."""
    return profile.null_counts(Catalog(spark, data_dir).offers())


NULL_COUNTS_SQL = f"""
WITH {OFFERS_CTE}
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  SELECT 'flight_id' AS column_name, count(*) - count(flight_id) AS null_count FROM offers
  UNION ALL SELECT 'airline', count(*) - count(airline) FROM offers
  UNION ALL SELECT 'from_airport', count(*) - count(from_airport) FROM offers
  UNION ALL SELECT 'to_airport', count(*) - count(to_airport) FROM offers
  UNION ALL SELECT 'departure_time', count(*) - count(departure_time) FROM offers
  UNION ALL SELECT 'arrival_time', count(*) - count(arrival_time) FROM offers
  UNION ALL SELECT 'duration_minutes', count(*) - count(duration_minutes) FROM offers
  UNION ALL SELECT 'stops', count(*) - count(stops) FROM offers
  UNION ALL SELECT 'cabin', count(*) - count(cabin) FROM offers
  UNION ALL SELECT 'price', count(*) - count(price) FROM offers
  UNION ALL SELECT 'available_seats', count(*) - count(available_seats) FROM offers
)
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each numeric column."""
    return profile.describe_offers(spark, Catalog(spark, data_dir).offers(), offer_frequencies(spark, data_dir))


def _describe_sql(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column_name, CAST(count({v}) AS BIGINT) AS count, avg({v}) AS mean, "
        f"CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS std, min({v}) AS min, "
        f"quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75, "
        f"max({v}) AS max FROM offers"
    )


DESCRIBE_NUMERIC_SQL = f"WITH {OFFERS_CTE}\n" + "\nUNION ALL ".join(
    _describe_sql(c) for c in profile.NUMERIC_COLUMNS
)


def _raw_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offer table exactly as stored (a NaN fare stays NaN)."""
    return spark.read.parquet(Catalog(spark, data_dir).path("flight_offers"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row once flight_id is ignored (NaN fares equal each other, not NULL)."""
    return profile.duplicate_count(_raw_offers(spark, data_dir))


DUPLICATE_COUNT_SQL = """
WITH offers AS (SELECT * FROM flight_offers),
d AS (SELECT DISTINCT airline, from_airport, to_airport, departure_time, arrival_time, duration_minutes,
             stops, cabin, price, available_seats FROM offers)
SELECT CAST((SELECT count(*) FROM offers) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM d) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM offers) - (SELECT count(*) FROM d) AS BIGINT) AS duplicate_rows
"""


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of each categorical column."""
    return profile.column_cardinality(Catalog(spark, data_dir).offers())


COLUMN_CARDINALITY_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM flight_offers"
    for c in profile.CATEGORICAL_COLUMNS
)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts for very large tables."""
    return profile.approx_column_cardinality(Catalog(spark, data_dir).offers())


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of airline, both airports, cabin and stops."""
    return profile.value_counts(Catalog(spark, data_dir).offers())


VALUE_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS flights "
    f"FROM flight_offers WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in profile.VALUE_COUNT_COLUMNS
)


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct airlines, origins, destinations and cabins, as the quote form lists them."""
    return profile.category_domains(Catalog(spark, data_dir).offers())


CATEGORY_DOMAINS_SQL = "WITH v AS (" + "\nUNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM flight_offers WHERE {c} IS NOT NULL"
    for c in profile.FORM_COLUMNS
) + """)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") AS INTEGER) AS position
FROM v"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty most frequent airlines, origins and destinations."""
    return profile.top_categories(Catalog(spark, data_dir).offers())


TOP_CATEGORIES_SQL = "WITH c AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS flights FROM flight_offers "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ("airline", "from_airport", "to_airport")
) + """), r AS (
SELECT column_name, value, CAST(flights AS BIGINT) AS flights,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY flights DESC, value COLLATE "C") AS INTEGER) AS rank
FROM c)
SELECT * FROM r WHERE rank <= 30"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten offers with the smallest flight_id, columns as stored."""
    return profile.preview_rows(_raw_offers(spark, data_dir))


PREVIEW_ROWS_SQL = "SELECT * FROM flight_offers ORDER BY flight_id LIMIT 10"


def exploration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, types, missing values, numeric summary and duplicates as one long table."""
    offers = Catalog(spark, data_dir).offers()
    shape = profile.shape_and_missing(offers)
    desc = profile.describe_offers(spark, offers, offer_frequencies(spark, data_dir))
    stats = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    desc_rows = desc.select(
        "column_name",
        F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats])).alias("s"),
    ).select(F.lit("describe").alias("section"), "column_name", "s.statistic", "s.value")
    dups = profile.duplicate_count(_raw_offers(spark, data_dir)).select(
        F.lit("duplicates").alias("section"), F.lit("*").alias("column_name"),
        F.lit("duplicate_rows").alias("statistic"), F.col("duplicate_rows").cast("double").alias("value"),
    )
    return shape.unionByName(desc_rows).unionByName(dups)
