"""The clean offers table and the quarantine beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens import workspace
from farelens.operators import cleaning
from farelens.plans.sqlviews import clock_text_sql
from farelens.sources.tables import Catalog


def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean offers and the quarantined rows; return the clean offers."""
    offers = spark.read.parquet(Catalog(spark, data_dir).path("flight_offers"))
    out = workspace.fresh(spark, data_dir, "clean_offers")
    cleaning.quarantined_offers(offers).write.parquet(f"{out}/quarantine")
    cleaning.clean_offers(offers).write.parquet(f"{out}/offers")
    return spark.read.parquet(f"{out}/offers")


_TRIMMED = "nullif(trim({0}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')"

CLEAN_OFFERS_SQL = f"""
WITH spelled AS (SELECT {_TRIMMED.format('airline')} AS name, count(*) AS n FROM flight_offers GROUP BY 1),
carriers AS (SELECT lower(name) AS carrier, first(name ORDER BY n DESC, name) AS name FROM spelled WHERE name IS NOT NULL GROUP BY 1),
standard AS (
  SELECT flight_id, c.name AS airline, upper({_TRIMMED.format('from_airport')}) AS from_airport,
         upper({_TRIMMED.format('to_airport')}) AS to_airport, {clock_text_sql('departure_time')} AS departure_time,
         {clock_text_sql('arrival_time')} AS arrival_time, duration_minutes, stops,
         CASE lower({_TRIMMED.format('cabin')}) WHEN 'economy' THEN 'Economy' WHEN 'premium economy' THEN 'Premium Economy'
              WHEN 'business' THEN 'Business' WHEN 'first' THEN 'First' WHEN 'first class' THEN 'First' END AS cabin,
         price, available_seats
  FROM flight_offers LEFT JOIN carriers c ON lower({_TRIMMED.format('airline')}) = c.carrier
  WHERE price > 0 AND NOT isnan(price) AND duration_minutes > 0)
SELECT min(flight_id) AS flight_id, airline, from_airport, to_airport, departure_time, arrival_time, duration_minutes,
       stops, cabin, price, available_seats, count(*) AS copies
FROM standard GROUP BY ALL
"""
