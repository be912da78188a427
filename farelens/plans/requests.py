"""Jobs over quote requests: form checks, display texts and comparable offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import requests as ops
from farelens.operators.similar import similar_flights_batch as similar_batch_op
from farelens.plans.sqlviews import clock_hour_sql
from farelens.sources.tables import Catalog, distinct_requests


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_requests(Catalog(spark, data_dir).requests())


_REQ_CTE = "req AS (SELECT DISTINCT ON (request_id) * FROM quote_requests)"


def _code_sql(c: str) -> str:
    return f"(CASE WHEN strpos({c}, ' — ') > 0 THEN split_part({c}, ' — ', 1) ELSE {c} END)"


def airport_code_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes of the labels chosen in the quote form."""
    return ops.airport_code_from_label(_requests(spark, data_dir))


AIRPORT_CODE_FROM_LABEL_SQL = f"""
WITH {_REQ_CTE}
SELECT request_id, {_code_sql('from_airport')} AS from_code, {_code_sql('to_airport')} AS to_code FROM req
"""


def duration_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose clock times disagree with the stated duration."""
    return ops.duration_mismatch(_requests(spark, data_dir))


_EXPECTED = (
    f"CAST((({clock_hour_sql('arrival_time')} - {clock_hour_sql('departure_time')}) % 24 + 24) % 24 * 60 AS BIGINT)"
)

DURATION_MISMATCH_SQL = f"""
WITH {_REQ_CTE}, e AS (SELECT request_id, duration_minutes, {_EXPECTED} AS expected_minutes FROM req)
SELECT request_id, expected_minutes,
       coalesce(expected_minutes > 0 AND expected_minutes <> duration_minutes, false) AS flagged
FROM e
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flag per form rule for every request."""
    cat = Catalog(spark, data_dir)
    return ops.validate_requests(distinct_requests(cat.requests()), cat.offers())


VALIDATE_REQUESTS_SQL = f"""
WITH {_REQ_CTE},
r AS (SELECT request_id, stops, duration_minutes, available_seats, airline, cabin,
             {_code_sql('from_airport')} AS f, {_code_sql('to_airport')} AS t FROM req),
ap AS (SELECT from_airport AS v FROM flight_offers UNION SELECT to_airport FROM flight_offers),
flags AS (
  SELECT request_id,
    coalesce(stops BETWEEN 0 AND 2, false) AS stops_ok,
    coalesce(duration_minutes BETWEEN 30 AND 1200, false) AS duration_ok,
    coalesce(available_seats BETWEEN 0 AND 300, false) AS seats_ok,
    coalesce(airline IN (SELECT airline FROM flight_offers WHERE airline IS NOT NULL), false) AS airline_ok,
    coalesce(f IN (SELECT v FROM ap WHERE v IS NOT NULL), false) AS from_ok,
    coalesce(t IN (SELECT v FROM ap WHERE v IS NOT NULL), false) AS to_ok,
    coalesce(cabin IN (SELECT cabin FROM flight_offers WHERE cabin IS NOT NULL), false) AS cabin_ok
  FROM r)
SELECT *, stops_ok AND duration_ok AND seats_ok AND airline_ok AND from_ok AND to_ok AND cabin_ok AS all_ok FROM flags
"""


def quote_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route, clock, duration and stop texts for every request."""
    return ops.quote_labels(_requests(spark, data_dir))


def _clock_text_sql(c: str) -> str:
    pat = "'^([0-9]{1,2}):([0-9]{1,2})$'"
    return (
        f"(CASE WHEN {clock_hour_sql(c)} IS NOT NULL THEN "
        f"lpad(CAST(CAST(regexp_extract({c}, {pat}, 1) AS INTEGER) AS VARCHAR), 2, '0') || ':' || "
        f"lpad(CAST(CAST(regexp_extract({c}, {pat}, 2) AS INTEGER) AS VARCHAR), 2, '0') END)"
    )


QUOTE_LABELS_SQL = f"""
WITH {_REQ_CTE}
SELECT request_id,
  {_code_sql('from_airport')} || ' → ' || {_code_sql('to_airport')} AS route_text,
  {_clock_text_sql('departure_time')} AS departure_text,
  {_clock_text_sql('arrival_time')} AS arrival_text,
  CAST(floor(duration_minutes / 60) AS BIGINT) || 'h ' || CAST(duration_minutes - 60 * floor(duration_minutes / 60) AS BIGINT) || 'm' AS duration_text,
  CASE WHEN stops = 0 THEN 'Non-stop' WHEN stops = 1 THEN '1 Stop' WHEN stops IS NOT NULL THEN stops || ' Stops' END AS stops_text
FROM req
"""


def similar_flights_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten comparable offers per request, with airport labels."""
    cat = Catalog(spark, data_dir)
    return similar_batch_op(distinct_requests(cat.requests()), cat.offers(), cat.airports())


SIMILAR_FLIGHTS_BATCH_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM quote_requests),
p AS (
  SELECT r.request_id, o.flight_id, o.airline, o.from_airport, o.to_airport, o.duration_minutes, o.stops,
         CASE WHEN isnan(o.price) THEN NULL ELSE o.price END AS price,
         row_number() OVER (PARTITION BY r.request_id ORDER BY o.flight_id) AS rank
  FROM req r JOIN flight_offers o ON o.airline = r.airline AND o.cabin = r.cabin
   AND abs(o.duration_minutes - r.duration_minutes) <= 60)
SELECT request_id, CAST(rank AS INTEGER) AS rank, flight_id, airline,
  CASE WHEN a.name IS NOT NULL THEN from_airport || ' — ' || a.name ELSE from_airport END AS from_label,
  CASE WHEN b.name IS NOT NULL THEN to_airport || ' — ' || b.name ELSE to_airport END AS to_label,
  duration_minutes, stops, price
FROM p LEFT JOIN airports a ON a.code = p.from_airport LEFT JOIN airports b ON b.code = p.to_airport
WHERE rank <= 10
"""
