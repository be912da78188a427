"""Market jobs behind the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens import workspace
from farelens.operators import market
from farelens.operators.features import processed_flights, route_sizes as route_sizes_op
from farelens.operators.profile import preview_rows
from farelens.operators.similar import most_common_airline
from farelens.plans.sqlviews import OFFERS_CTE, PROCESSED_CTE
from farelens.sources.tables import Catalog


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers, mean fare, airlines, routes and mean duration in hours."""
    return market.market_kpis(Catalog(spark, data_dir).offers())


MARKET_KPIS_SQL = f"""
WITH {OFFERS_CTE}
SELECT CAST(count(*) AS BIGINT) AS flights, avg(price) AS mean_price,
       CAST(count(DISTINCT airline) AS BIGINT) AS airlines,
       CAST((SELECT count(*) FROM (SELECT DISTINCT from_airport, to_airport FROM offers
             WHERE from_airport IS NOT NULL AND to_airport IS NOT NULL)) AS BIGINT) AS routes,
       avg(duration_minutes) / 60.0 AS mean_duration_hours
FROM offers
"""


def route_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed routes."""
    return market.route_count(Catalog(spark, data_dir).offers())


ROUTE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS routes FROM (SELECT DISTINCT from_airport, to_airport FROM flight_offers
WHERE from_airport IS NOT NULL AND to_airport IS NOT NULL)
"""


def route_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers on each directed route."""
    return route_sizes_op(Catalog(spark, data_dir).offers())


ROUTE_SIZES_SQL = """
SELECT from_airport, to_airport, CAST(count(*) AS BIGINT) AS flights FROM flight_offers
WHERE from_airport IS NOT NULL AND to_airport IS NOT NULL GROUP BY from_airport, to_airport
"""


def avg_price_by_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per cabin as stored."""
    return market.avg_price_by_cabin(Catalog(spark, data_dir).offers())


AVG_PRICE_BY_CABIN_SQL = f"""
WITH {OFFERS_CTE} SELECT cabin, avg(price) AS mean_price FROM offers WHERE cabin IS NOT NULL GROUP BY cabin
"""


def avg_price_by_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per stop count with the dashboard label."""
    return market.avg_price_by_stops(Catalog(spark, data_dir).offers())


AVG_PRICE_BY_STOPS_SQL = f"""
WITH {OFFERS_CTE}
SELECT stops, CASE stops WHEN 0 THEN 'Non-stop' WHEN 1 THEN '1 Stop' WHEN 2 THEN '2+ Stops' END AS stop_label,
       avg(price) AS mean_price
FROM offers WHERE stops IS NOT NULL GROUP BY stops
"""


def avg_price_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per departure period, with the period's display rank."""
    return market.avg_price_by_period(processed_flights(Catalog(spark, data_dir).offers()))


AVG_PRICE_BY_PERIOD_SQL = f"""
WITH {PROCESSED_CTE}
SELECT departure_period,
       CAST(CASE departure_period WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 3 ELSE 4 END
            AS INTEGER) AS period_rank,
       avg(price) AS mean_price
FROM processed GROUP BY departure_period
"""


def avg_price_by_clock_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean fare per raw departure and arrival clock text."""
    return market.avg_price_by_clock_time(Catalog(spark, data_dir).offers())


_CLOCK_CTE = f"""{OFFERS_CTE}, c AS (
  SELECT 'departure' AS time_kind, departure_time AS clock_time, price FROM offers WHERE departure_time IS NOT NULL
  UNION ALL SELECT 'arrival', arrival_time, price FROM offers WHERE arrival_time IS NOT NULL)"""

AVG_PRICE_BY_CLOCK_TIME_SQL = f"""
WITH {_CLOCK_CTE}
SELECT time_kind, clock_time, CAST(count(*) AS BIGINT) AS flights, avg(price) AS mean_price
FROM c GROUP BY time_kind, clock_time
"""


def median_price_by_clock_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median fare per raw departure and arrival clock text."""
    return market.median_price_by_clock_time(Catalog(spark, data_dir).offers())


MEDIAN_PRICE_BY_CLOCK_TIME_SQL = f"""
WITH {_CLOCK_CTE}
SELECT time_kind, clock_time, quantile_cont(price, 0.5) AS median_price FROM c GROUP BY time_kind, clock_time
"""


def approx_median_price_by_clock_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median fare per raw clock text for very large tables."""
    return market.approx_median_price_by_clock_time(Catalog(spark, data_dir).offers())


def airline_cabin_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per airline and cabin with a 95% normal-approximation interval."""
    return market.airline_cabin_price(Catalog(spark, data_dir).offers())


AIRLINE_CABIN_PRICE_SQL = f"""
WITH {OFFERS_CTE}, g AS (
  SELECT airline, cabin, CAST(count(price) AS BIGINT) AS flights, avg(price) AS mean_price,
         CASE WHEN count(price) >= 2 THEN stddev_samp(price) END AS std_price
  FROM offers WHERE airline IS NOT NULL AND cabin IS NOT NULL GROUP BY airline, cabin)
SELECT *, mean_price - 1.96 * std_price / sqrt(flights) AS ci_low, mean_price + 1.96 * std_price / sqrt(flights) AS ci_high
FROM g
"""


def top_airlines_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airlines with the highest mean fare."""
    return market.top_airlines_by_price(Catalog(spark, data_dir).offers())


TOP_AIRLINES_BY_PRICE_SQL = f"""
WITH {OFFERS_CTE}, m AS (
  SELECT airline, avg(price) AS mean_price FROM offers WHERE airline IS NOT NULL AND price IS NOT NULL GROUP BY airline)
SELECT airline, mean_price, CAST(row_number() OVER (ORDER BY mean_price DESC, airline COLLATE "C") AS INTEGER) AS rank
FROM m QUALIFY rank <= 10
"""


def route_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: offers, mean and median fare, and both airport names."""
    cat = Catalog(spark, data_dir)
    return market.route_fare_summary(cat.offers(), cat.airports())


ROUTE_FARE_SUMMARY_SQL = f"""
WITH {OFFERS_CTE}, r AS (
  SELECT from_airport, to_airport, CAST(count(*) AS BIGINT) AS flights, avg(price) AS mean_price,
         quantile_cont(price, 0.5) AS median_price
  FROM offers WHERE from_airport IS NOT NULL AND to_airport IS NOT NULL GROUP BY from_airport, to_airport)
SELECT r.*, a.name AS from_name, b.name AS to_name
FROM r LEFT JOIN airports a ON a.code = r.from_airport LEFT JOIN airports b ON b.code = r.to_airport
"""


def carrier_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of a route's offers and its mean fare relative to the route's."""
    return market.carrier_route_share(Catalog(spark, data_dir).offers())


CARRIER_ROUTE_SHARE_SQL = f"""
WITH {OFFERS_CTE},
known AS (SELECT * FROM offers WHERE from_airport IS NOT NULL AND to_airport IS NOT NULL AND airline IS NOT NULL),
routes AS (SELECT from_airport, to_airport, count(*) AS n, avg(price) AS mean FROM known GROUP BY ALL)
SELECT k.from_airport, k.to_airport, k.airline, count(*) AS flights, count(*) / any_value(r.n) AS share,
       avg(k.price) AS mean_price, avg(k.price) / nullif(any_value(r.mean), 0) AS relative_fare
FROM known k JOIN routes r ON k.from_airport = r.from_airport AND k.to_airport = r.to_airport
GROUP BY 1, 2, 3
"""


def market_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard: write the panels table and the ten-row preview, return the panels."""
    offers = Catalog(spark, data_dir).offers()
    out = workspace.fresh(spark, data_dir, "dashboard")
    market.market_dashboard(processed_flights(offers)).write.parquet(f"{out}/panels")
    preview_rows(spark.read.parquet(Catalog(spark, data_dir).path("flight_offers"))).write.parquet(f"{out}/preview")
    return spark.read.parquet(f"{out}/panels")


MARKET_DASHBOARD_SQL = f"""
WITH {PROCESSED_CTE},
kpi AS (
  SELECT CAST(count(*) AS DOUBLE) AS flights, avg(price) AS mean_price,
         CAST(count(DISTINCT airline) AS DOUBLE) AS airlines,
         CAST((SELECT count(*) FROM (SELECT DISTINCT from_airport, to_airport FROM offers
               WHERE from_airport IS NOT NULL AND to_airport IS NOT NULL)) AS DOUBLE) AS routes,
         avg(duration_minutes) / 60.0 AS mean_duration_hours FROM offers),
am AS (SELECT airline, avg(price) AS m FROM offers WHERE airline IS NOT NULL GROUP BY airline HAVING count(price) > 0)
SELECT 'kpi' AS panel, 'flights' AS group_key, flights AS value FROM kpi
UNION ALL SELECT 'kpi', 'mean_price', mean_price FROM kpi
UNION ALL SELECT 'kpi', 'airlines', airlines FROM kpi
UNION ALL SELECT 'kpi', 'routes', routes FROM kpi
UNION ALL SELECT 'kpi', 'mean_duration_hours', mean_duration_hours FROM kpi
UNION ALL SELECT 'cabin', cabin, avg(price) FROM offers WHERE cabin IS NOT NULL GROUP BY cabin
UNION ALL SELECT 'stops', CAST(stops AS VARCHAR), avg(price) FROM offers WHERE stops IS NOT NULL GROUP BY stops
UNION ALL SELECT 'period', departure_period, avg(price) FROM processed GROUP BY departure_period
UNION ALL SELECT 'airline', airline, m FROM (SELECT * FROM am ORDER BY m DESC, airline COLLATE "C" LIMIT 10)
"""


def similar_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten offers comparable to the default itinerary: busiest airline, Economy, 300 minutes."""
    from farelens.operators.similar import similar_flights as op

    offers = Catalog(spark, data_dir).offers()
    return op(offers, most_common_airline(offers), "Economy", 300)


SIMILAR_FLIGHTS_SQL = f"""
WITH {OFFERS_CTE},
a AS (SELECT airline FROM offers WHERE airline IS NOT NULL GROUP BY airline ORDER BY count(*) DESC, airline COLLATE "C" LIMIT 1)
SELECT flight_id, airline, from_airport, to_airport, duration_minutes, stops, price FROM offers
WHERE airline = (SELECT airline FROM a) AND cabin = 'Economy' AND duration_minutes BETWEEN 240 AND 360
ORDER BY flight_id LIMIT 10
"""
