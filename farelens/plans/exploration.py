"""Exploration jobs: processed table, derived columns, outliers, distributions,
correlations and the leakage diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens import workspace
from farelens.operators import features, stats
from farelens.operators.profile import column_cardinality
from farelens.plans.frequencies import offer_frequencies
from farelens.plans.sqlviews import PROCESSED_CTE
from farelens.sources.tables import Catalog

PRICE_SERIES = ["price", "price_log"]

CORRELATION_COLUMNS = [
    "duration_minutes", "stops", "available_seats", "price", "price_log",
    "departure_hour", "arrival_hour", "price_per_hour", "duration_x_stops",
]

TARGET_CANDIDATES = [
    "duration_minutes", "stops", "available_seats", "price_log", "departure_hour", "arrival_hour",
    "price_per_hour", "route_frequency", "duration_x_stops", "is_red_eye", "is_overnight",
]

COLLINEAR_COLUMNS = ["duration_minutes", "price", "price_per_hour", "stops", "available_seats"]


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.processed_flights(Catalog(spark, data_dir).offers())


def _fare_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_frequencies(spark, data_dir).where(F.col("series").isin(PRICE_SERIES))


def _fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.fences_from_frequencies(offer_frequencies(spark, data_dir))


def _fenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed offers with the exploration columns (needs the price_log fences)."""
    processed = _processed(spark, data_dir)
    return features.add_exploration_columns(processed, _fences(spark, data_dir))


def _derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed offers with exploration columns (no capped price) and route frequency."""
    return features.route_frequency(_unfenced(spark, data_dir))


def _unfenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed offers with the exploration columns except the capped log price."""
    return features.add_exploration_columns(_processed(spark, data_dir))


def processed_flights_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed flights table (offers plus log price, hours and periods), return it."""
    out = workspace.fresh(spark, data_dir, "processed_flights")
    _processed(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out)


PROCESSED_FLIGHTS_BUILD_SQL = f"WITH {PROCESSED_CTE} SELECT * REPLACE (CAST(departure_hour AS INTEGER) AS departure_hour, CAST(arrival_hour AS INTEGER) AS arrival_hour) FROM processed"


def exploration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook's exploration and modelling columns for every offer."""
    return _fenced(spark, data_dir).select(
        "flight_id", "price_log_capped", "price_per_hour", "stop_category", "duration_x_stops",
        "is_red_eye", "is_overnight", "cabin_encoded", "duration_hours", "duration_rest",
    )


def route_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer with the number of offers on its directed route."""
    return features.route_frequency(Catalog(spark, data_dir).offers()).select(
        "flight_id", "from_airport", "to_airport", "route_frequency"
    )


ROUTE_FREQUENCY_SQL = """
WITH r AS (SELECT from_airport, to_airport, count(*) AS n FROM flight_offers
           WHERE from_airport IS NOT NULL AND to_airport IS NOT NULL GROUP BY 1, 2)
SELECT o.flight_id, o.from_airport, o.to_airport, CAST(r.n AS BIGINT) AS route_frequency
FROM flight_offers o LEFT JOIN r ON o.from_airport = r.from_airport AND o.to_airport = r.to_airport
"""


def airport_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer's airports labelled 'CODE — name' when the code is known."""
    cat = Catalog(spark, data_dir)
    return features.airport_labels(cat.offers(), cat.airports()).select(
        "flight_id", F.col("from_airport_label").alias("from_label"), F.col("to_airport_label").alias("to_label")
    )


AIRPORT_LABELS_SQL = """
SELECT o.flight_id,
       CASE WHEN a.name IS NOT NULL THEN o.from_airport || ' — ' || a.name ELSE o.from_airport END AS from_label,
       CASE WHEN b.name IS NOT NULL THEN o.to_airport || ' — ' || b.name ELSE o.to_airport END AS to_label
FROM flight_offers o LEFT JOIN airports a ON a.code = o.from_airport LEFT JOIN airports b ON b.code = o.to_airport
"""


def feature_set_projection(spark: SparkSession, data_dir: str, feature_set: str = "core") -> DataFrame:
    """flight_id, a named feature set and price_log for every offer."""
    if "price_log_capped" in features.FEATURE_SETS.get(feature_set, []):
        derived = features.route_frequency(_fenced(spark, data_dir))
    else:
        derived = _derived(spark, data_dir)
    return features.feature_set_projection(derived, feature_set)


FEATURE_SET_PROJECTION_SQL = f"""
WITH {PROCESSED_CTE}
SELECT flight_id, airline, from_airport, to_airport, cabin, stops, duration_minutes, available_seats,
       departure_period, arrival_period, price_log FROM processed
"""


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, IQR and outlier fences of log price."""
    return _fences(spark, data_dir)


_FENCES_SQL = """fences AS (
  SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM (SELECT quantile_cont(price_log, 0.25) AS q1, quantile_cont(price_log, 0.75) AS q3 FROM processed))"""

IQR_FENCES_SQL = f"WITH {PROCESSED_CTE}, {_FENCES_SQL} SELECT * FROM fences"


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based log-price quartiles and fences for very large tables."""
    return stats.approx_iqr_fences(_processed(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers whose log price lies strictly outside the fences."""
    return stats.iqr_outliers(_processed(spark, data_dir), _fences(spark, data_dir))


IQR_OUTLIERS_SQL = f"""
WITH {PROCESSED_CTE}, {_FENCES_SQL}
SELECT flight_id, price, price_log, CASE WHEN price_log < lower_fence THEN 'low' ELSE 'high' END AS side
FROM processed, fences WHERE price_log < lower_fence OR price_log > upper_fence
"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of fare and log fare."""
    return stats.equal_width_bins(_fare_frequencies(spark, data_dir), 50)


def capped_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of log fare after capping at the outlier fences."""
    return stats.histogram(_fenced(spark, data_dir), {"capped": "price_log_capped"}, 50).drop("series")


def histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare and log fare histograms with an automatically chosen bin width."""
    return stats.histogram_auto(spark, _fare_frequencies(spark, data_dir))


def kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of fare and log fare on a 200-point grid."""
    return stats.kde_curve(_fare_frequencies(spark, data_dir), 200)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric features, pairwise complete."""
    return stats.correlation_matrix(_unfenced(spark, data_dir), CORRELATION_COLUMNS)


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration against stops, and route frequency against fare."""
    derived = features.route_frequency(Catalog(spark, data_dir).offers())
    return stats.pair_correlations(derived, [("duration_minutes", "stops"), ("route_frequency", "price")])


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine numeric features most positively correlated with fare."""
    return stats.target_correlations(_derived(spark, data_dir), TARGET_CANDIDATES, "price", 9)


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of five key columns with |r| above 0.8."""
    return stats.collinear_pairs(_unfenced(spark, data_dir), COLLINEAR_COLUMNS, 0.8)


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target correlations, collinear pairs, target-derived columns, route correlation and
    category cardinalities, as one (check, subject, value, flagged) table.

    Every correlation comes from one set of sums and the cardinalities from one
    more; the few result rows are then arranged into the report.
    """
    derived = _derived(spark, data_dir)
    target_pairs = [(c, "price") for c in TARGET_CANDIDATES]
    collinear = [(COLLINEAR_COLUMNS[i], COLLINEAR_COLUMNS[j])
                 for i in range(len(COLLINEAR_COLUMNS)) for j in range(i + 1, len(COLLINEAR_COLUMNS))]
    pairs = list(dict.fromkeys(target_pairs + collinear + [("route_frequency", "price")]))
    r = {(row.col_a, row.col_b): row.r for row in stats.pair_pearson(derived, pairs).collect()}
    ranked = sorted(TARGET_CANDIDATES, key=lambda c: (r[(c, "price")] is None, -(r[(c, "price")] or 0.0), c))
    rows = [("target_corr", c, r[(c, "price")], False) for c in ranked[:9]]
    rows += [("collinear", f"{a}|{b}", r[(a, b)], True) for a, b in collinear if r[(a, b)] is not None and abs(r[(a, b)]) > 0.8]
    rows += [("derived", "price_per_hour", None, True)]
    rows += [("route_corr", "route_frequency", r[("route_frequency", "price")], False)]
    card = {row.column_name: row.distinct_values for row in
            column_cardinality(derived, ["airline", "from_airport", "to_airport", "cabin"]).collect()}
    rows += [("cardinality", c, float(card[c]), False) for c in ["airline", "from_airport", "to_airport", "cabin"]]
    return spark.createDataFrame(rows, "check string, subject string, value double, flagged boolean")


# ---------------------------------------------------------------- the same results in SQL

_DERIVED_CTE = f"""{PROCESSED_CTE}, {_FENCES_SQL},
routes AS (SELECT from_airport, to_airport, count(*) AS route_frequency FROM offers
           WHERE from_airport IS NOT NULL AND to_airport IS NOT NULL GROUP BY 1, 2),
derived AS (
  SELECT p.*,
    CASE WHEN price_log < lower_fence THEN lower_fence WHEN price_log > upper_fence THEN upper_fence
         ELSE price_log END AS price_log_capped,
    CASE WHEN duration_minutes <> 0 THEN price / (duration_minutes / 60.0) END AS price_per_hour,
    CASE stops WHEN 0 THEN 'Non-stop' WHEN 1 THEN '1 Stop' WHEN 2 THEN '2+ Stops' END AS stop_category,
    duration_minutes * stops AS duration_x_stops,
    CASE WHEN departure_hour >= 22 OR departure_hour <= 4 THEN 1 ELSE 0 END AS is_red_eye,
    CASE WHEN arrival_hour < departure_hour THEN 1 ELSE 0 END AS is_overnight,
    CASE cabin WHEN 'Economy' THEN 0 WHEN 'Premium Economy' THEN 1 WHEN 'Business' THEN 2 WHEN 'First' THEN 3
         END AS cabin_encoded,
    CAST(floor(duration_minutes / 60) AS BIGINT) AS duration_hours,
    CAST(duration_minutes - 60 * floor(duration_minutes / 60) AS BIGINT) AS duration_rest,
    r.route_frequency
  FROM processed p CROSS JOIN fences
  LEFT JOIN routes r ON r.from_airport = p.from_airport AND r.to_airport = p.to_airport)"""

EXPLORATION_FEATURES_SQL = f"""
WITH {_DERIVED_CTE}
SELECT flight_id, price_log_capped, price_per_hour, stop_category, duration_x_stops, is_red_eye, is_overnight,
       cabin_encoded, duration_hours, duration_rest FROM derived
"""


def _pearson_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN count({a}) >= 2 AND var_pop({a}) > 0 THEN 1.0 END"
    n, sxx, syy, sxy = (f"regr_count({b}, {a})", f"regr_sxx({b}, {a})", f"regr_syy({b}, {a})", f"regr_sxy({b}, {a})")
    return f"CASE WHEN {n} >= 2 AND {sxx} > 0 AND {syy} > 0 THEN {sxy} / sqrt({sxx} * {syy}) END"


CORRELATION_MATRIX_SQL = f"WITH {_DERIVED_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_pearson_sql(*sorted((a, b), key=CORRELATION_COLUMNS.index))} AS r FROM derived"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)

PAIR_CORRELATION_SQL = f"WITH {_DERIVED_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{a}|{b}' AS pair, {_pearson_sql(a, b)} AS r FROM derived"
    for a, b in [("duration_minutes", "stops"), ("route_frequency", "price")]
)

TARGET_CORRELATIONS_SQL = f"WITH {_DERIVED_CTE}, t AS (\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_pearson_sql(c, 'price')} AS r FROM derived" for c in TARGET_CANDIDATES
) + """)
SELECT column_name, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, column_name COLLATE "C") AS INTEGER) AS rank
FROM t QUALIFY rank <= 9"""

COLLINEAR_PAIRS_SQL = f"WITH {_DERIVED_CTE}, c AS (\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_pearson_sql(a, b)} AS r FROM derived"
    for i, a in enumerate(COLLINEAR_COLUMNS) for b in COLLINEAR_COLUMNS[i + 1:]
) + ")\nSELECT * FROM c WHERE abs(r) > 0.8"

_BINS_SQL = """
s AS (SELECT series, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY series),
b AS (SELECT series, lo, (hi - lo) / 50 AS w, hi, i AS bin FROM s, range(1, 51) t(i)),
e AS (SELECT series, bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, hi FROM b)
SELECT e.series, CAST(e.bin AS INTEGER) AS bin, e.bin_low, e.bin_high,
       CAST(count(v.x) AS BIGINT) AS count
FROM e LEFT JOIN v ON v.series = e.series AND v.x >= e.bin_low AND (v.x < e.bin_high OR (e.bin = 50 AND v.x <= e.hi))
GROUP BY 1, 2, 3, 4
"""

PRICE_HISTOGRAM_SQL = f"""
WITH {PROCESSED_CTE},
v AS (SELECT 'price' AS series, price AS x FROM processed WHERE price IS NOT NULL
      UNION ALL SELECT 'price_log', price_log FROM processed WHERE price_log IS NOT NULL),{_BINS_SQL}"""

CAPPED_PRICE_HISTOGRAM_SQL = f"""
SELECT bin, bin_low, bin_high, count FROM (
WITH {_DERIVED_CTE},
v AS (SELECT 'capped' AS series, price_log_capped AS x FROM derived WHERE price_log_capped IS NOT NULL),{_BINS_SQL})
"""
