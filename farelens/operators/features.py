"""Derived offer columns: log price, clock hours, periods and the notebook's extras.

All of these are projections (no shuffle) except ``route_frequency``, which needs one
aggregate, and ``exploration_features``, which needs the interquartile fences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.clock import clock_hour, time_period
from farelens.functions.codes import LABEL_SEPARATOR, cabin_ordinal, stop_label
from farelens.functions.price import log_price, price_per_hour
from farelens.operators.dims import settled, sized_broadcast

# Named model input sets. The label is always price_log.
CORE_FEATURES = [
    "airline",
    "from_airport",
    "to_airport",
    "cabin",
    "stops",
    "duration_minutes",
    "available_seats",
    "departure_period",
    "arrival_period",
]

FEATURE_SETS = {
    "core": CORE_FEATURES,
    "ordinal": [c for c in CORE_FEATURES if c != "cabin"]
    + ["cabin_encoded", "departure_hour", "arrival_hour", "is_overnight", "is_red_eye"],
    "core_plus": CORE_FEATURES + ["price_per_hour", "route_frequency"],
    "wide": [
        "airline",
        "from_airport",
        "to_airport",
        "duration_minutes",
        "stops",
        "cabin",
        "available_seats",
        "departure_hour",
        "arrival_hour",
        "departure_period",
        "arrival_period",
        "price_log_capped",
        "price_per_hour",
        "stop_category",
        "duration_x_stops",
        "is_red_eye",
        "is_overnight",
        "cabin_encoded",
        "duration_hours",
        "duration_rest",
        "route_frequency",
    ],
}

# Columns computed from the fare itself; a model given these sees its own label.
TARGET_DERIVED = ["price_log_capped", "price_per_hour"]

PROCESSED_COLUMNS = ["price_log", "departure_hour", "arrival_hour", "departure_period", "arrival_period"]


def processed_flights(offers: DataFrame) -> DataFrame:
    """Every offer plus price_log, departure/arrival hour and departure/arrival period."""
    dep_hour = clock_hour("departure_time")
    arr_hour = clock_hour("arrival_time")
    return offers.select(
        "*",
        log_price("price").alias("price_log"),
        dep_hour.alias("departure_hour"),
        arr_hour.alias("arrival_hour"),
        time_period(dep_hour).alias("departure_period"),
        time_period(arr_hour).alias("arrival_period"),
    )


def add_exploration_columns(processed: DataFrame, fences: DataFrame | None = None) -> DataFrame:
    """Add the exploration and modelling columns to processed offers.

    ``fences`` is the one-row output of ``iqr_fences`` (broadcast); without it the
    capped log price is left out, which spares the quantile computation for jobs that
    do not use it.
    """
    x = F.col("price_log")
    dep, arr = F.col("departure_hour"), F.col("arrival_hour")
    minutes, stops = F.col("duration_minutes"), F.col("stops")
    hours = F.floor(minutes / 60)
    capped = []
    out = processed
    if fences is not None:
        lo, hi = F.col("lower_fence"), F.col("upper_fence")
        out = processed.crossJoin(F.broadcast(fences.select("lower_fence", "upper_fence")))
        capped = [F.when(x < lo, lo).when(x > hi, hi).otherwise(x).alias("price_log_capped")]
    return out.select(
        *processed.columns,
        *capped,
        price_per_hour("price", "duration_minutes").alias("price_per_hour"),
        stop_label(stops).alias("stop_category"),
        (minutes * stops).alias("duration_x_stops"),
        F.when((dep >= 22) | (dep <= 4), 1).otherwise(0).cast("int").alias("is_red_eye"),
        F.when(arr < dep, 1).otherwise(0).cast("int").alias("is_overnight"),
        cabin_ordinal("cabin").alias("cabin_encoded"),
        hours.cast("bigint").alias("duration_hours"),
        (minutes - hours * 60).cast("bigint").alias("duration_rest"),
    )


def route_sizes(offers: DataFrame) -> DataFrame:
    """Offers per directed route (both airports non-null, values as stored)."""
    return (
        offers.where(F.col("from_airport").isNotNull() & F.col("to_airport").isNotNull())
        .groupBy("from_airport", "to_airport")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def route_frequency(offers: DataFrame) -> DataFrame:
    """Every offer with the number of offers on its directed route.

    Route sizes are counted first, then joined back on both airport columns. A NULL
    airport never matches, so its frequency is NULL. There is one count per route, so
    the counts are nearly always small enough to broadcast, and the offers stay where
    they are however busy a route is.
    """
    counts = settled(route_sizes(offers).withColumnRenamed("flights", "route_frequency"))
    return offers.join(counts, ["from_airport", "to_airport"], "left")


def airport_labels(offers: DataFrame, airports: DataFrame, columns=("from_airport", "to_airport")) -> DataFrame:
    """Add ``<col>_label`` = 'CODE — name' for known codes, the value itself otherwise."""
    names = sized_broadcast(airports.select(F.col("code"), F.col("name")))
    out = offers
    for c in columns:
        n = names.select(F.col("code").alias(f"_{c}_code"), F.col("name").alias(f"_{c}_name"))
        out = out.join(n, out[c] == n[f"_{c}_code"], "left")
        label = F.when(
            F.col(f"_{c}_name").isNotNull(), F.concat(F.col(c), F.lit(LABEL_SEPARATOR), F.col(f"_{c}_name"))
        ).otherwise(F.col(c))
        out = out.withColumn(f"{c}_label", label).drop(f"_{c}_code", f"_{c}_name")
    return out


def airport_names(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Add from_name and to_name: the airport name whose code equals the value exactly."""
    names = sized_broadcast(airports.select("code", "name"))
    out = routes
    for c, target in (("from_airport", "from_name"), ("to_airport", "to_name")):
        n = names.select(F.col("code").alias(f"_{target}_code"), F.col("name").alias(target))
        out = out.join(n, out[c] == n[f"_{target}_code"], "left").drop(f"_{target}_code")
    return out


def derived_offers(offers: DataFrame, fences: DataFrame) -> DataFrame:
    """Processed offers with exploration columns and route frequency: every derived column."""
    return route_frequency(add_exploration_columns(processed_flights(offers), fences))


def feature_set_projection(derived: DataFrame, feature_set: str = "core") -> DataFrame:
    """flight_id, the columns of a named feature set, and price_log; rows unfiltered."""
    if feature_set not in FEATURE_SETS:
        raise ValueError(f"unknown feature set {feature_set!r}; choose one of {sorted(FEATURE_SETS)}")
    return derived.select("flight_id", *FEATURE_SETS[feature_set], "price_log")
