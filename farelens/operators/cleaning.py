"""Clean offers: one spelling per carrier, airport, cabin and clock time, one row per relisted offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.clock import clock_text
from farelens.operators.dims import sized_broadcast

WHITE_SPACE = " \t\n\r\f\v"
CABIN_SPELLINGS = {
    "economy": "Economy",
    "premium economy": "Premium Economy",
    "business": "Business",
    "first": "First",
    "first class": "First",
}


def trimmed(name: str) -> Column:
    """Text without outer white space; NULL when nothing is left."""
    return F.nullif(F.btrim(F.col(name), F.lit(WHITE_SPACE)), F.lit(""))


def cabin_name(name: str) -> Column:
    spellings = F.create_map(*[F.lit(t) for pair in CABIN_SPELLINGS.items() for t in pair])
    return F.try_element_at(spellings, F.lower(trimmed(name)))


def carrier_names(offers: DataFrame) -> DataFrame:
    """``carrier, name``: each airline in lower case and its most frequent spelling, ties by code point."""
    spelled = offers.select(trimmed("airline").alias("name")).where("name IS NOT NULL").groupBy("name").count()
    best = F.min(F.struct((-F.col("count")).alias("rows"), "name"))
    return spelled.groupBy(F.lower("name").alias("carrier")).agg(best["name"].alias("name"))


def unusable_reason() -> Column:
    """Why an offer cannot be used, or NULL: no fare or duration above 0."""
    price, minutes = F.nanvl("price", F.lit(None).cast("double")), F.col("duration_minutes")
    return F.when(F.coalesce(price <= 0, F.lit(True)), "no_fare").when(F.coalesce(minutes <= 0, F.lit(True)), "no_duration")


def quarantined_offers(offers: DataFrame) -> DataFrame:
    """Unusable offers as they came, with a ``reason``."""
    return offers.withColumn("reason", unusable_reason()).where("reason IS NOT NULL")


def clean_offers(offers: DataFrame) -> DataFrame:
    """Usable offers in one spelling; ``copies`` rows that then agree in all but the id become one.

    The carrier table has a row per airline and is broadcast after a check of its size. Merging
    counts before the shuffle, so an offer relisted many times costs one row per task.
    """
    usable = offers.where(unusable_reason().isNull()).withColumn("carrier", F.lower(trimmed("airline")))
    named = usable.join(sized_broadcast(carrier_names(offers)), "carrier", "left")
    standard = named.select(
        "flight_id",
        F.col("name").alias("airline"),
        *[F.upper(trimmed(c)).alias(c) for c in ("from_airport", "to_airport")],
        *[clock_text(c).alias(c) for c in ("departure_time", "arrival_time")],
        "duration_minutes", "stops", cabin_name("cabin").alias("cabin"), "price", "available_seats",
    )
    content = standard.columns[1:]
    merged = standard.groupBy(*content).agg(F.min("flight_id").alias("flight_id"), F.count(F.lit(1)).alias("copies"))
    return merged.select("flight_id", *content, "copies")
