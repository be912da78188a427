"""Market aggregates behind the dashboard: KPIs, fares by cabin, stops, period,
clock time, airline and route.

Group keys are used exactly as stored (case and spaces matter) and NULL keys are
dropped. Means skip missing prices. Every grouped mean is a hash aggregate with
partial aggregation, so a carrier or route holding a large share of the rows is
reduced on the map side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelens.functions.clock import period_rank
from farelens.functions.codes import stop_label
from farelens.operators.dims import settled
from farelens.operators.features import airport_names, route_sizes
from farelens.operators.frequencies import summarize_frequencies


def market_kpis(offers: DataFrame) -> DataFrame:
    """Offers, mean fare, distinct airlines, distinct directed routes, mean hours."""
    both = F.col("from_airport").isNotNull() & F.col("to_airport").isNotNull()
    return offers.agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        F.avg("price").alias("mean_price"),
        F.count_distinct("airline").cast("bigint").alias("airlines"),
        F.count_distinct(F.when(both, F.struct("from_airport", "to_airport"))).cast("bigint").alias("routes"),
        (F.avg("duration_minutes") / 60.0).alias("mean_duration_hours"),
    )


def route_count(offers: DataFrame) -> DataFrame:
    """Number of distinct directed routes with both airports present."""
    return route_sizes(offers).agg(F.count(F.lit(1)).cast("bigint").alias("routes"))


def mean_price_by(offers: DataFrame, key: str) -> DataFrame:
    """Mean of non-null prices per non-null value of ``key``."""
    return offers.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg("price").alias("mean_price"))


def avg_price_by_cabin(offers: DataFrame) -> DataFrame:
    return mean_price_by(offers, "cabin")


def avg_price_by_stops(offers: DataFrame) -> DataFrame:
    """Mean fare per stop count, labelled after grouping (3 or more stops: no label)."""
    return mean_price_by(offers, "stops").select("stops", stop_label("stops").alias("stop_label"), "mean_price")


def avg_price_by_period(processed: DataFrame) -> DataFrame:
    """Mean fare per departure period with its display rank (Morning 1 ... Night 4)."""
    return (
        processed.groupBy("departure_period")
        .agg(F.avg("price").alias("mean_price"))
        .select("departure_period", period_rank("departure_period").alias("period_rank"), "mean_price")
    )


def _clock_groups(offers: DataFrame) -> DataFrame:
    """(time_kind, clock_time, price) for departure and arrival texts, unparsed."""
    parts = F.array(
        F.struct(F.lit("departure").alias("time_kind"), F.col("departure_time").alias("clock_time"), F.col("price")),
        F.struct(F.lit("arrival").alias("time_kind"), F.col("arrival_time").alias("clock_time"), F.col("price")),
    )
    return offers.select(F.explode(parts).alias("p")).select("p.*").where(F.col("clock_time").isNotNull())


def avg_price_by_clock_time(offers: DataFrame) -> DataFrame:
    """Rows and mean fare per raw departure text and per raw arrival text."""
    return _clock_groups(offers).groupBy("time_kind", "clock_time").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"), F.avg("price").alias("mean_price")
    )


def median_price_by_clock_time(offers: DataFrame) -> DataFrame:
    """Exact median fare per raw clock text.

    Fares are counted per clock text first, then all texts are ranked side by side; no task holds
    the fares of a text in memory.
    """
    keys = ["time_kind", "clock_time"]
    counted = _clock_groups(offers).groupBy(*keys, F.col("price").alias("x")).agg(F.count(F.lit(1)).alias("n"))
    return summarize_frequencies(counted, [0.5], keys).select(*keys, F.col("quantiles")[0].alias("median_price"))


def approx_median_price_by_clock_time(offers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median fare per raw clock text from a fixed-size quantile sketch (rank error n / accuracy)."""
    return _clock_groups(offers).groupBy("time_kind", "clock_time").agg(
        F.percentile_approx("price", 0.5, accuracy).alias("median_estimate")
    )


def airline_cabin_price(offers: DataFrame, z: float = 1.96) -> DataFrame:
    """Mean fare per airline and cabin with a normal-approximation interval.

    The interval is mean +/- z * s / sqrt(n): one pass and deterministic, where a
    bootstrap would resample every group.
    """
    g = offers.where(F.col("airline").isNotNull() & F.col("cabin").isNotNull()).groupBy("airline", "cabin").agg(
        F.count("price").cast("bigint").alias("flights"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("std_raw"),
    )
    std = F.when(F.col("flights") >= 2, F.col("std_raw"))
    half = F.lit(z) * F.col("std_price") / F.sqrt(F.col("flights"))
    return g.select("airline", "cabin", "flights", "mean_price", std.alias("std_price")).select(
        "*", (F.col("mean_price") - half).alias("ci_low"), (F.col("mean_price") + half).alias("ci_high")
    )


def top_airlines_by_price(offers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airlines with the highest mean fare (no minimum sample), ties by name."""
    means = mean_price_by(offers, "airline").where(F.col("mean_price").isNotNull())
    top = means.orderBy(F.col("mean_price").desc(), F.col("airline")).limit(k)
    w = Window.orderBy(F.col("mean_price").desc(), F.col("airline"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def route_fare_summary(offers: DataFrame, airports: DataFrame) -> DataFrame:
    """Per directed route: offers, mean and exact median fare, and both airport names."""
    routes = (
        offers.where(F.col("from_airport").isNotNull() & F.col("to_airport").isNotNull())
        .groupBy("from_airport", "to_airport")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            F.avg("price").alias("mean_price"),
            F.median("price").alias("median_price"),
        )
    )
    return airport_names(routes, airports)


def carrier_route_share(offers: DataFrame) -> DataFrame:
    """Per directed route and carrier: share of the offers, and mean fare relative to the route's.

    Offers are first reduced to one row per carrier and route; the route's totals are
    summed over those.
    """
    carriers = offers.dropna(subset=["from_airport", "to_airport", "airline"]).groupBy(
        "from_airport", "to_airport", "airline"
    ).agg(
        F.count(F.lit(1)).alias("flights"), F.sum("price").alias("total"), F.count("price").alias("priced")
    )
    route = Window.partitionBy("from_airport", "to_airport")
    mean = F.try_divide("total", "priced")
    route_mean = F.try_divide(F.sum("total").over(route), F.sum("priced").over(route))
    return carriers.select(
        "from_airport", "to_airport", "airline", "flights",
        (F.col("flights") / F.sum("flights").over(route)).alias("share"),
        mean.alias("mean_price"),
        F.try_divide(mean, route_mean).alias("relative_fare"),
    )


def market_dashboard(processed: DataFrame, top_k: int = 10) -> DataFrame:
    """All dashboard panels as one long table (panel, group_key, value).

    Panels: 'kpi' (flights, mean_price, airlines, routes, mean_duration_hours), mean
    fare by 'cabin', 'stops', 'period' and the ``top_k`` airlines by mean fare.

    One scan groups the offers in every way at once; all panels are read from the groups.
    """
    keys = ["cabin", "stops", "departure_period", "airline", "from_airport", "to_airport"]
    ways = [[], ["cabin"], ["stops"], ["departure_period"], ["airline"], ["from_airport", "to_airport"]]
    # Bit k of the level, from the left, is 0 where the offers are grouped by key k.
    whole, cabin, stops, period, airline, route = (sum(32 >> k for k, c in enumerate(keys) if c not in way) for way in ways)
    groups = settled(processed.groupingSets(ways, *keys).agg(
        F.grouping_id().alias("level"),
        F.count(F.lit(1)).alias("flights"),
        F.avg("price").alias("mean_price"),
        F.avg("duration_minutes").alias("mean_minutes"),
    ))
    level = F.col("level")
    both = F.col("from_airport").isNotNull() & F.col("to_airport").isNotNull()
    kpi = groups.agg(
        F.coalesce(F.max(F.when(level == whole, F.col("flights"))), F.lit(0)).alias("flights"),
        F.max(F.when(level == whole, F.col("mean_price"))).alias("mean_price"),
        F.count_if((level == airline) & F.col("airline").isNotNull()).alias("airlines"),
        F.count_if((level == route) & both).alias("routes"),
        (F.max(F.when(level == whole, F.col("mean_minutes"))) / 60.0).alias("mean_duration_hours"),
    )
    found = kpi.select(F.explode(F.array(*[
        F.struct(F.lit("kpi").alias("panel"), F.lit(c).alias("group_key"), F.col(c).cast("double").alias("value"))
        for c in kpi.columns
    ])).alias("p")).select("p.*")
    top = groups.where((level == airline) & F.col("mean_price").isNotNull() & F.col("airline").isNotNull())
    top = top.orderBy(F.col("mean_price").desc(), "airline").limit(top_k)
    panels = [("cabin", "cabin", cabin), ("stops", "stops", stops), ("period", "departure_period", period), ("airline", "airline", airline)]
    for panel, key, grouped in panels:
        rows = top if panel == "airline" else groups.where((level == grouped) & F.col(key).isNotNull())
        found = found.unionByName(rows.select(
            F.lit(panel).alias("panel"), F.col(key).cast("string").alias("group_key"), F.col("mean_price").alias("value")
        ))
    return found
