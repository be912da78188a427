"""Value frequencies: each distinct value of a column once, with its number of rows.

Fares in cents and durations in minutes take few distinct values however many offers there
are. So one pass over the offers, counting before the shuffle, gives a small table from which
summaries, exact quantiles, histograms and densities follow without another look at the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.price import null_if_nan


def value_frequencies(df: DataFrame, series: dict[str, str]) -> DataFrame:
    """``series, x, n``: the rows ``n`` of every value ``x`` of the named columns, NULL and NaN left out."""
    parts = [F.struct(F.lit(name).alias("series"), null_if_nan(F.col(c).cast("double")).alias("x")) for name, c in series.items()]
    values = df.select(F.inline(F.array(*parts))).where("x IS NOT NULL")
    return values.groupBy("series", "x").agg(F.count(F.lit(1)).alias("n"))


def summarize_frequencies(frequencies: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75), keys: Sequence[str] = ("series",)) -> DataFrame:
    """Per group: ``count, mean, std, min, max`` and ``quantiles``, exact and interpolated linearly.

    A running sum over the sorted values gives each its ranks; quantile q lies at rank
    (count - 1) * q. Groups are sorted with spilling, by distinct values and not by rows. Null
    values count nothing; a group with no others has a count of 0 and null statistics.
    """
    group = ", ".join(keys)
    rows = frequencies.withColumn("n", F.when(F.col("x").isNull(), 0).otherwise(F.col("n")))
    rows = rows.selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY {group} ORDER BY x NULLS LAST ROWS UNBOUNDED PRECEDING) AS until",
        f"sum(n) OVER (PARTITION BY {group}) AS total",
        f"try_divide(sum(x * n) OVER (PARTITION BY {group}), sum(n) OVER (PARTITION BY {group})) AS mean",
    )

    def at(rank: Column) -> Column:
        return F.min(F.when((F.col("until") > rank) & (F.col("n") > 0), F.col("x")))

    ends = []
    for k, q in enumerate(probs):
        rank = (F.col("total") - 1) * F.lit(float(q))
        ends += [at(F.floor(rank)).alias(f"low_{k}"), at(F.ceil(rank)).alias(f"high_{k}")]
    found = rows.groupBy(*keys).agg(
        F.first("total").alias("count"),
        F.first("mean").alias("mean"),
        F.sqrt(F.try_divide(F.sum(F.pow(F.col("x") - F.col("mean"), 2) * F.col("n")), F.first("total") - 1)).alias("std"),
        F.min(F.when(F.col("n") > 0, F.col("x"))).alias("min"),
        F.max(F.when(F.col("n") > 0, F.col("x"))).alias("max"),
        *ends,
    )
    quantiles = []
    for k, q in enumerate(probs):
        rank = (F.col("count") - 1) * F.lit(float(q))
        quantiles.append(F.col(f"low_{k}") + (rank - F.floor(rank)) * (F.col(f"high_{k}") - F.col(f"low_{k}")))
    return found.select(*keys, "count", "mean", "std", "min", "max", F.array(*quantiles).alias("quantiles"))
