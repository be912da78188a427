"""Profiling of the offer table: shape, types, missing values, summaries, duplicates.

Each profile is a fixed number of aggregates over the whole table with partial
aggregation before the shuffle; results are long tables with one row per column
(or per column and value) so they stay narrow whatever the table's width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from farelens.operators.frequencies import summarize_frequencies
from farelens.operators.stats import exact_quantiles

CATEGORICAL_COLUMNS = ["airline", "from_airport", "to_airport", "cabin", "departure_time", "arrival_time"]
NUMERIC_COLUMNS = ["flight_id", "duration_minutes", "stops", "price", "available_seats"]
FORM_COLUMNS = ["airline", "from_airport", "to_airport", "cabin"]
VALUE_COUNT_COLUMNS = ["airline", "from_airport", "to_airport", "cabin", "stops"]


def _present(df: DataFrame, c: str):
    """A value that is neither NULL nor a floating NaN."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def table_info(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-null count, table row count and column count."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_present(df, c)).alias(f"_nn_{i}") for i, c in enumerate(cols)])
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_nn_{i}").alias("non_null"),
        )
        for i, c in enumerate(cols)
    ])
    return wide.select(F.explode(rows).alias("c"), "_rows").select(
        "c.column_name", "c.data_type", F.col("c.non_null").cast("bigint").alias("non_null"),
        F.col("_rows").cast("bigint").alias("row_count"), F.lit(len(cols)).cast("bigint").alias("column_count"),
    )


def shape_and_missing(df: DataFrame) -> DataFrame:
    """(section, column_name, statistic, value) from one aggregate.

    Section 'info': non_null per column, and '*' rows and columns; section 'nulls':
    null_count per column (rows minus values that are neither NULL nor NaN).
    """
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_present(df, c)).alias(f"_nn_{i}") for i, c in enumerate(cols)])

    def row(section, column, statistic, value):
        return F.struct(F.lit(section).alias("section"), F.lit(column).alias("column_name"),
                        F.lit(statistic).alias("statistic"), value.cast("double").alias("value"))

    rows = [row("info", c, "non_null", F.col(f"_nn_{i}")) for i, c in enumerate(cols)]
    rows += [row("info", "*", "rows", F.col("_rows")), row("info", "*", "columns", F.lit(len(cols)))]
    rows += [row("nulls", c, "null_count", F.col("_rows") - F.col(f"_nn_{i}")) for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in a floating column) per column, zeros included."""
    wide = df.agg(*[F.count_if(~_present(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("null_count"))
                     for i, c in enumerate(df.columns)])
    return wide.select(F.explode(rows).alias("c")).select("c.*")


DESCRIBE_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    "q25 double, q50 double, q75 double, max double"
)


def describe_numeric(spark: SparkSession, df: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric column.

    Values that are NULL or NaN are skipped. Quartiles interpolate linearly at
    position (count - 1) * q and are found by distributed selection.
    """
    vals = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns}
    moments = df.agg(*[
        F.struct(
            F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max"),
        ).alias(c)
        for c, v in vals.items()
    ]).first()
    quart = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        m = moments[c]
        q = quart[c][1]
        std = m["std"] if m["count"] >= 2 else None
        rows.append((c, m["count"], m["mean"], std, m["min"], q[0], q[1], q[2], m["max"]))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def describe_offers(spark: SparkSession, offers: DataFrame, frequencies: DataFrame) -> DataFrame:
    """:func:`describe_numeric` of the offers, read from their value frequencies.

    Ids are all different, so counting them would copy them; they are summed up from the offers.
    """
    q = F.col("quantiles")
    counted = summarize_frequencies(frequencies).where(F.col("series").isin(NUMERIC_COLUMNS)).select(
        F.col("series").alias("column_name"), "count", "mean", "std", "min",
        q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75"), "max",
    )
    # A column without any value has no frequencies, but still a row.
    own = spark.createDataFrame([(c,) for c in NUMERIC_COLUMNS if c != "flight_id"], "column_name string")
    counted = F.broadcast(own).join(counted, "column_name", "left").fillna(0, ["count"])
    return describe_numeric(spark, offers, ["flight_id"]).unionByName(counted)


def duplicate_count(df: DataFrame, key: str = "flight_id") -> DataFrame:
    """Rows, distinct rows ignoring ``key``, and rows that repeat an earlier one.

    NULLs compare equal and strings compare exactly; the distinct step is a hash
    aggregate with map-side combining, so a heavily repeated row costs nothing extra.
    """
    rest = [c for c in df.columns if c != key]
    total = df.agg(F.count(F.lit(1)).alias("row_count"))
    distinct = df.select(*rest).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return total.crossJoin(distinct).select(
        F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint"),
        (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
    )


def column_cardinality(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Exact number of distinct non-null values per column, values compared as stored."""
    wide = df.agg(*[F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("bigint").alias("distinct_values"))
                     for i, c in enumerate(columns)])
    return wide.select(F.explode(rows).alias("c")).select("c.*")


def approx_column_cardinality(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts (relative standard deviation ``rsd``), one pass, fixed memory."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_d{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("bigint").alias("distinct_estimate"))
                     for i, c in enumerate(columns)])
    return wide.select(F.explode(rows).alias("c")).select("c.*")


def _stack(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for each listed column, values as text, NULLs dropped."""
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.explode(parts).alias("p")).select("p.column_name", "p.value").where(F.col("value").isNotNull())


def value_counts(df: DataFrame, columns: list[str] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Rows per column and distinct non-null value (numbers written as decimal text)."""
    return _stack(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("flights"))


def category_domains(df: DataFrame, columns: list[str] = FORM_COLUMNS) -> DataFrame:
    """Distinct values per column with their 1-based position in code point order.

    The window is partitioned by column; each partition holds one column's distinct
    values (a category domain, bounded by its cardinality, not by the row count).
    """
    distinct = _stack(df, columns).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w).cast("int"))


def top_categories(df: DataFrame, columns: list[str] = ("airline", "from_airport", "to_airport"), k: int = 30) -> DataFrame:
    """The ``k`` most frequent values per column, ties by value in code point order."""
    counts = value_counts(df, list(columns))
    w = Window.partitionBy("column_name").orderBy(F.col("flights").desc(), F.col("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def preview_rows(df: DataFrame, n: int = 10, key: str = "flight_id") -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (a top-k, not a full sort)."""
    return df.orderBy(key).limit(n)


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Only the numeric columns (``kind='numeric'``) or only the text columns (``'string'``)."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, numeric)]
    elif kind == "string":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError("kind must be 'numeric' or 'string'")
    return df.select(*keep)
