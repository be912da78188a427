"""Statistics over offer columns: quantiles, fences, histograms, densities, correlations.

Exact quantiles use distributed selection. Each pass bins the values still in
question into at most ``SELECT_BINS`` bins per open interval with one aggregate (map
side partial counts, so a heavy value or key never lands whole in one task), and only
the bin counts reach the driver. The interval holding the wanted rank shrinks to one
bin per pass; once it holds at most ``SELECT_COLLECT_LIMIT`` values, those values are
fetched and the rank is read off. Memory is bounded whatever the table size or the
number of distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelens.functions.price import null_if_nan
from farelens.operators.frequencies import summarize_frequencies, value_frequencies

SELECT_BINS = 2048
SELECT_COLLECT_LIMIT = 200_000
SELECT_MAX_PASSES = 24


def _clean(c: str):
    return null_if_nan(F.col(c).cast("double"))


def order_statistics(df: DataFrame, wanted: dict[str, list[int]]) -> dict[tuple[str, int], float]:
    """Values at 0-based ascending ranks of each column's non-null, non-NaN values.

    ``wanted`` maps a column to the ranks needed. Returns ``{(column, rank): value}``.
    """
    cols = list(wanted)
    data = df.select(*[_clean(c).alias(c) for c in cols])
    stats = data.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                     *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)],
                     *[F.count(c).alias(f"n_{i}") for i, c in enumerate(cols)]).first()
    # Open intervals: (column, lo, hi) -> {"below": values < lo, "count": values in [lo, hi], "ranks": [...]}
    found: dict[tuple[str, int], float] = {}
    intervals: dict[tuple[str, float, float], dict] = {}
    for i, c in enumerate(cols):
        n = stats[f"n_{i}"]
        for k in wanted[c]:
            if k < 0 or k >= n:
                raise ValueError(f"rank {k} out of range for {c} with {n} values")
        if n:
            intervals[(c, stats[f"lo_{i}"], stats[f"hi_{i}"])] = {"below": 0, "count": n, "ranks": list(wanted[c])}

    for _ in range(SELECT_MAX_PASSES):
        if not intervals:
            break
        small, wide = {}, {}
        for key, info in intervals.items():
            c, lo, hi = key
            if lo == hi:
                for k in info["ranks"]:
                    found[(c, k)] = lo
            elif info["count"] <= SELECT_COLLECT_LIMIT:
                small[key] = info
            else:
                wide[key] = info
        if small:
            # One job fetches the values of every narrow interval.
            keys_small = list(small)
            tags = [F.when(F.col(c).between(lo, hi), F.struct(F.lit(j).alias("j"), F.col(c).alias("x")))
                    for j, (c, lo, hi) in enumerate(keys_small)]
            cond = None
            for c, lo, hi in keys_small:
                term = F.col(c).between(lo, hi)
                cond = term if cond is None else (cond | term)
            fetched = (
                data.where(cond).select(F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("t"))
                .select("t.j", "t.x").collect()
            )
            values: dict[int, list] = {}
            for r in fetched:
                values.setdefault(r["j"], []).append(r["x"])
            for j, key in enumerate(keys_small):
                ordered = sorted(values.get(j, []))
                info = small[key]
                for k in info["ranks"]:
                    found[(key[0], k)] = ordered[k - info["below"]]
        intervals = {}
        if not wide:
            break
        keys = list(wide)
        tagged = []
        for j, (c, lo, hi) in enumerate(keys):
            x = F.col(c)
            b = F.least(F.floor((x - F.lit(lo)) / F.lit(hi - lo) * SELECT_BINS), F.lit(SELECT_BINS - 1))
            tagged.append(F.when(x.between(lo, hi), F.struct(F.lit(j).alias("j"), b.alias("b"), x.alias("x"))))
        cond = None
        for c, lo, hi in keys:
            term = F.col(c).between(lo, hi)
            cond = term if cond is None else (cond | term)
        bins = (
            data.where(cond)
            .select(F.explode(F.filter(F.array(*tagged), lambda s: s.isNotNull())).alias("t"))
            .groupBy(F.col("t.j").alias("j"), F.col("t.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("t.x").alias("mn"), F.max("t.x").alias("mx"))
            .collect()
        )
        per = {}
        for r in bins:
            per.setdefault(r["j"], []).append((r["b"], r["cnt"], r["mn"], r["mx"]))
        for j, key in enumerate(keys):
            c = key[0]
            info = wide[key]
            rows = sorted(per.get(j, []))
            for k in info["ranks"]:
                before = info["below"]
                for _, cnt, mn, mx in rows:
                    if k < before + cnt:
                        slot = intervals.setdefault((c, mn, mx), {"below": before, "count": cnt, "ranks": []})
                        slot["ranks"].append(k)
                        break
                    before += cnt
    if intervals:
        # Pathological spacing: finish the remaining narrow intervals with the exact
        # built-in percentile, whose buffer holds only the distinct values left.
        for (c, lo, hi), info in intervals.items():
            part = data.where(F.col(c).between(lo, hi)).select(c)
            cnt = info["count"]
            for k in info["ranks"]:
                q = (k - info["below"]) / (cnt - 1) if cnt > 1 else 0.0
                found[(c, k)] = part.agg(F.percentile(c, F.lit(q))).first()[0]
    return found


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, tuple[int, list]]:
    """Linear-interpolated quantiles at position (n - 1) * q, as NumPy and pandas define them.

    Returns ``{column: (n, [value per prob])}``; values are None when n is 0.
    """
    counts = df.agg(*[F.count(_clean(c)).alias(c) for c in columns]).first()
    wanted = {}
    for c in columns:
        n = counts[c]
        if n:
            ranks = set()
            for q in probs:
                p = (n - 1) * q
                ranks.update({math.floor(p), math.ceil(p)})
            wanted[c] = sorted(ranks)
    stats = order_statistics(df, wanted) if wanted else {}
    out = {}
    for c in columns:
        n = counts[c]
        values = []
        for q in probs:
            if not n:
                values.append(None)
                continue
            p = (n - 1) * q
            lo_k, hi_k = math.floor(p), math.ceil(p)
            v_lo, v_hi = stats[(c, lo_k)], stats[(c, hi_k)]
            values.append(v_lo + (p - lo_k) * (v_hi - v_lo) if hi_k != lo_k else v_lo)
        out[c] = (n, values)
    return out


FENCE_SCHEMA = "q1 double, q3 double, iqr double, lower_fence double, upper_fence double"


def _fences_row(q1, q3):
    if q1 is None or q3 is None:
        return (None, None, None, None, None)
    iqr = q3 - q1
    return (float(q1), float(q3), float(iqr), float(q1 - 1.5 * iqr), float(q3 + 1.5 * iqr))


def iqr_fences(spark: SparkSession, df: DataFrame, column: str = "price_log") -> DataFrame:
    """One row: exact q1, q3, iqr and the 1.5 IQR outlier fences of ``column``."""
    _, (q1, q3) = exact_quantiles(df, [column], [0.25, 0.75])[column]
    return spark.createDataFrame([_fences_row(q1, q3)], FENCE_SCHEMA)


def fences_from_frequencies(frequencies: DataFrame, series: str = "price_log") -> DataFrame:
    """:func:`iqr_fences` of one counted series."""
    q = summarize_frequencies(frequencies.where(F.col("series") == series), (0.25, 0.75)).agg(F.first("quantiles").alias("q"))
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return q.select(
        q1.alias("q1"), q3.alias("q3"), (q3 - q1).alias("iqr"),
        (q1 - 1.5 * (q3 - q1)).alias("lower_fence"), (q3 + 1.5 * (q3 - q1)).alias("upper_fence"),
    )


def approx_iqr_fences(df: DataFrame, column: str = "price_log", accuracy: int = 10_000) -> DataFrame:
    """Fences from a quantile sketch: ranks within n / accuracy of exact, one pass, bounded memory."""
    x = _clean(column)
    q = F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.75)), accuracy).alias("q")
    q1, q3 = F.col("q")[0], F.col("q")[1]
    iqr = q3 - q1
    return df.agg(q).select(
        q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"),
        (q1 - 1.5 * iqr).alias("lower_fence"), (q3 + 1.5 * iqr).alias("upper_fence"),
    )


def iqr_outliers(processed: DataFrame, fences: DataFrame) -> DataFrame:
    """Rows whose price_log lies strictly outside the fences, with side 'low' or 'high'."""
    x = F.col("price_log")
    side = F.when(x < F.col("lower_fence"), "low").when(x > F.col("upper_fence"), "high")
    return (
        processed.crossJoin(F.broadcast(fences.select("lower_fence", "upper_fence")))
        .select("flight_id", "price", "price_log", side.alias("side"))
        .where(F.col("side").isNotNull())
    )


# ---------------------------------------------------------------- histograms

HISTOGRAM_SCHEMA = "series string, bin int, bin_low double, bin_high double, count bigint"


def histogram_from_bins(values: DataFrame, layout: DataFrame) -> DataFrame:
    """Count ``values`` (series, x, n) into equal-width bins described by ``layout``.

    ``layout`` has one row per series: lo, width w and bin count k. Bin i covers
    [lo + (i-1)w, lo + iw); the last bin also holds its upper edge. Empty bins are
    listed with count 0. ``layout`` is one row per series and is broadcast.
    """
    lay = F.broadcast(layout.select("series", "lo", "w", "k"))
    x, lo, w, k = F.col("x"), F.col("lo"), F.col("w"), F.col("k")
    raw = F.floor((x - lo) / w).cast("int")
    # Move values sitting on a computed edge to the bin whose stated range holds them.
    idx = F.when(x < lo + raw * w, raw - 1).when(x >= lo + (raw + 1) * w, raw + 1).otherwise(raw)
    idx = F.greatest(F.least(idx, k - 1), F.lit(0)) + 1
    counts = values.join(lay, "series").groupBy("series", idx.alias("bin")).agg(F.sum("n").alias("count"))
    grid = layout.select(
        "series", "lo", "w", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin")
    ).select(
        "series",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
    )
    return (
        grid.join(counts, ["series", "bin"], "left")
        .select("series", "bin", "bin_low", "bin_high", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    )


def histogram(df: DataFrame, series: dict[str, str], bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins between each series' min and max (empty bins included)."""
    return equal_width_bins(value_frequencies(df, series), bins)


def equal_width_bins(values: DataFrame, bins: int) -> DataFrame:
    """:func:`histogram` of counted ``values`` (series, x, n)."""
    st = values.groupBy("series").agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    flat = F.col("mn") == F.col("mx")
    lo = F.when(flat, F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi = F.when(flat, F.col("mx") + 0.5).otherwise(F.col("mx"))
    layout = st.select("series", lo.alias("lo"), ((hi - lo) / bins).alias("w"), F.lit(bins).alias("k"))
    return histogram_from_bins(values, layout)


def histogram_auto(spark: SparkSession, values: DataFrame) -> DataFrame:
    """Bins of counted ``values`` with width min(Sturges, Freedman-Diaconis), as plotting libraries choose them.

    Sturges width is r / (log2(n) + 1), Freedman-Diaconis 2 * IQR / n^(1/3) (ignored
    when 0); k = ceil(r / width), at least 1. A zero range gives one bin of width 1.
    """
    rows = []
    for s in summarize_frequencies(values, (0.25, 0.75)).collect():
        r, (q1, q3) = s["max"] - s["min"], s["quantiles"]
        if r == 0:
            rows.append((s["series"], s["min"] - 0.5, 1.0, 1))
            continue
        width_s = r / (math.log2(s["count"]) + 1)
        width_fd = 2 * (q3 - q1) / s["count"] ** (1 / 3)
        k = max(1, math.ceil(r / (width_s if width_fd == 0 else min(width_s, width_fd))))
        rows.append((s["series"], s["min"], r / k, k))
    layout = spark.createDataFrame(rows, "series string, lo double, w double, k int")
    return histogram_from_bins(values, layout)


# Gaussian terms beyond this many bandwidths are below the smallest double.
KDE_CUTOFF_BANDWIDTHS = 38.6


def kde_curve(values: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of counted ``values`` on ``points`` grid points from min to max of each series.

    Bandwidth is ``s * n^(-1/5)`` (Scott's rule with the sample deviation). Each distinct value
    only visits the grid points within ``KDE_CUTOFF_BANDWIDTHS`` bandwidths of it, where
    its kernel is not zero in double precision, so the sums are exact while the work per
    value is bounded by the grid size and shrinks as the data grows.
    """
    st = summarize_frequencies(values, ()).where("count >= 2 AND std > 0").select(
        "series", F.col("min").alias("lo"), F.col("count").alias("rows"),
        ((F.col("max") - F.col("min")) / (points - 1)).alias("step"),
        (F.col("std") * F.pow(F.col("count").cast("double"), -0.2)).alias("h"),
    )
    lay = F.broadcast(st)
    x, lo, step, h = F.col("x"), F.col("lo"), F.col("step"), F.col("h")
    reach = F.lit(KDE_CUTOFF_BANDWIDTHS) * h
    first = F.greatest(F.ceil((x - reach - lo) / step).cast("int") + 1, F.lit(1))
    last = F.least(F.floor((x + reach - lo) / step).cast("int") + 1, F.lit(points))
    near = (
        values.join(lay, "series")
        .where(first <= last)
        .select("series", "x", "n", "lo", "step", "h", F.explode(F.sequence(first, last)).alias("point"))
    )
    g = F.col("lo") + (F.col("point") - 1) * F.col("step")
    sums = near.groupBy("series", "point").agg(
        F.sum(F.col("n") * F.exp(-F.pow(g - F.col("x"), 2) / (2 * F.pow(F.col("h"), 2)))).alias("kernel_sum")
    )
    grid = st.select("series", "lo", "step", "rows", "h", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    return grid.join(sums, ["series", "point"], "left").select(
        "series",
        F.col("point").cast("int").alias("point"),
        (F.col("lo") + (F.col("point") - 1) * F.col("step")).alias("x"),
        (F.coalesce("kernel_sum", F.lit(0.0)) / (F.col("rows") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"),
    )


# ---------------------------------------------------------------- correlations

#: Squares summed up in doubles carry errors of about this share; smaller variances count as none.
ROUNDING = 1e-12


def comoments(df: DataFrame, columns: list[str]) -> np.ndarray:
    """``[n, sum a, sum a*a, sum a*b]`` for all pairs a, b, each over the rows where both are present.

    A batch of rows is a matrix of values, with 0 for missing ones, and a matrix of presence; four
    products of the two hold the sums of all pairs at once. Tasks pass on one such set of
    sums. Values are taken relative to the mean of a few rows, which keeps the sums accurate.
    """
    values = df.select(*[_clean(c).alias(c) for c in columns])
    near = values.limit(1000).agg(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in columns]).first()
    shift, p = np.array(near, dtype=float), len(columns)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, p, p))
        for b in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) - shift
            here = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x, nan=0.0)
            total += [here.T @ here, x.T @ here, (x * x).T @ here, x.T @ x]
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], names=["cell", "total"])

    found = np.zeros(4 * p * p)
    for r in values.mapInArrow(sums, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        found[r["cell"]] = r["total"]
    return found.reshape(4, p, p)


def pair_pearson(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(col_a, col_b, r) for each listed pair, over rows where both values are present.

    r is NULL with fewer than two rows or a constant side; a column paired with itself has
    r = 1 whenever defined.
    """
    columns = list(dict.fromkeys(c for pair in pairs for c in pair))
    count, sums, squares, products = comoments(df, columns)
    rows = []
    for a, b in pairs:
        i, j = columns.index(a), columns.index(b)
        n = count[i, j]
        r = None
        if n >= 2:
            spread = [squares[u, v] - sums[u, v] ** 2 / n for u, v in ((i, j), (j, i))]
            if all(s > ROUNDING * squares[u, v] for s, (u, v) in zip(spread, ((i, j), (j, i)))):
                r = 1.0 if a == b else float((products[i, j] - sums[i, j] * sums[j, i] / n) / math.sqrt(spread[0] * spread[1]))
        rows.append((a, b, r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long Pearson matrix: every ordered pair and the diagonal; r(a, b) = r(b, a) exactly."""
    upper = [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i, len(columns))]
    half = pair_pearson(df, upper)
    mirror = half.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r"
    )
    return half.unionByName(mirror)


def pair_correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(pair 'a|b', r) for each listed pair."""
    return pair_pearson(df, pairs).select(F.concat_ws("|", "col_a", "col_b").alias("pair"), "r")


def target_correlations(df: DataFrame, candidates: list[str], target: str = "price", top: int = 9) -> DataFrame:
    """Candidates ranked by signed correlation with ``target`` (NULLs last, ties by name)."""
    long = pair_pearson(df, [(c, target) for c in candidates]).select(F.col("col_a").alias("column_name"), "r")
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("column_name"))
    return long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


def collinear_pairs(df: DataFrame, columns: list[str], threshold: float = 0.8) -> DataFrame:
    """Upper-triangle pairs whose absolute correlation is strictly above ``threshold``."""
    pairs = [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    return pair_pearson(df, pairs).where(F.abs("r") > threshold)
