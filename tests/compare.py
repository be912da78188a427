"""Order-insensitive comparison of Spark results with DuckDB results."""

import math

import duckdb

TABLES = ["flight_offers", "airports", "quote_requests", "offer_feed"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def same_value(a, b, tol=1e-9):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "timestamp") and hasattr(b, "timestamp"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _text(v):
    if isinstance(v, float):
        return f"{v:.6e}"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_text(x) for x in v) + "]"
    return str(v)


def _key(row):
    return tuple((0, "") if _missing(v) else (1, _text(v)) for v in row)


def assert_same_rows(spark_df, con, sql, tol=1e-9):
    rows = [tuple(r) for r in spark_df.collect()]
    res = con.sql(sql)
    expected = res.fetchall()
    assert spark_df.columns == res.columns
    assert len(rows) == len(expected)
    a, b = sorted(rows, key=_key), sorted(expected, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not all(same_value(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
