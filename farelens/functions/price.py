"""Fare transforms and the deterministic train/test bucket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(value: Column | str) -> Column:
    """Treat a floating NaN as missing, as the analyses do."""
    v = _col(value)
    return F.nanvl(v, F.lit(None).cast("double"))


def log_price(price: Column | str) -> Column:
    """Model label ``ln(1 + price)``; NULL for a missing price or one at or below -1."""
    p = null_if_nan(price)
    return F.when(p > -1, F.log1p(p))


def inverse_log_price(value: Column | str) -> Column:
    """Back from the log scale to dollars, ``exp(x) - 1``, with no bias correction."""
    return F.expm1(_col(value))


def price_per_hour(price: Column | str, minutes: Column | str) -> Column:
    """Dollars per hour of travel; NULL when either input is missing or duration is 0."""
    return F.try_divide(null_if_nan(price), _col(minutes) / F.lit(60.0))


def split_bucket(key: Column | str, seed: int = 42) -> Column:
    """Bucket 0-99 from the first 8 hex digits of md5('<seed>:<key>').

    It depends only on the key, so it is stable under any partitioning or row order,
    and copies of one offer always land on the same side.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_side(bucket: Column | str, test_percent: int = 20) -> Column:
    """'test' for buckets below ``test_percent``, else 'train'."""
    return F.when(_col(bucket) < test_percent, F.lit("test")).otherwise(F.lit("train"))
