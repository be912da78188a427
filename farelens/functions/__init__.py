"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so
it stays inside whole-stage code generation.
"""

from farelens.functions.clock import clock_hour, clock_text, period_rank, time_period
from farelens.functions.codes import (
    airport_code,
    cabin_ordinal,
    duration_text,
    stop_label,
    stops_text,
)
from farelens.functions.price import (
    inverse_log_price,
    log_price,
    null_if_nan,
    price_per_hour,
    split_bucket,
    split_side,
)

__all__ = [
    "airport_code",
    "cabin_ordinal",
    "clock_hour",
    "clock_text",
    "duration_text",
    "inverse_log_price",
    "log_price",
    "null_if_nan",
    "period_rank",
    "price_per_hour",
    "split_bucket",
    "split_side",
    "stop_label",
    "stops_text",
    "time_period",
]
