"""Clock times of day and the four day periods used by the fare models.

Offer times are local clock texts such as ``08:05`` or ``8:05`` with no date. A text
is read only when the whole of it is one or two digits, a colon and one or two
digits, with an hour of 0 to 23 and a minute of 0 to 59; anything else (``24:00``,
`` 08:05``, ``7.30``, ``TBD``) has no hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})\z"

# Day periods in display order, with the first hour of each; hours outside
# [5, 22) and missing hours are Night.
PERIODS = ["Morning", "Afternoon", "Evening", "Night"]


def _clock_parts(text: Column) -> tuple[Column, Column, Column]:
    hour = F.regexp_extract(text, CLOCK_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(text, CLOCK_PATTERN, 2).try_cast("int")
    ok = text.rlike(CLOCK_PATTERN) & hour.between(0, 23) & minute.between(0, 59)
    return hour, minute, ok


def clock_hour(text: Column | str) -> Column:
    """Hour 0-23 of a clock text, or NULL when the text is not a valid time."""
    text = F.col(text) if isinstance(text, str) else text
    hour, _, ok = _clock_parts(text)
    return F.when(ok, hour).cast("int")


def clock_text(text: Column | str) -> Column:
    """The parsed time written back as two-digit ``HH:MM``; NULL when unparsable."""
    text = F.col(text) if isinstance(text, str) else text
    hour, minute, ok = _clock_parts(text)
    return F.when(ok, F.format_string("%02d:%02d", hour, minute))


def time_period(hour: Column | str) -> Column:
    """Morning [5, 12), Afternoon [12, 17), Evening [17, 22), otherwise Night.

    A missing hour is Night, as in the form and the training data.
    """
    hour = F.col(hour) if isinstance(hour, str) else hour
    return (
        F.when(hour.between(5, 11), F.lit("Morning"))
        .when(hour.between(12, 16), F.lit("Afternoon"))
        .when(hour.between(17, 21), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def period_rank(period: Column | str) -> Column:
    """Display position of a period: Morning 1, Afternoon 2, Evening 3, Night 4."""
    period = F.col(period) if isinstance(period, str) else period
    return F.array_position(F.array(*[F.lit(p) for p in PERIODS]), period).cast("int")
