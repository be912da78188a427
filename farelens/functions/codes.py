"""Code maps and display texts: stop labels, cabin ranks and airport labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop counts and their dashboard labels; three or more stops have no label.
STOP_LABELS = {0: "Non-stop", 1: "1 Stop", 2: "2+ Stops"}

# Cabin names and their ordinal rank; any other spelling has no rank.
CABIN_RANKS = {"Economy": 0, "Premium Economy": 1, "Business": 2, "First": 3}

# Separator between an airport code and its name in form labels: space, em dash, space.
LABEL_SEPARATOR = " — "

# Arrow between the two airport codes of a route text.
ROUTE_ARROW = " → "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def stop_label(stops: Column | str) -> Column:
    """'Non-stop', '1 Stop' or '2+ Stops' for 0, 1 and 2 stops; NULL otherwise."""
    return _lookup(STOP_LABELS, _col(stops).cast("bigint"))


def stops_text(stops: Column | str) -> Column:
    """Quote text for a stop count: 'Non-stop', '1 Stop', or 'n Stops' above one."""
    s = _col(stops)
    return (
        F.when(s == 0, F.lit("Non-stop"))
        .when(s == 1, F.lit("1 Stop"))
        .when(s.isNotNull(), F.concat(s.cast("string"), F.lit(" Stops")))
    )


def cabin_ordinal(cabin: Column | str) -> Column:
    """Rank of an exactly spelled cabin (Economy 0 ... First 3); NULL otherwise."""
    return _lookup(CABIN_RANKS, _col(cabin)).cast("int")


def airport_code(label: Column | str) -> Column:
    """Code part of a form label ``CODE — Name``; other texts are returned as they are."""
    c = _col(label)
    return F.when(F.instr(c, LABEL_SEPARATOR) > 0, F.substring_index(c, LABEL_SEPARATOR, 1)).otherwise(c)


def duration_text(minutes: Column | str) -> Column:
    """``'5h 0m'`` style text of a duration in minutes, without padding."""
    m = _col(minutes)
    hours = F.floor(m / 60)
    return F.concat(hours.cast("string"), F.lit("h "), (m - hours * 60).cast("string"), F.lit("m"))
