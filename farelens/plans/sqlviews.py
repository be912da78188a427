"""SQL fragments shared by the SQL statements of job results (DuckDB dialect)."""

# Offers with a NaN fare read as missing.
OFFERS_CTE = (
    "offers AS (SELECT * REPLACE (CASE WHEN isnan(price) THEN NULL ELSE price END AS price) "
    "FROM flight_offers)"
)

# Clock hour of a time text: one or two digits, a colon, one or two digits, hour 0-23, minute 0-59.
def clock_hour_sql(col: str) -> str:
    pat = "'^([0-9]{1,2}):([0-9]{1,2})$'"
    h = f"CAST(regexp_extract({col}, {pat}, 1) AS INTEGER)"
    m = f"CAST(regexp_extract({col}, {pat}, 2) AS INTEGER)"
    return (
        f"(CASE WHEN regexp_matches({col}, {pat}) AND {h} BETWEEN 0 AND 23 AND {m} BETWEEN 0 AND 59 "
        f"THEN {h} END)"
    )


def clock_text_sql(col: str) -> str:
    """A clock time written as HH:MM, NULL where it has no hour."""
    minute = f"CAST(regexp_extract({col}, '^([0-9]{{1,2}}):([0-9]{{1,2}})$', 2) AS INTEGER)"
    return f"(CASE WHEN {clock_hour_sql(col)} IS NOT NULL THEN printf('%02d:%02d', {clock_hour_sql(col)}, {minute}) END)"


def period_sql(hour: str) -> str:
    return (
        f"(CASE WHEN {hour} BETWEEN 5 AND 11 THEN 'Morning' WHEN {hour} BETWEEN 12 AND 16 THEN 'Afternoon' "
        f"WHEN {hour} BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END)"
    )


PROCESSED_CTE = (
    OFFERS_CTE
    + ", processed AS (SELECT *, CASE WHEN price > -1 THEN ln(1 + price) END AS price_log, "
    + f"{clock_hour_sql('departure_time')} AS departure_hour, {clock_hour_sql('arrival_time')} AS arrival_hour, "
    + f"{period_sql(clock_hour_sql('departure_time'))} AS departure_period, "
    + f"{period_sql(clock_hour_sql('arrival_time'))} AS arrival_period FROM offers)"
)
