"""DuckDB statements of the silver cleaning, shared by the DuckDB statements
of the operators.  Each query's statement runs over the raw tables
registered as views under their own names and states what the query
returns, so tests can compare the Spark result with an independent engine.
DuckDB's one-argument ``trim`` also strips no-break spaces, hence
``trim(x, ' ')`` throughout.
"""

from ridestar.schemas import TRIP_COLUMNS

_STRING_TRIP_COLUMNS = [
    c
    for c in TRIP_COLUMNS
    if c
    not in {
        "trip_id",
        "trip_start_timestamp",
        "trip_end_timestamp",
        "total_distance",
        "total_fare",
        "delay_start_time_mins",
        "customer_id",
    }
]


def _silver_column(c: str) -> str:
    if c == "driver_name":
        return "CASE WHEN trim(driver_id, ' ') = 'A1' THEN 'Ram' ELSE trim(driver_name, ' ') END AS driver_name"
    if c in ("source_city", "destination_city"):
        return (
            f"CASE trim({c}, ' ') WHEN 'Delhi' THEN 'New Delhi' "
            f"WHEN 'Salem' THEN 'Salem, Tamil Nadu' ELSE trim({c}, ' ') END AS {c}"
        )
    if c in _STRING_TRIP_COLUMNS:
        return f"trim({c}, ' ') AS {c}"
    return c


# The silver trips as a DuckDB query over the raw trip table.
SILVER_TRIPS_SQL = (
    "SELECT " + ", ".join(_silver_column(c) for c in TRIP_COLUMNS) + " FROM trip_transactions"
)

# The UTC calendar date of a zoned timestamp in DuckDB.
def utc_date_sql(col: str) -> str:
    return f"CAST(({col}) AT TIME ZONE 'UTC' AS DATE)"
