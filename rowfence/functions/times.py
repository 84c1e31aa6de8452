"""Date and time arithmetic on `timestamp_ntz` columns.

`date_trunc` and `unix_timestamp` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def truncate_to_day(time_col: str) -> Column:
    return expr(f"CAST({time_col} AS DATE)")


def truncate_to_month(time_col: str) -> Column:
    """Truncate a timestamp to the first day of its month, as a date."""
    return expr(f"trunc(CAST({time_col} AS DATE), 'month')")


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    midnight = f"CAST(CAST({time_col} AS DATE) AS TIMESTAMP_NTZ)"
    return expr(f"{midnight} + make_dt_interval(0, hour({time_col}))")


def interval_sql(duration: timedelta) -> str:
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def time_bucket(time_col: str, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains `time_col`."""
    return expr(
        f"({time_col} - TIMESTAMP_NTZ '0001-01-01') div {interval_sql(bucket_width)}"
    )
