"""Calendar expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    expr,
    floor,
    month,
    quarter,
    unix_seconds,
    year,
)

_SECONDS_PER_DAY = 24 * 60 * 60


def date_key(column: str) -> Column:
    """Convert a date column to a yyyyMMdd integer key."""
    return expr(
        f"year(`{column}`) * 10000L + month(`{column}`) * 100 + day(`{column}`)"
    )


def calendar_parts(column: str) -> dict[str, Column]:
    """Extract the year, quarter, month and full English month name from a date column."""
    return {
        "year": year(column),
        "quarter": quarter(column),
        "month": month(column),
        "month_name": date_format(column, "MMMM"),
    }


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(column) / _SECONDS_PER_DAY).cast("int")
    )
