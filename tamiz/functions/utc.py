"""Extract UTC date and time fields from timestamps, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.expr(f"int(pmod(unix_seconds({timestamp}), 86400) div 3600)")


def utc_month(timestamp: str) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(to_utc_date(timestamp), "month")
