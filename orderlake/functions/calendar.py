"""UTC calendar expressions that do not depend on the session time zone.

They work from the instant (``unix_micros``) rather than the session-local wall clock,
so a cluster in any zone buckets purchases into the same UTC dates and months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_number(date: Column | str) -> Column:
    """Months of a date since year 0, and -1 for NULL."""
    return F.coalesce(F.year(_c(date)) * 12 + F.month(_c(date)) - 1, F.lit(-1))


def utc_hour(ts: Column | str) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return F.floor(F.pmod(F.unix_micros(_c(ts)), F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def iso_weekday(ts: Column | str) -> Column:
    """ISO weekday of the UTC date: 1 Monday to 7 Sunday."""
    return (F.pmod(F.dayofweek(utc_date(ts)) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in days, as DOUBLE."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(_MICROS_PER_DAY))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours, as DOUBLE."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(_MICROS_PER_HOUR))


def instant(df: DataFrame, column: str) -> Column:
    """``column`` of ``df`` as TIMESTAMP; wall-clock values without a zone are read as UTC."""
    if df.schema[column].dataType != TimestampNTZType():
        return F.col(column)
    local = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(column))
    return local.cast("timestamp").alias(column)
