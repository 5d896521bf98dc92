"""UTC calendar parts of a timestamp, independent of the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``.
These go through the epoch instead, so a report keyed by UTC day gives the
same rows whatever zone a cluster runs in.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month_start(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_week_start(ts) -> Column:
    """The Monday that starts the UTC calendar week of a timestamp."""
    return F.trunc(utc_date(ts), "week")


def seconds_between(start, end) -> Column:
    """end − start in seconds as a double, microseconds kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)
