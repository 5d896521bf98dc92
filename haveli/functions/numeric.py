"""Arithmetic helpers with NULL instead of errors on bad divisors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated_mean(c) -> Column:
    """Mean of the non-NULL whole numbers truncated toward zero to a long, exact however large their sum."""
    total = F.sum(_col(c).cast("decimal(20,0)"))
    return F.call_function("div", total, F.nullif(F.count(_col(c)), F.lit(0)))


def percent_change(current, previous) -> Column:
    """(current − previous) ÷ previous × 100; NULL for a NULL or zero base."""
    cur, prev = _col(current), _col(previous)
    return F.try_divide(cur - prev, prev) * F.lit(100)


def money_change(current, previous) -> Column:
    """:func:`percent_change` rounded half up into decimal(10,2), NULL if it overflows."""
    return percent_change(current, previous).try_cast("decimal(10,2)")


def share_percent(part, whole) -> Column:
    """part × 100 ÷ whole as a double, NULL for a NULL or zero whole."""
    return F.try_divide(_col(part) * F.lit(100), _col(whole)).cast("double")
