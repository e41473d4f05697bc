"""Date arithmetic and validation, independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, month, when

# Vendors use dates at or beyond these bounds as placeholders for unknown dates.
EARLY_PLACEHOLDER = datetime.date(1900, 1, 1)
LATE_PLACEHOLDER = datetime.date(2099, 12, 31)


def is_plausible(column: str) -> Column:
    """Check that a service date is not null, a placeholder or after the vendor received date."""
    date = col(column)
    received_date = col("vendor_received_date")
    in_range = (date > lit(EARLY_PLACEHOLDER)) & (date < lit(LATE_PLACEHOLDER))
    return in_range & (received_date.isNull() | (date <= received_date))


def month_number(date: Column | str) -> Column:
    """Return a sequential month index, for computing differences in calendar months."""
    return F.year(date) * 12 + month(date)


def complete_months(start: Column | str, end: Column | str) -> Column:
    """Count the whole months from ``start`` to ``end``, truncated towards zero.

    A month is complete once the same day of month is reached, with no end-of-month adjustment:
    January 31 to February 29 is 0, whereas Spark's ``months_between`` returns 1.
    """
    months = month_number(end) - month_number(start)
    days = dayofmonth(end) - dayofmonth(start)
    return (
        when((months > 0) & (days < 0), months - 1)
        .when((months < 0) & (days > 0), months + 1)
        .otherwise(months)
    )


def in_year_or_later(column: str, year: int) -> Column:
    """Check ``year(column) >= year`` using a date comparison, to allow predicate pushdown."""
    return col(column) >= lit(datetime.date(year, 1, 1))
