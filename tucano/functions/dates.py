"""Calendar helpers: strict ISO dates, date keys and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally followed by 'T' or a blank and a clock time.
ISO_DATE_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)
# Six digits YYYYMM with month 01-12.
PERIOD_TEXT = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def iso_date(c: Column) -> Column:
    """The date of a ``YYYY-MM-DD[(T| )time]`` text when it is a real day."""
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def any_order_date(c: Column) -> Column:
    """As ``iso_date``, and also texts that are exactly ``DD/MM/YYYY`` or ``YYYYMMDD``."""
    slashes = F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(c, "dd/MM/yyyy"))
    digits = F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))
    return F.coalesce(iso_date(c), slashes, digits)


def period_month_start(c: Column) -> Column:
    """First day of a ``YYYYMM`` period, NULL when the key is not one."""
    return F.when(c.rlike(PERIOD_TEXT), F.make_date(F.substring(c, 1, 4).cast("int"), F.substring(c, 5, 2).cast("int"), F.lit(1)))


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as an int, the arrivals date dimension key."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name_padded(d: Column) -> Column:
    """English full month name right-padded with blanks to 9 characters."""
    return F.rpad(F.date_format(d, "MMMM"), 9, " ")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def minus_months(d: Column, months: int) -> Column:
    """Calendar subtraction clamped to month end (2024-03-31 - 1 = 2024-02-29)."""
    return F.add_months(d, -int(months))


def check_months(months: int) -> int:
    """The KPI look-back must be 1 to 60 months."""
    if isinstance(months, bool) or not isinstance(months, int) or not 1 <= months <= 60:
        raise ValueError(f"months must be an integer from 1 to 60, got {months!r}")
    return months
