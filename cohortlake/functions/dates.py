"""Month dates ('MM/YYYY' or 'M/YYYY') and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

MONTH_PATTERN = r"^(0?[1-9]|1[0-2])/[0-9]{4}$"
# Average month length in days used for durations in months.
DAYS_PER_MONTH = 30.44


def parse_month(c) -> Column:
    """First day of the month of 'MM/YYYY' or 'M/YYYY' text; anything else is null."""
    c = col_of(c)
    return F.when(F.regexp_like(c, F.lit(MONTH_PATTERN)), F.try_to_date(c, "M/yyyy"))


def is_bad_month(c) -> Column:
    """True for non-null text that is not a month date."""
    c = col_of(c)
    return c.isNotNull() & ~F.regexp_like(c, F.lit(MONTH_PATTERN))


def months_between_days(start, end) -> Column:
    """Days from start to end divided by the average month length."""
    return F.datediff(col_of(end), col_of(start)) / F.lit(DAYS_PER_MONTH)
