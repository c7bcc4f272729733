"""Date parsing and English calendar names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day_month_year(text: Column, label: str = "date") -> Column:
    """Parse ``d/M/yy`` text such as ``6/4/20`` into a date.

    Day and month may be unpadded.  Two-digit years 00-69 are 20yy and 70-99
    are 19yy.  Text that does not parse fails the job with a clear message
    rather than turning into NULL, whatever the session's ANSI setting.
    """
    parsed = F.try_to_date(text, "d/M/yy")
    fixed = F.when(F.year(parsed) >= 2070, F.add_months(parsed, -1200)).otherwise(parsed)
    bad = parsed.isNull() & text.isNotNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unparseable {label}: "), text))
                  .cast("date")).otherwise(fixed)


def weekday_name(day: Column) -> Column:
    """English weekday name, title case, no padding: ``Monday``."""
    return F.date_format(day, "EEEE")


def month_name(moment: Column) -> Column:
    """English month name, title case, no padding: ``January``."""
    return F.date_format(moment, "MMMM")
