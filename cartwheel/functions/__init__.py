"""Column-level helpers: exact ratios, date parsing and naming, signed amounts."""

from cartwheel.functions.exact import (
    exact_ratio, percent, percent_rounded, ratio_sql, rounded_units,
)
from cartwheel.functions.dates import month_name, parse_day_month_year, weekday_name

__all__ = ["exact_ratio", "rounded_units", "percent", "percent_rounded", "ratio_sql", "month_name",
           "parse_day_month_year", "weekday_name"]
