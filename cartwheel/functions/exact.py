"""Exact ratios rounded half away from zero.

Floating point cannot round ratios reliably: ``round(100 * 23 / 160, 2)`` in
doubles gives 14.37 although the exact value 14.375 rounds to 14.38.  These
helpers round with whole-number arithmetic on ``decimal(38,0)`` columns:

    q = floor((2 * |n| * 10^p + |d|) / (2 * |d|))      # |n / d| rounded, times 10^p
    result = sign(n) * sign(d) * q / 10^p

which is exact for any integral ``n`` and ``d`` and stays inside the JVM's
generated code.  A zero or NULL denominator gives NULL instead of failing the
job, so one empty group cannot abort a large run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def rounded_units(numerator: Column, denominator: Column, digits: int = 2,
                  factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero to
    ``digits`` places, returned as a whole number of ``10^-digits`` units
    (cents for two places).  NULL on a zero or NULL denominator."""
    scale = 10 ** digits
    n = numerator.cast(_WHOLE) * F.lit(factor).cast(_WHOLE)
    d = denominator.cast(_WHOLE)
    top = F.abs(n) * F.lit(2 * scale).cast(_WHOLE) + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(_WHOLE)
    quotient = ((top - top % bottom) / bottom).cast(_WHOLE)
    return F.when(d != 0, (F.signum(n) * F.signum(d)).cast(_WHOLE) * quotient)


def exact_ratio(numerator: Column, denominator: Column, digits: int = 2,
                factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero to
    ``digits`` places, as a double.  Inputs must be whole numbers."""
    units = rounded_units(numerator, denominator, digits, factor)
    return units.cast("double") / F.lit(float(10 ** digits))


def percent_rounded(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``100 * numerator / denominator``, exact, rounded half away from zero."""
    return exact_ratio(numerator, denominator, digits=digits, factor=100)


def percent(numerator: Column, denominator: Column) -> Column:
    """Unrounded ``100 * numerator / denominator`` as a double; NULL on a zero denominator."""
    d = denominator.cast("double")
    return F.when(d != 0, (numerator * F.lit(100)).cast("double") / d)


def ratio_sql(numerator: str, denominator: str, digits: int = 2, factor: int = 1) -> str:
    """The same rounding written as standard SQL over whole numbers.

    Used by the SQL cross-checks that sit beside the analyses, so that both
    sides round identically.
    """
    scale = 10 ** digits
    n = f"(CAST({numerator} AS HUGEINT) * {factor})"
    d = f"CAST({denominator} AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d}))) AS DOUBLE)"
            f" / {scale} END)")
