"""Point-in-interval joins without a cross product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.dimensions import broadcast_if_small


def join_ranges(df: DataFrame, at: str, ranges: DataFrame, start: str, end: str,
                how: str = "left") -> DataFrame:
    """Pair each row of ``df`` with every row of ``ranges`` whose closed
    interval ``[start, end]`` contains ``df[at]``.

    Each interval is expanded into the calendar days it touches, and rows are
    equi-joined on the day of ``at`` with the exact bounds kept as a residual
    condition.  The work is proportional to matches, not to
    ``rows x intervals``; the expanded interval table is broadcast when its
    size allows and shuffled on the day otherwise.  With ``how="left"`` a row
    matching no interval is kept once with NULL interval columns.
    Column names of ``ranges`` must not clash with those of ``df``.
    """
    days = ranges.withColumn(
        "_range_day", F.explode(F.sequence(F.to_date(F.col(start)), F.to_date(F.col(end)))))
    days = broadcast_if_small(days)
    left = df.withColumn("_point_day", F.to_date(F.col(at)))
    cond = ((left["_point_day"] == days["_range_day"])
            & (left[at] >= days[start]) & (left[at] <= days[end]))
    return left.join(days, cond, how).drop("_point_day", "_range_day")
