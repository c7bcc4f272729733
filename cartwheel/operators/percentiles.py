"""Exact continuous percentiles from a value histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def continuous_percentiles(df: DataFrame, value: str, fractions: dict[str, float],
                           group_cols: list[str] | None = None) -> DataFrame:
    """Continuous (interpolating) percentiles of ``value`` per group.

    For ``n`` non-NULL values sorted ascending and ``r = p * (n - 1)``, the
    percentile is ``d[floor r] + (r - floor r) * (d[ceil r] - d[floor r])``.

    The values are first counted per distinct value (combined before the
    shuffle, so a group holding a third of all rows still sends only its
    histogram).  Cumulative counts over that histogram give the rank range of
    every distinct value, and the two values bracketing each rank are picked
    with conditional aggregates.  One output row per group with at least one
    value; columns are named by the keys of ``fractions``.
    """
    groups = list(group_cols or [])
    hist = (df.where(F.col(value).isNotNull())
              .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c")))
    # The histogram has one row per distinct value of a group, so ordering it
    # inside a group is cheap even when the group itself is huge.
    by_group = Window.partitionBy(*groups)
    upto = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (hist.withColumn("_upto", F.sum("_c").over(upto))
                  .withColumn("_from", F.col("_upto") - F.col("_c"))
                  .withColumn("_n", F.sum("_c").over(by_group)))
    v = F.col(value).cast("double")
    picks = [F.max("_n").alias("_n")]
    for name, p in fractions.items():
        r = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        for side, rank in (("lo", F.floor(r)), ("hi", F.ceil(r))):
            hit = (F.col("_from") <= rank) & (rank < F.col("_upto"))
            picks.append(F.max(F.when(hit, v)).alias(f"_{name}_{side}"))
    agg = ranked.groupBy(*groups).agg(*picks)
    out = []
    for name, p in fractions.items():
        r = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo + (r - F.floor(r)) * (hi - lo)).alias(name))
    return agg.select(*groups, *out)
