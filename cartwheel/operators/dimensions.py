"""Dimension tables and multiplicities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Plain dimension scans need no hint: Spark's planner broadcasts them when
    their file statistics are under ``spark.sql.autoBroadcastJoinThreshold``.
    This check is for derived tables whose size the planner cannot bound from
    files (an interval table expanded into days, for example).  It reads at
    most ``max_rows + 1`` rows.  A larger table is returned unchanged and the
    join falls back to a shuffled join (still revised at run time by adaptive
    execution).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def expand_counts(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """Turn a row carrying a multiplicity back into that many identical rows.

    Analyses pre-aggregate repeated rows into counts before joining (so a hot
    key shuffles one row per distinct value, not every copy) and use this to
    restore bag semantics in the final output.  The copies are generated in
    two steps (chunks, then rows within a chunk), so no single array holds
    more than about ``chunk`` or ``count / chunk`` elements.
    """
    n = F.col(count_col).cast("long")
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))
    step = df.where(n > 0).withColumn("_chunk", F.explode(chunks))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk).cast("int")
    return (step.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size)))
                .drop("_copy", "_chunk", count_col))
