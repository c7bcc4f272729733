"""As-of pairing: the rows at the first time on or after, or the last time
before, a per-key reference time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_edge(pairs: DataFrame, key: list[str], time: str, reference: str,
              direction: str = "forward") -> DataFrame:
    """Keep, per key, the pairs at the edge time relative to ``reference``.

    ``pairs`` already holds candidate rows next to their reference time (for
    example every purchase of a customer next to each of its join dates).
    ``forward`` keeps pairs with ``time >= reference`` at the smallest such
    time; ``backward`` keeps pairs with ``time < reference`` at the largest.
    Ties are kept, and rows with a NULL time or reference drop.  Callers
    aggregate repeated rows into counts first, so the window over a key sees
    one row per distinct value, not one per event.
    """
    if direction == "forward":
        kept, edge = pairs.where(F.col(time) >= F.col(reference)), F.min(time)
    elif direction == "backward":
        kept, edge = pairs.where(F.col(time) < F.col(reference)), F.max(time)
    else:
        raise ValueError("direction must be 'forward' or 'backward'")
    return (kept.withColumn("_edge", edge.over(Window.partitionBy(*key)))
                .where(F.col(time) == F.col("_edge")).drop("_edge"))
