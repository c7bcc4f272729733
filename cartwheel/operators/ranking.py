"""Global top-k with deterministic ties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``.

    Planned as a single ``TakeOrderedAndProject``: every task keeps only its
    own best ``k`` rows, so no full sort or shuffle of the input happens.
    Callers end ``order`` with a unique key so that ties are stable.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*order).limit(k)
