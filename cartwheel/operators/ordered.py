"""Ordered per-key work without one task per hot key: neighbours, islands
(sessions), running sums.

A plain window ``partitionBy(key).orderBy(t)`` puts every row of a key into a
single task.  When one customer or cookie holds a large share of the data, that
task holds it all.  The operators here split each key's history into time
buckets (day, hour), do the ordered work inside ``(key, bucket)`` windows, and
stitch bucket boundaries together through a small per-bucket summary whose
size is the number of non-empty buckets, not the number of rows.  The results
are exactly those of the plain window.

Key columns must not be NULL (filter such rows first).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_ordered_bucket"


def neighbour(df: DataFrame, key: list[str], bucket: Column, order: list[Column],
              fields: list[str], direction: str = "next", out: str = "neighbour") -> DataFrame:
    """Add, as struct column ``out``, the ``fields`` of the next (or previous)
    row of the same key in ascending ``order``; NULL when there is none.

    ``bucket`` must never decrease along ``order`` within a key (for example the
    date of the first order column).  ``order`` lists ascending sort keys;
    encode "NULLs last" by putting ``col.isNull()`` before ``col``.  Rows tied
    on every key are interchangeable.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    payload = F.struct(*[F.col(f) for f in fields])
    within = Window.partitionBy(*key, _BUCKET).orderBy(*order)
    step = F.lead if direction == "next" else F.lag
    rows = (df.withColumn(_BUCKET, bucket)
              .withColumn("_in_bucket", step(payload, 1).over(within)))

    # One row per (key, bucket): its first row (for "next") or last row (for
    # "previous"), then the neighbouring bucket's boundary row.
    ranked = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], payload.alias("_p"))
    edge = F.min(ranked) if direction == "next" else F.max(ranked)
    across = Window.partitionBy(*key).orderBy(_BUCKET)
    summary = (df.withColumn(_BUCKET, bucket)
                 .groupBy(*key, _BUCKET).agg(edge.alias("_edge"))
                 .select(*key, _BUCKET, step(F.col("_edge._p"), 1).over(across).alias("_across")))
    return (rows.join(summary, on=[*key, _BUCKET], how="left")
                .withColumn(out, F.coalesce("_in_bucket", "_across"))
                .drop("_in_bucket", "_across", _BUCKET))


def islands(df: DataFrame, key: list[str], bucket: Column, order: list[Column], fields: list[str],
            continues: Callable[[Column, Column], Column], out: str = "island") -> DataFrame:
    """Add ``out``: the sort key (a struct of ``order``) of the first row of
    each row's island.  Per key and in ``order``, an island starts at the
    first row and at every row for which ``continues(previous, current)`` is
    not true; ``previous`` and ``current`` are structs of ``fields``.

    Inside each ``(key, bucket)`` window the islands are found with ordinary
    windows.  A per-bucket summary (first row, last row, last island start
    found inside the bucket) then decides whether each bucket's first row
    starts an island and which earlier start it continues otherwise; the
    latest earlier start is a running maximum because sort keys only grow.
    ``bucket`` must never decrease along ``order``.
    """
    payload = F.struct(*[F.col(f) for f in fields])
    sort_key = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)])
    within = Window.partitionBy(*key, _BUCKET).orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (df.withColumn(_BUCKET, bucket)
              .withColumn("_prev", F.lag(payload).over(within))
              .withColumn("_opens", F.when(F.col("_prev").isNotNull(),
                                           ~F.coalesce(continues(F.col("_prev"), payload), F.lit(False))))
              .withColumn("_inner", F.max(F.when(F.col("_opens"), sort_key)).over(running)))

    across = Window.partitionBy(*key).orderBy(_BUCKET)
    edge = F.struct(sort_key.alias("k"), payload.alias("p"))
    summary = (rows.groupBy(*key, _BUCKET)
                   .agg(F.min(edge).alias("_first"), F.max(edge).alias("_last"),
                        F.max(F.when(F.col("_opens"), sort_key)).alias("_last_inner"))
                   .withColumn("_prev_last", F.lag("_last.p").over(across))
                   .withColumn("_first_opens", F.col("_prev_last").isNull()
                               | ~F.coalesce(continues(F.col("_prev_last"), F.col("_first.p")), F.lit(False)))
                   .withColumn("_definite", F.coalesce(
                       "_last_inner", F.when(F.col("_first_opens"), F.col("_first.k"))))
                   .withColumn("_carried", F.max("_definite").over(
                       across.rowsBetween(Window.unboundedPreceding, -1)))
                   .select(*key, _BUCKET, F.when(F.col("_first_opens"), F.col("_first.k"))
                           .otherwise(F.col("_carried")).alias("_entry")))
    return (rows.join(summary, on=[*key, _BUCKET], how="left")
                .withColumn(out, F.coalesce("_inner", "_entry"))
                .drop("_prev", "_opens", "_inner", "_entry", _BUCKET))


def _slot(time: Column, seconds: int) -> Column:
    """Number of the stretch of ``seconds`` that a time lies in, by the clock it shows."""
    clock = (F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long") * 86400
             + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time))
    return F.floor(clock / seconds)


def session_summary(df: DataFrame, key: str, time: str, counted: str, gap_seconds: int) -> DataFrame:
    """One row per inactivity-gap session: ``session_start``, ``session_end``, its number of rows
    (``events``) and of different non-NULL values of ``counted`` (``distinct_values``).

    Per ``key`` and in ``time`` order, a session starts at the first row and at every row
    that comes ``gap_seconds`` or more after the previous row.  Rows less than a gap apart
    share a session, so the rows of one time slot as long as the gap always do.  They are
    summed up before anything is shuffled, and only one row per key and slot is put in order:
    a very busy key costs no more there than one that is seen once per slot.
    """
    parts = (df.withColumn(_BUCKET, _slot(F.col(time), gap_seconds)).groupBy(key, _BUCKET, counted)
               .agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.count(F.lit(1)).alias("_rows")))
    ordered = Window.partitionBy(key).orderBy(_BUCKET)
    pause = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    # Both uses of ``parts`` ask for all its columns, and a left join adds no filter to one of
    # them, so Spark reads and shuffles the events once.
    slots = (parts.groupBy(key, _BUCKET).agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                                             F.sum("_rows").alias("_rows")).where("_rows > 0")
                  .withColumn("_before", F.lag("_last").over(ordered))
                  .withColumn("_opens", F.col("_before").isNull() | (F.col("_before") + pause <= F.col("_first")))
                  .select(key, _BUCKET, F.sum(F.col("_opens").cast("long")).over(ordered).alias("_session")))
    return (parts.join(slots, [key, _BUCKET], "left").groupBy(key, "_session")
                 .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                      F.sum("_rows").alias("events"), F.count_distinct(counted).alias("distinct_values"))
                 .drop("_session"))


def running_sum(df: DataFrame, key: list[str], bucket: Column, order: list[Column],
                value: Column, out: str = "running_sum") -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same key up to
    and including this one, in ascending ``order``.

    Inside each ``(key, bucket)`` window the running sum is taken directly;
    the sums of all earlier buckets come from a per-bucket summary (one row
    per non-empty bucket) and are added on.  ``bucket`` must never decrease
    along ``order``; ``value`` should not be NULL.
    """
    within = (Window.partitionBy(*key, _BUCKET).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (df.withColumn(_BUCKET, bucket).withColumn("_value", value)
              .withColumn("_in_bucket", F.sum("_value").over(within)))
    earlier = (Window.partitionBy(*key).orderBy(_BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    summary = (df.withColumn(_BUCKET, bucket).groupBy(*key, _BUCKET)
                 .agg(F.sum(value).alias("_bucket_sum"))
                 .select(*key, _BUCKET, F.coalesce(F.sum("_bucket_sum").over(earlier), F.lit(0))
                         .alias("_before")))
    return (rows.join(summary, on=[*key, _BUCKET], how="left")
                .withColumn(out, F.col("_in_bucket") + F.col("_before"))
                .drop("_value", "_in_bucket", "_before", _BUCKET))
