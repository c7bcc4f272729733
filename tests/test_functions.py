"""Exact ratio helpers against Python's exact fractions."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from cartwheel.functions import exact_ratio, percent_rounded


def half_away(value: Fraction, digits: int) -> float:
    scaled = abs(value) * 10 ** digits
    units = math.floor(scaled + Fraction(1, 2))
    return math.copysign(units, value) / 10 ** digits if value else 0.0


def test_rounding_matches_fractions(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-10**12, 10**12), rng.choice([rng.randint(-10**6, 10**6), 0, 1, 8, 160]))
             for _ in range(400)]
    pairs += [(23, 160), (-23, 160), (1, 8), (5, 1000), (-5, 1000), (0, 7), (7, 0)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select("n", "d", exact_ratio(F.col("n"), F.col("d"), 2).alias("r"),
                    percent_rounded(F.col("n"), F.col("d"), 1).alias("p")).collect()
    for row in got:
        if row.d == 0:
            assert row.r is None and row.p is None
            continue
        assert row.r == half_away(Fraction(row.n, row.d), 2)
        assert row.p == half_away(Fraction(100 * row.n, row.d), 1)


def test_expand_counts_restores_exact_multiplicities(spark):
    from cartwheel.operators import expand_counts
    df = spark.createDataFrame([("a", 1), ("b", 4096), ("c", 4097), ("d", 10000), ("e", 0)], "k string, n bigint")
    got = {r.k: r.c for r in expand_counts(df, "n", chunk=4096).groupBy("k").count()
           .withColumnRenamed("count", "c").collect()}
    assert got == {"a": 1, "b": 4096, "c": 4097, "d": 10000}
    small = {r.k: r.c for r in expand_counts(df, "n", chunk=3).groupBy("k").count()
             .withColumnRenamed("count", "c").collect()}
    assert small == got
