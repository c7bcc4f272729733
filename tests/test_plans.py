"""Physical plan checks: no Python UDFs, no cross products, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from cartwheel.plans import audience, subscriptions


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_reach_the_scan(spark, small):
    text = plan_text(subscriptions.run_annual_upgrades(spark, small))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("plan_id" in line and "start_date" in line for line in pushed)


def test_islands_match_plain_windows_with_a_hot_key(spark):
    import random
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from cartwheel.operators import islands
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randint(1, 9)}", t, rng.choice(["a", "b"]))
            for t in rng.sample(range(5000), 2500)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = islands(df, ["k"], F.floor(F.col("t") / 37), [F.col("t")], ["v"],
                  lambda prev, cur: prev["v"] == cur["v"], "g")
    got_starts = {(r.k, r.t): r.g["_k0"] for r in got.collect()}
    w = Window.partitionBy("k").orderBy("t")
    plain = (df.withColumn("opens", F.lag("v").over(w).isNull() | (F.lag("v").over(w) != F.col("v")))
               .withColumn("g", F.max(F.when(F.col("opens"), F.col("t"))).over(
                   w.rowsBetween(Window.unboundedPreceding, 0))))
    assert got_starts == {(r.k, r.t): r.g for r in plain.collect()}


def test_neighbour_matches_plain_window_with_a_hot_key(spark):
    import random
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from cartwheel.operators import neighbour
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.35 else f"k{rng.randint(1, 40)}", rng.randint(0, 900),
             rng.choice([None, 1, 2, 3])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    order = [F.col("t"), F.col("v").isNull(), F.col("v")]
    for direction, step in (("next", F.lead), ("previous", F.lag)):
        two_level = neighbour(df, ["k"], F.floor(F.col("t") / 50), order, ["t", "v"], direction, "n")
        plain = df.withColumn("n", step(F.struct("t", "v"), 1).over(
            Window.partitionBy("k").orderBy("t", F.col("v").isNull(), "v")))
        key = lambda r: (r.k, r.t, r.v is None, r.v or 0, r.n is None, r.n.t if r.n else 0,
                         r.n.v if r.n and r.n.v is not None else -1)
        assert sorted(two_level.collect(), key=key) == sorted(plain.collect(), key=key)


def test_running_sum_matches_plain_window(spark):
    import random
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from cartwheel.operators import running_sum
    rng = random.Random(2)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randint(1, 9)}", i, rng.randint(-5, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = running_sum(df, ["k"], F.floor(F.col("t") / 97), [F.col("t")], F.col("v"), "s")
    plain = df.withColumn("s", F.sum("v").over(Window.partitionBy("k").orderBy("t")
                                               .rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def _next_plans(spark, tables):
    from cartwheel.sources import load
    return subscriptions.with_next_plan(load(spark, tables, "subscriptions"))


def test_robots_are_found_with_running_totals(spark, small):
    """A frame that moves at both ends is summed anew for every event of a busy day."""
    from cartwheel.sources import load
    text = plan_text(audience.robots(load(spark, small, "web_events")))
    assert "unboundedpreceding$(), currentrow$()" in text and "currentrow$(), INTERVAL" not in text
