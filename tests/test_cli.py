"""The command line lists every runner and runs one into a Parquet folder."""

from __future__ import annotations

import tempfile

from cartwheel.cli import main, runners


def test_lists_every_area():
    names = runners()
    assert len(names) > 100
    for area in ("plans.loyalty.", "plans.subscriptions.", "plans.bank.", "plans.retail.",
                 "plans.clickstream.", "streaming."):
        assert any(n.startswith(area) for n in names)


def test_runs_a_job_into_parquet(spark, small):
    out = tempfile.mkdtemp(prefix="cartwheel-cli-") + "/result"
    main(["run", "plans.bank.run_node_count", small, "--output", out])
    assert spark.read.parquet(out).collect()[0].number_of_nodes > 0


def test_every_job_says_what_it_returns():
    import inspect
    undocumented = [name for name, fn in runners().items() if len((inspect.getdoc(fn) or "").strip()) < 20]
    assert undocumented == []
