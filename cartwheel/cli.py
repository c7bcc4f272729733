"""Command line: list the jobs, or run one and write its result.

    python -m cartwheel list
    python -m cartwheel run plans.clickstream.run_product_funnel /data/shop --output /out/funnel
    python -m cartwheel run plans.retail.run_impact_12w /data/shop --show 20

With ``spark-submit`` the same arguments follow the path of ``cartwheel/__main__.py``; the
session then takes its master and resources from the submit options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ["plans.loyalty", "plans.subscriptions", "plans.bank", "plans.retail",
           "plans.clickstream", "plans.shoppers", "plans.billing", "plans.audit",
           "streaming.clickstream", "streaming.accounts", "streaming.weekly"]


def runners() -> dict[str, object]:
    """Every runner, by ``<module>.<function>`` relative to the package."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"cartwheel.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.startswith("run_") and fn.__module__ == module.__name__:
                found[f"{name}.{attr}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job over a folder of raw tables")
    run.add_argument("job", help="a name printed by 'list'")
    run.add_argument("tables_dir", help="folder holding <table>.parquet")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    jobs = runners()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            paragraphs = (inspect.getdoc(fn) or "").split("\n\n")
            summary = " ".join(paragraphs[-1].split()).split(". ")[0].rstrip(".")
            print(f"{name:55s} {summary}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from cartwheel.session import build_session
    spark = build_session(f"cartwheel {args.job}")
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
