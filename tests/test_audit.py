"""Orphan rows of every reference against set lookups."""

from __future__ import annotations

from collections import Counter

import pytest

from cartwheel.plans import audit
from cartwheel.sources import load


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_and_quarantine(spark, request, folder):
    tables = request.getfixturevalue(folder)
    report = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in audit.run_reference_audit(spark, tables).collect()}
    assert len(report) == 5
    for table, column, target in audit.REFERENCES:
        rows = load(spark, tables, table).collect()
        known = {r[column] for r in load(spark, tables, target).collect()}
        orphans = [r for r in rows if r[column] is not None and r[column] not in known]
        assert report[table, column] == (len(rows), sum(r[column] is None for r in rows), len(orphans), len({r[column] for r in orphans}))
        kept = spark.read.parquet(audit.quarantine_location(spark, tables, table, column))
        assert kept.columns == load(spark, tables, table).columns
        assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, orphans))
    assert sum(r[2] for r in report.values()) > 0


def test_empty_tables_are_reported(spark):
    rows = spark.createDataFrame([], "a int, b string")
    counts = audit.value_counts(rows, "a", spark.createDataFrame([(1,), (1,), (None,)], "a long"))
    assert tuple(audit.reference_report(counts, "t", "a").first()) == ("t", "a", 0, 0, 0, 0)
    some = spark.createDataFrame([(1, "x"), (None, "x"), (2, "y"), (2, "y")], "a int, b string")
    counts = audit.value_counts(some, "a", spark.createDataFrame([(1,), (1,), (None,)], "a long"))
    assert tuple(audit.reference_report(counts, "t", "a").first()) == ("t", "a", 4, 1, 2, 1)
    assert [tuple(r) for r in audit.orphan_rows(some, "a", counts).collect()] == [(2, "y"), (2, "y")]
