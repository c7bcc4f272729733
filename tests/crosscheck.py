"""Compare a Spark result with the same analysis written in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TOLERANCE = 1e-9


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):+.6f}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_matches_sql(df, sql: str, tables_dir: str, ordered: bool = False) -> int:
    """Assert that ``df`` holds exactly the rows the SQL returns (as a multiset
    unless ``ordered``).  Returns the number of rows."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)), f"{a} != {e}"
    return len(actual)


def sorted_rows(df) -> list[tuple]:
    """Collected rows as tuples, sorted with NULLs first in every column."""
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))
