"""Test helpers: data folders, DuckDB views over the test tables, row comparison."""

from __future__ import annotations

import math
import os
import sys
from pathlib import Path

import duckdb

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))

TABLES = (
    "obesity", "malnutrition", "obesity_raw", "malnutrition_raw", "country_codes", "location_regions", "population"
)


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each test table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(got: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Multiset equality with a float tolerance; ``ordered`` compares positions too."""
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g = got if ordered else sorted(got, key=_sort_key)
    e = expected if ordered else sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(g, e)):
        assert len(x) == len(y)
        assert all(same_value(a, b) for a, b in zip(x, y)), f"row {i}: {x} != {y}"


def assert_same_order(got: list[tuple], expected: list[tuple], positions: list[int]) -> None:
    """The sequence of the sort-key columns at ``positions`` is the same in both."""
    for i, (x, y) in enumerate(zip(got, expected)):
        for p in positions:
            assert same_value(x[p], y[p]), f"row {i} column {p}: {x[p]} != {y[p]}"
