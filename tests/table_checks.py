"""DuckDB over the test tables, and comparison of result rows whatever their order."""

from __future__ import annotations

import datetime as dt
import math

TABLES = ["ratings", "raters", "movies", "rating_events", "incoming_lines", "occupation_codes",
          "age_brackets"]


def duck(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, bool) and not isinstance(v, int):
        return float(f"{float(v):.{digits}g}")
    return v


def normalise(rows, digits: int = 9):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual, expected, ordered: bool = False, digits: int = 9):
    a, e = normalise(actual, digits), normalise(expected, digits)
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
