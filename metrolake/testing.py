"""Helpers for checking job results against SQL restatements run in DuckDB."""

from __future__ import annotations

import math
from datetime import date, datetime

RAW_TABLES = ("taxi_trips", "weather_hourly", "air_quality", "taxi_zones", "product_runs")


def duckdb_over(source_dir: str):
    """A DuckDB connection with the raw tables of ``source_dir`` as views."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    """Order rows by value, NULLs last, floats coarsely so near-equal values sort together."""
    key = []
    for v in row:
        if v is None:
            key.append((1, "", ""))
        elif isinstance(v, float):
            key.append((0, "float", f"{round(v, 6):+025.6f}"))
        else:
            key.append((0, type(v).__name__, str(v)))
    return tuple(key)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    numbers = (float, int)
    if (isinstance(a, float) and isinstance(b, numbers)) or (isinstance(b, float)
                                                            and isinstance(a, numbers)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (date, datetime)) and isinstance(b, (date, datetime)):
        return a == b
    return a == b


def compare_rows(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False) -> list[str]:
    """Differences between two row lists; empty when they agree.

    Rows compare as multisets unless ``ordered``; floats within 1e-9 relative.
    """
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in sql_rows]
    if len(left) != len(right):
        return [f"row count {len(left)} != {len(right)}"]
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    problems = []
    for i, (a, b) in enumerate(zip(left, right)):
        if not _close(a, b):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) > 5:
                break
    return problems
