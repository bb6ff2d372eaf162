"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

TABLES = ["incident_counts", "incident_lines", "count_revisions", "report_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the stored tables registered as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.12g}")
    if isinstance(v, (date, datetime)):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def same_multiset(a, b) -> bool:
    return sorted(normalise(a), key=_key) == sorted(normalise(b), key=_key)


def first_difference(a, b, limit: int = 5):
    sa, sb = sorted(normalise(a), key=_key), sorted(normalise(b), key=_key)
    only_a = [r for r in sa if r not in sb][:limit]
    only_b = [r for r in sb if r not in sa][:limit]
    return {"spark_only": only_a, "sql_only": only_b, "counts": (len(sa), len(sb))}
