"""DuckDB SQL stating what a query returns, kept as ``.sql`` files beside the query code."""

from __future__ import annotations

from importlib import resources


def duckdb_sql() -> dict[str, str]:
    """Query name -> SQL over the stored tables registered as views under their names."""
    folder = resources.files("wardstat.plans").joinpath("sql")
    out = {}
    if not folder.is_dir():
        return out
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
