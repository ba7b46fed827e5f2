"""Reference SQL (DuckDB dialect) stating what some queries return, one file per query.

Each file reads the marketplace tables as views under their own names. The SQL is a
specification used to test the Spark jobs on small tables, not a way to run them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
