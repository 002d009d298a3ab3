"""Reference SQL: plain SQL statements of what some queries return.

Each ``sql/<query>.sql`` file states one query's result over the project's
tables, registered as views under their own names, in a dialect DuckDB
runs. Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files("tidemark.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("tidemark.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
