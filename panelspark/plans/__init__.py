"""The project's models and jobs, composed from the generic operators.

``sql/`` holds, for queries whose result can be stated in plain SQL, an
independent statement of that result over the input tables (DuckDB dialect);
tests compare each query with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of what query ``name`` returns."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
