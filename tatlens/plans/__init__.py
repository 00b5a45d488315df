"""Business jobs composed from the operators: staging, enrichment, the fact and reports.

Every function takes DataFrames and a ``RunConfig`` and returns a lazy
DataFrame.  ``expected_sql(name)`` returns the DuckDB statement that states
what a job returns over the same tables, used to cross-check the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str | None:
    """DuckDB SQL stating the result of job ``name`` at the default run date, if one exists."""
    f = resources.files(__name__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def expected_sql_names() -> list[str]:
    d = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
