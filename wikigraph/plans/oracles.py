"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the job modules computes that job's rows from
the input tables, registered as views under their table names.  The tests
compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file of this package."""
    folder = resources.files("wikigraph.plans")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
