"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `sql/<job>.sql` file computes a job's result from the source tables, registered as
views under their names. They are independent statements of the semantics used to test
the Spark jobs, not part of any job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    base = resources.files("lakestrata.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in base.iterdir() if p.name.endswith(".sql")}
