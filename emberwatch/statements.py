"""Reference SQL statements for jobs whose output can be specified exactly.

The statements use the DuckDB dialect and favor clarity over scalability. Each is stored in the
``sql`` folder next to its job, and the tests verify the job's output against it.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

# Shared CTEs in dependency order; each may reference the ones before it.
_SHARED_CTES = (
    "clean",
    "eligible",
    "cases",
    "latest_scores",
    "burn_checkins",
    "winning_changes",
)


def _get_sql_file(job: Callable) -> Traversable:
    package = job.__module__.rpartition(".")[0]
    return files(package) / "sql" / f"{job.__name__}.sql"


def has_statement(job: Callable) -> bool:
    is_in_package = "." in job.__module__
    return is_in_package and _get_sql_file(job).is_file()


def load_statement(job: Callable) -> str:
    """Load the job's reference SQL over the input tables, prepending the shared CTEs it needs."""
    query = _get_sql_file(job).read_text(encoding="utf-8")
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b(?:FROM|JOIN) {name}\b", " ".join([query, *ctes])):
            cte_file = files("emberwatch.plans") / "sql" / "shared" / f"{name}.sql"
            ctes.insert(0, f"{name} AS (\n{cte_file.read_text(encoding='utf-8')})")
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"
