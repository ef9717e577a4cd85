"""DuckDB reference queries that define the expected output of the jobs.

Each query is stored next to its job as ``<job name>.sql`` and reads the dataset's tables as views.
The queries favour clarity over scalability, and the tests compare each job against its query.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# CTEs available to every query. Each must be listed before its dependencies.
SHARED_CTES = (
    "keyed_messages",
    "profile_messages",
    "decoded_messages",
    "response_faults",
    "valid_profiles",
    "first_profiles",
    "response_profiles",
)


def expected_sql(job: Callable) -> str | None:
    """Return the self-contained query for ``job``, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(query: str) -> str:
    """Prepend the definitions of the shared CTEs that ``query`` depends on."""
    ctes: list[str] = []
    for name in SHARED_CTES:
        if re.search(rf"\b{name}\b", "\n".join([query, *ctes])):
            body = (Path(__file__).parent / "operators" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{body})")
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query}\n)"
