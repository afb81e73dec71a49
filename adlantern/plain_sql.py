"""Reference SQL that computes each job's result from the exports for the default period.

The queries target DuckDB and favor simplicity over scalability, so they serve as an exact
specification and an independent check of the Spark plans. They live in the `sql` directories
next to the jobs, one relation per file, and may reference one another.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def stated_relations() -> dict[str, str]:
    """Load each SQL file's query, keyed by the name of the relation it defines."""
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/**/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the relation's transitive dependencies in topological order, followed by its own name."""
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", stated_relations()[name])
    deps = [
        dep
        for source in sources
        if source in stated_relations()
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*deps, name]))


def plain_sql(name: str) -> str:
    """Build a self-contained query for the named relation, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{stated_relations()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
