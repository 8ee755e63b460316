"""Reference SQL for the queries, in the DuckDB dialect. The tests compare query results against it.

Each statement is stored in `sql/<name>.sql` next to the query's code. A `-- uses: a, b` directive declares the
statements it depends on. An `-- include: a` directive inlines that statement, so it can run against
different inputs.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    return name in _FILES


def get_sql(name: str) -> str:
    """Return the named statement with its dependencies resolved, so it needs only the input tables."""
    return with_dependencies(_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs, and expand its includes."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES.findall(sql))):
            if name not in ctes:
                cte_sql = _FILES[name].read_text(encoding="utf-8")
                collect_dependencies(cte_sql)
                ctes[name] = cte_sql

    collect_dependencies(statement)
    if ctes:
        definitions = ",\n".join(
            f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
        )
        statement = f"WITH {definitions}\nSELECT * FROM (\n{statement})"
    return _INCLUDE.sub(lambda match: get_sql(match[1]), statement)
