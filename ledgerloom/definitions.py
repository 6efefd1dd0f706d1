"""Reference SQL definitions that document the queries and are used to validate their results in DuckDB.

Each definition lives in `sql/<name>.sql` next to the code it describes, and references input tables and other
definitions by name. The jobs never run this SQL, so it is written for readability rather than performance.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def build_sql_definition(name: str) -> str:
    """Build a single statement that needs only the input tables, with upstream definitions included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{definitions()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = [
        source
        for source in _TABLE_REFERENCE_PATTERN.findall(definitions()[name])
        if source in definitions()
    ]
    return [
        *(
            dependency
            for source in sources
            for dependency in _resolve_dependencies(source)
        ),
        name,
    ]
