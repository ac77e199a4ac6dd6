"""Reference SQL definitions of the query results.

Each package stores its definitions in its ``sql`` folder, one file per result, in DuckDB's dialect. They are written
for clarity, not speed, and the tests validate the Spark jobs against them. A file can declare dependencies on other
definitions with a ``-- uses: first, second`` line.
"""

import re
from pathlib import Path

_LIBRARY_ROOT = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    """Map definition names to SQL file paths for the library and any packages in ``extra_roots``."""
    return {
        path.stem: path
        for root in (_LIBRARY_ROOT, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Return the SQL for ``name``, with its transitive dependencies prepended as common table expressions."""
    files = find_sql_files(*extra_roots)
    statements: dict[str, str] = {}

    def add_with_dependencies(definition_name: str) -> None:
        if definition_name not in statements:
            sql = files[definition_name].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_with_dependencies(dependency)
            statements[definition_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
