"""Reference SQL for the queries, used as documentation and to validate results with DuckDB.

Each package has one file per result in its ``sql`` directory. A definition references source
tables by name and declares its dependencies on other definitions with ``-- uses: a, b``.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def list_definition_names() -> set[str]:
    """Return the names of all available SQL definitions."""
    return set(_SQL_FILES)


def build_definition_sql(name: str) -> str:
    """Return a self-contained SQL statement for ``name``, with dependencies inlined as CTEs."""
    *dependencies, _ = sql_by_name = _resolve_dependencies(name)
    if not dependencies:
        return sql_by_name[name]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    sql_by_name = {}
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                sql_by_name |= _resolve_dependencies(dependency.strip())
    return sql_by_name | {name: sql}
