"""Reference DuckDB SQL for the queries, used to cross-check results on small datasets.

``sql/<name>.sql`` refers to the input tables by name. A first line such as
``-- uses: exit_years`` declares dependencies on other statements, which it reads as tables.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return {path.name.removesuffix(".sql") for path in _SQL_FOLDER.iterdir()}


def load_statement(name: str) -> str:
    """Load a self-contained SQL statement with its dependencies included as CTEs."""
    *dependencies, (_, body) = _load_with_dependencies(name).items()
    if not dependencies:
        return body
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    sql_by_name = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            sql_by_name |= _load_with_dependencies(dependency.strip())
    return sql_by_name | {name: sql}
