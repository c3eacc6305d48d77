"""Reference queries in plain DuckDB SQL, for cross-checking on small datasets with unique ids."""

from __future__ import annotations

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement in ``sql/<name>.sql``, which references the input tables by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
