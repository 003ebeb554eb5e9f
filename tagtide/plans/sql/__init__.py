"""DuckDB SQL reference implementations of the predefined queries, over views named after the input tables.

These statements favour readability over scalability and share no logic with the Spark code. Each can reference the
definitions in `shared/` as tables. A definition named `<something>_of` is a template that takes a table name,
as in `scores_of_posts`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def has_statement(query_name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def build_statement(query_name: str) -> str:
    """Build the complete SQL for the named query, prepending the shared definitions it uses as CTEs."""
    body = (_SQL_DIR / f"{query_name}.sql").read_text("utf-8")
    ctes = ",\n".join(
        f"{table} as materialized (\n{sql})"
        for table, sql in _resolve_definitions(body).items()
    )
    return f"with {ctes}\nselect * from (\n{body})" if ctes else body


def _resolve_definitions(sql: str) -> dict[str, str]:
    """Recursively resolve the shared definitions referenced by `sql` and return them in dependency order."""
    definitions: dict[str, str] = {}
    for table in re.findall(r"\b(?:from|join)\s+(\w+)", sql):
        template, _, source_table = table.partition("_of_")
        sql_file = (
            _SQL_DIR
            / "shared"
            / (f"{template}_of.sql" if source_table else f"{table}.sql")
        )
        if sql_file.is_file():
            definition = sql_file.read_text("utf-8").replace("$table", source_table)
            definitions |= _resolve_definitions(definition) | {table: definition}
    return definitions
