"""Reference implementations of the queries in DuckDB SQL.

These statements favour readability over scalability, using self-joins and unpartitioned windows
where that is clearest. The tests compare the Spark query results against them. A SQL file may
select from the raw tables or reference any other SQL file in this package by name.
"""

import re
from importlib.resources import files

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _load_statements() -> dict[str, str]:
    sql_files = (
        entry for entry in files(__package__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def names() -> list[str]:
    """Return the sorted names of all statements, including shared intermediate steps."""
    return sorted(_load_statements())


def load_sql(name: str) -> str:
    """Return the SQL for ``name`` with its dependencies as common table expressions (CTEs)."""
    statements, ctes = _load_statements(), {}

    def visit(statement_name: str) -> None:
        for dependency in _SOURCE_TABLE_PATTERN.findall(statements[statement_name]):
            if dependency in statements and dependency not in ctes:
                visit(dependency)
        ctes[statement_name] = f"{statement_name} AS (\n{statements[statement_name]})"

    visit(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
