"""Reference implementations of the jobs in plain DuckDB SQL.

Each statement is named after its job and stored in that package's ``sql`` folder. The statements
favour clear correctness over scalability, and the tests compare job output against them. A
statement reads the source tables and may reference other statements by name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named statement with its dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def load_sql(statement_name: str) -> str:
        sql = _SQL_FILES[statement_name].read_text().strip()
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table in _SQL_FILES and table not in dependencies:
                dependencies[table] = load_sql(table)
        return sql

    query = load_sql(name)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{table} AS (\n{sql}\n)" for table, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"
