"""Reference implementations of the named queries in plain DuckDB SQL, not optimized for scale.

Each statement is stored in the ``sql`` folder next to its query and references extracts or other statements
by name. The tests use them to compute the queries' expected results.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_plain_sql(name: str) -> bool:
    """Return whether a reference SQL statement with this name exists."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Return the named statement as a single query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for table in _TABLE_NAME_PATTERN.findall(sql):
            if table in _SQL_FILES and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nFROM {name}"
    )
