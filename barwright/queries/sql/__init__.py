"""DuckDB SQL reference implementations of the queries, used by tests to verify results.

Statements read a data directory's tables as views. They can also depend on other statements,
declared with a `-- uses: first, second` line.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def statement(name: str, *extra_dirs: Path) -> str:
    """Load `<name>.sql` and return it as a single query with its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(statement_name: str) -> None:
        paths = (
            directory / f"{statement_name}.sql" for directory in (*extra_dirs, _SQL_DIR)
        )
        sql = next(path for path in paths if path.exists()).read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        sql_by_name.setdefault(statement_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
