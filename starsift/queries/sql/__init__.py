"""Reference implementations of the built-in jobs in plain DuckDB SQL, not optimised for scale.

Each ``<name>.sql`` file reads the input tables or references other files' results by name.
The tests compare each job's output with that of its reference statement.
"""

import re
from importlib.resources import files

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies as common table expressions (CTEs)."""
    statement_names, ctes = list_statement_names(), {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for table in _TABLE_NAME_PATTERN.findall(sql):
            if table in statement_names and table not in ctes:
                add_cte(table)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
