"""DuckDB reference implementations of the queries, written for clarity rather than scale.

Each ``.sql`` file contains one SELECT over the input datasets. A ``-- uses: a, b`` directive includes
``a.sql`` and ``b.sql`` as CTEs with those names, and ``a=c`` defines the CTE ``a`` from ``c.sql`` instead.
"""

import re
from importlib.resources import files


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared CTEs."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build an executable SQL statement with its transitive dependencies prepended as CTEs."""
    sql_by_cte: dict[str, str] = {}

    def resolve_cte(cte_name: str, source_name: str = "") -> None:
        if cte_name not in sql_by_cte:
            sql = (
                files(__name__)
                .joinpath(f"{source_name or cte_name}.sql")
                .read_text(encoding="utf-8")
            )
            for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in directive.split(", "):
                    resolve_cte(*dependency.split("="))
            sql_by_cte[cte_name] = sql

    resolve_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_cte.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
