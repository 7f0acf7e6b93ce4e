"""Reference implementations of the jobs, written as plain DuckDB SQL over the input tables.

The statements live in a `sql` directory next to their jobs. They favour clarity over performance, so they serve as a
specification that tests compare job results against. Shared logic is defined as common table expressions (CTEs) in
`plans/sql/terms`; a file declares its CTE dependencies with a `-- uses: a, b` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load_sql_statements(*packages: str) -> dict[str, str]:
    """Load the packages' SQL statements, keyed by name and with their CTEs prepended.

    A statement that specifies a job's full result is named after that job.
    """
    return {
        file.name.removesuffix(".sql"): _prepend_ctes(file.read_text(encoding="utf-8"))
        for package in packages
        for file in sorted(files(package).joinpath("sql").iterdir(), key=str)
        if file.name.endswith(".sql")
    }


def _prepend_ctes(sql: str) -> str:
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in _resolve_ctes(sql).items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if definitions else sql


def _resolve_ctes(sql: str) -> dict[str, str]:
    """Recursively resolve the CTEs that `sql` uses and return them in dependency order."""
    ctes = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            cte_sql = (
                files("castgauge.plans")
                .joinpath(f"sql/terms/{name}.sql")
                .read_text(encoding="utf-8")
            )
            ctes |= _resolve_ctes(cte_sql) | {name: cte_sql}
    return ctes
