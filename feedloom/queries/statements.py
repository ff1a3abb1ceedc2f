"""Load the reference DuckDB statements from the `.sql` files next to the queries.

Each statement reads the source tables as views. A `-- uses: a, b` line declares other statements
that it reads as tables. The statements validate query results and are not tuned for performance.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def statement_files() -> dict[str, Path]:
    """Map each statement name to its file path."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies included as CTEs."""
    files = statement_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
