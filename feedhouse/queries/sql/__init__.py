"""Reference implementations of the queries in DuckDB SQL, used to verify results in tests.

Each file is a single ``SELECT`` over the input tables, is named after its result, and favours
clarity over scalability. A directive like ``-- uses: a, b as c`` exposes the results of other
files as CTEs. A CTE aliased to an input table's name shadows that table in subsequent files.
"""

import re
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return a self-contained statement per SQL file here and in ``extra_dirs``, keyed by name."""
    sql_dirs = (Path(__file__).parent, *extra_dirs)
    sql_by_name = {
        file.stem: file.read_text("utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.glob("*.sql")
    }

    def resolve_ctes(reference: str) -> dict[str, str]:
        name, _, alias = reference.partition(" as ")
        ctes = {}
        for line in USES_PATTERN.findall(sql_by_name[name]):
            for dependency in line.split(", "):
                ctes |= resolve_ctes(dependency)
        return ctes | {alias or name: sql_by_name[name]}

    def build_statement(name: str) -> str:
        ctes = [
            f"{alias} AS MATERIALIZED (\n{sql})"
            for alias, sql in resolve_ctes(name).items()
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}
