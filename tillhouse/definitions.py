"""Reference implementations of the jobs in plain DuckDB SQL.

The files live in the ``sql`` directory of each job's package. They favor clarity over scalability,
share no code with the jobs, and provide the expected results for the tests. Each file reads raw
tables by name and declares its dependencies on other files in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def find_sql_files(*directories: Path) -> dict[str, Path]:
    """Find SQL files recursively in the given directories, keyed by file stem."""
    return {
        path.stem: path
        for directory in directories
        for path in directory.rglob("*.sql")
    }


def build_query(name: str, sql_files: Mapping[str, Path]) -> str:
    """Build a self-contained query for the named file, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
