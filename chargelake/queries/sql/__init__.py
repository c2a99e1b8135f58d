"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify the Spark results.

This directory is excluded from the installed package.

The statements favour clear correctness over performance. They expect each feed as a view of the same
name and return timestamps as timezone-naive UTC. A statement declares its dependencies in a
``-- uses:`` line, or inlines a complete statement with ``${name}`` so that it can be run on different input.
"""

from __future__ import annotations

import re
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build the complete SQL for ``<name>.sql``, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (files(__package__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name,
            re.sub(r"\$\{(\w+)\}", lambda match: build_statement(match[1]), sql),
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
