"""Reference SQL that specifies the expected result of each query.

Each package stores its statements in its `sql` folder, one file per result. They run in DuckDB against the
feed tables and are not optimised for scale; they let the tests compare every Spark job with an
independent implementation. A statement can select from another by using its file name as a table name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _texts() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return set(_texts())


def statement(name: str) -> str:
    """Build a runnable query for `name`, including its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_texts()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _texts()[name])
        if table in _texts()
    ]
    return [
        cte
        for table in dict.fromkeys(dependencies)
        for cte in _resolve_dependencies(table)
    ] + [name]
