"""DuckDB SQL reference implementations of the jobs that have a single correct result.

The statements are written for clarity, not speed, and the tests compare job output against them.
Each file holds one ``SELECT`` over the input tables. A ``-- uses: a, b`` line declares dependencies
on other files, which the statement can then select from by name.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, including shared dependencies."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def build_statement(name: str) -> str:
    """Build a self-contained statement with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(","):
                _resolve_dependencies(dependency.strip(), resolved)
        resolved[name] = sql
    return resolved
