"""Reference DuckDB queries for the jobs whose results can be expressed exactly in SQL.

The queries live in the ``sql`` folders next to the jobs, one file per job. They define the
expected output as simply as possible, and tests compare the jobs against them. No job runs them.
A ``{name}`` placeholder expands to the subquery in ``sql/shared/name.sql``.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Load each job's fully expanded query, which reads from views named after the input tables."""
    subqueries = {file.stem: file for file in _PACKAGE.glob("*/sql/shared/*.sql")}

    def expand(file: Path) -> str:
        sql = file.read_text(encoding="utf-8")
        return re.sub(
            r"\{([a-z_]+)\}", lambda match: f"(\n{expand(subqueries[match[1]])})", sql
        )

    return {file.stem: expand(file) for file in sorted(_PACKAGE.glob("*/sql/*.sql"))}
