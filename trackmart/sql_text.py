"""Load the DuckDB reference queries that tests compare results against, from each subpackage's `sql` directory."""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def sql_text(name: str) -> str:
    """Return the `<name>.sql` query over the six inputs, inlining each `{{ other }}` file reference as a subquery."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{ (\w+) \}\}", lambda match: f"(\n{sql_text(match[1])})", template
    )
