"""DuckDB reference queries that define each query's expected result independently of the Spark code."""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent


def expected_sql_files() -> dict[str, Path]:
    """Return the reference SQL file paths, keyed by query name."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("**/sql/*.sql"))}


def expected_sql(name: str) -> str:
    """Load a reference query over views named after the input tables, expanding ``{{other}}`` into a subquery."""
    template = expected_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
