"""Reference SQL definitions of the reports, used for documentation, auditing and tests.

Each definition is a DuckDB query over the input tables, stored in a ``sql`` directory next to the equivalent Spark
implementation. A directive such as ``-- uses: campaign_doses`` declares dependencies on other definitions.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_report_sql(report: Callable) -> str | None:
    """Return the reference SQL for a report function, or ``None`` if it has no SQL equivalent."""
    sql_path = (
        Path(inspect.getfile(inspect.unwrap(report))).parent
        / "sql"
        / f"{report.__name__}.sql"
    )
    return _load_statement(sql_path) if sql_path.exists() else None


def get_sql_by_name(name: str) -> str:
    """Return the SQL for the named definition, searching all subpackages."""
    (sql_path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return _load_statement(sql_path)


def _load_statement(sql_path: Path) -> str:
    query = sql_path.read_text(encoding="utf-8")
    dependencies = [
        name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
    ]
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{get_sql_by_name(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
