"""Reference SQL queries for validating the built-in jobs against another engine.

Each query lives in the ``sql`` directory of its job's package, runs on DuckDB against views named
after the source tables, and may use the shared CTEs in ``plans/sql``. The queries share no code
with the Spark implementation.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_SQL_FILES = [
    _PACKAGE / "plans" / "sql" / f"{name}.sql"
    for name in ("loaded_rows", "kpi_rows", "merged_rows", "export_rows")
]


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
        if path not in _SHARED_SQL_FILES
    }


def jobs_with_sql() -> list[str]:
    return list(_find_sql_files())


def with_shared_definitions(query: str) -> str:
    """Wrap ``query`` in a statement that defines the shared CTEs."""
    shared_ctes = ",\n".join(
        path.read_text(encoding="utf-8").strip() for path in _SHARED_SQL_FILES
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{query}\n)"


def expected_sql(job_name: str) -> str:
    """Return the reference query for the job function named ``job_name``."""
    return with_shared_definitions(
        _find_sql_files()[job_name].read_text(encoding="utf-8")
    )
