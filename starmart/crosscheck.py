"""Reference SQL queries for cross-checking job results on a second engine.

Each job with an exact result has a ``sql/<name>.sql`` file next to its module. The queries target DuckDB,
read from views named after the Parquet exports, and favour readability over performance.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_PATH = _PACKAGE_DIR / "model" / "shared_terms.sql"


def prepend_shared_sql(query: str) -> str:
    """Prepend the shared staging and star schema definitions to make a query self-contained."""
    return f"{_SHARED_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_job_sql(job_name: str) -> str:
    """Load the self-contained reference query for a job."""
    (path,) = _PACKAGE_DIR.glob(f"**/sql/{job_name}.sql")
    return prepend_shared_sql(path.read_text(encoding="utf-8"))


def list_sql_job_names() -> set[str]:
    """Return the names of the jobs that have a reference query."""
    return {path.stem for path in _PACKAGE_DIR.glob("**/sql/*.sql")}
