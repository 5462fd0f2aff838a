"""DuckDB SQL reference queries for the built-in jobs.

`<job>.sql` defines the expected result of that job, using the shared CTEs in `_terms.sql`.
The queries are for documentation and testing; no job runs them.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__name__)
_CTE_FILE = _SQL_DIR / "_terms.sql"
_UNPACKED_CTE_FILE = _SQL_DIR / "unpacked" / "_terms.sql"


def load_queries() -> dict[str, str]:
    """Return self-contained queries over the input tables, keyed by job name."""
    return _load_statements(_SQL_DIR, _CTE_FILE)


def load_unpacked_queries() -> dict[str, str]:
    """Return queries for jobs that read gzip files. SQL can't, so these need two extra tables.

    `unpacked_objects` has each object's `status`, `n_bytes` and `n_lines`. `object_lines` has each
    line's `line_no`, and either its parsed reading or its rejection `reason` and `raw_text`.
    """
    return _load_statements(_SQL_DIR / "unpacked", _CTE_FILE, _UNPACKED_CTE_FILE)


def load_partial_queries() -> dict[str, str]:
    """Return queries for jobs with estimated or model-derived columns, omitting those columns."""
    return _load_statements(_SQL_DIR / "partial", _CTE_FILE, _UNPACKED_CTE_FILE)


def _load_statements(sql_dir: Traversable, *cte_files: Traversable) -> dict[str, str]:
    ctes = ",\n".join(file.read_text() for file in cte_files)
    return {
        file.name.removesuffix(
            ".sql"
        ): f"WITH\n{ctes}SELECT * FROM (\n{file.read_text()})"
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and not file.name.startswith("_")
    }
