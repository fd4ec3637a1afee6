"""DuckDB reference queries for validating job results against a second engine.

Each job's query is in `<job name>.sql`, next to the job's module. The queries omit the jobs' scalability
optimizations and read from the input tables and the CTEs derived from them in `input_forms.sql`.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INPUT_FORMS_PATH = _PACKAGE_DIR / "input_forms.sql"


def load_crosscheck_queries() -> dict[str, str]:
    """Return self-contained DuckDB queries keyed by job name. Input tables must be registered under their names."""
    input_ctes = _INPUT_FORMS_PATH.read_text(encoding="utf-8")
    query_paths = sorted(
        path for path in _PACKAGE_DIR.rglob("*.sql") if path != _INPUT_FORMS_PATH
    )
    return {
        path.stem: f"{input_ctes}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in query_paths
    }
