"""Load the reference SQL (DuckDB dialect) used to validate job results.

Each statement is stored in ``sql/<name>.sql`` next to the code it validates. An ``{{other}}``
placeholder expands to the statement of that name, as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_SQL_LIBRARY_ROOT = Path(__file__).parent


def list_sql_names(*more_roots: Path) -> set[str]:
    """Return the names of the statements in the library and under ``more_roots``."""
    return set(_find_sql_files(more_roots))


def load_sql(name: str, *more_roots: Path) -> str:
    """Load the statement called ``name``, recursively expanding its placeholders."""
    template = _find_sql_files(more_roots)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(match[1], *more_roots)})",
        template,
    )


@cache
def _find_sql_files(more_roots: tuple[Path, ...]) -> dict[str, Path]:
    return {
        path.stem: path
        for root in (_SQL_LIBRARY_ROOT, *more_roots)
        for path in root.glob("*/sql/*.sql")
    }
