"""DuckDB reference queries that the tests use to verify the results of the jobs in `plans`.

The queries favor obvious correctness over speed. `{{name}}` inlines another query from this folder
or from `shared`. A leading `-- clock: <time>` line overrides the run timestamp, including in inlined queries.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent
_RUN_CLOCK = "2024-06-30 18:00:00"


def names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def build_query(name: str) -> str:
    """Build a self-contained reference query over an extract's tables."""
    query = _expand_template(name)
    if clock_match := re.match(r"-- clock: ((\S+) \S+)", query):
        query = query.replace(_RUN_CLOCK, clock_match[1]).replace(
            _RUN_CLOCK.split()[0], clock_match[2]
        )
    return f"{_expand_template('tables_in_utc')}SELECT * FROM (\n{query})"


def _expand_template(name: str) -> str:
    (path,) = _SQL_FOLDER.rglob(f"{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_expand_template(match[1])})",
        path.read_text(encoding="utf-8"),
    )
