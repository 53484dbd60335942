"""Reference SQL kept beside the queries, used by the tests as an independent oracle.

Each ``<name>.sql`` file states in plain SQL what the query of that name returns
over tables registered under their own names.  ``{other}`` placeholders pull in
another file's SQL as a subquery; where ``other`` has no file, the SQL reads that
query's stored result, registered as a view under the query's name.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _body(name: str) -> str:
    raw = (_HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in raw.splitlines() if not line.startswith("--"))


def results_read(name: str) -> set[str]:
    """Queries whose results the SQL of ``name`` reads as views, besides the tables."""
    if name not in available():
        return {name}
    return set().union(*(results_read(other) for other in _PLACEHOLDER.findall(_body(name))))


def sql_text(name: str) -> str:
    if name not in available():
        return f"SELECT * FROM {name}"
    return _PLACEHOLDER.sub(lambda m: sql_text(m.group(1)), _body(name))
