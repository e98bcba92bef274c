"""Reference SQL definitions of the queries, in the DuckDB dialect.

The definitions favor readability and correctness over scalability. Tests validate each query against
its definition. A ``{{name}}`` placeholder expands to the named definition as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SUBQUERY_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def has_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def definition(name: str) -> str:
    """Return the expanded SQL, which expects the data directory's tables to be registered by name."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return _SUBQUERY_PATTERN.sub(lambda match: f"(\n{definition(match[1])})", sql)
