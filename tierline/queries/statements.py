"""DuckDB reference SQL that defines expected query results independently of the Spark code.

Each statement is stored in ``sql/<name>.sql`` and favours readability over performance. ``@other``
includes another file's SQL in parentheses, and ``@other(argument)`` also substitutes that file's
``$1``. Files that read feeds use ``$1`` as an exclusive ingestion time cutoff and read all rows
when it is omitted.

Statements omit columns with implementation-defined values, such as surrogate keys.
"""

import re
from importlib import resources

INCLUDE = re.compile(r"@(\w+)(?:\(([^()]*)\))?")


def load_statement(name: str, argument: str | None = None) -> str:
    """Load a statement and expand its includes. The SQL reads views named after extract tables."""
    sql = (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    sql = sql.replace("$1", argument or "'infinity'")
    return INCLUDE.sub(lambda match: f"(\n{load_statement(*match.groups())})", sql)
