"""Brute-force DuckDB reference queries that define the results independently of the Spark code."""

from importlib import resources


def load_statement(name: str) -> str:
    """Load ``sql/<name>.sql``, which queries views named after the corpus tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
