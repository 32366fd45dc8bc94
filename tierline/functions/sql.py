"""Helpers for composing Spark SQL expressions."""

from collections.abc import Container, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def format_column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_in_list(values: Iterable[str]) -> str:
    """Format strings as the value list of an ``IN`` predicate."""
    return "(" + ", ".join(map(literal, values)) + ")"


def starts_with_any(text: str, prefixes: Iterable[str]) -> str:
    """Build a predicate that checks whether the ``text`` expression starts with any prefix."""
    return (
        "("
        + " OR ".join(f"startswith({text}, {literal(prefix)})" for prefix in prefixes)
        + ")"
    )


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert a name-to-expression mapping into aliased select expressions."""
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def typed_nulls(columns: Mapping[str, str]) -> dict[str, str]:
    """Map each column name to a NULL expression cast to the column's type."""
    return {name: f"CAST(NULL AS {data_type})" for name, data_type in columns.items()}


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Return the SQL type of each column. Unlike ``dtypes``, this quotes nested field names."""
    return {field.name: _sql_type(field.dataType) for field in df.schema}


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls if ``pad`` is set."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, placing them last. Expressions resolve against the input columns."""
    return df.selectExpr(_star_except(df, expressions), *alias_expressions(expressions))


def compute_once(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace expensive columns, evaluating each expression only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. A
    single-row generator stays inside whole-stage code generation but is never inlined.
    """
    if not expressions:
        return df
    generator_expr = (
        f"inline(array(struct({', '.join(alias_expressions(expressions))})))"
    )
    return df.selectExpr(_star_except(df, expressions), generator_expr)


def _sql_type(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array<{_sql_type(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        return f"struct<{to_schema_ddl({field.name: _sql_type(field.dataType) for field in data_type})}>"
    return data_type.simpleString()


def _star_except(df: DataFrame, names: Container[str]) -> str:
    excluded = [name for name in df.columns if name in names]
    return f"* EXCEPT ({format_column_list(excluded)})" if excluded else "*"
