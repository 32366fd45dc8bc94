"""Catalog views that expose tables to SQL by name, with one schema per layer and subject area.

Each view has its table's comment, its layer in the ``quality`` property, and its lakehouse root in
the ``lakehouse`` property. Access can be granted per schema.
"""

from collections.abc import Mapping, Sequence
from os.path import commonprefix
from threading import Lock

from pyspark.errors import AnalysisException

from tierline.functions.sql import alias_expressions, literal, typed_nulls, quoted
from tierline.sources.tables import Table

# Flows can commit to a table concurrently. Serialize view updates so the view shows the latest state.
_CATALOG_LOCK = Lock()


def create_or_replace_view(table: Table, root: str) -> None:
    """Point the table's view at its current snapshot. Fails if another object has the same name."""
    spark, spec = table.spark, table.spec
    schema = spec.name.partition(".")[0]
    with _CATALOG_LOCK:
        if _owns_view(table, root):
            spark.sql(f"ALTER VIEW {spec.name} AS {_build_view_sql(table)}")
            return
        properties = f"quality = {literal(schema.partition('_')[0])}, lakehouse = {literal(root)}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        spark.sql(
            f"CREATE VIEW {spec.name} COMMENT {literal(spec.comment)} "
            f"TBLPROPERTIES ({properties}) AS {_build_view_sql(table)}"
        )


def drop_view(table: Table, root: str) -> None:
    """Drop the table's view if it exists and belongs to this lakehouse."""
    with _CATALOG_LOCK:
        if _owns_view(table, root):
            table.spark.sql(f"DROP VIEW {table.spec.name}")


def _owns_view(table: Table, root: str) -> bool:
    if not table.spark.catalog.tableExists(table.spec.name):
        return False
    owner_df = table.spark.sql(f"SHOW TBLPROPERTIES {table.spec.name} ('lakehouse')")
    return owner_df.first().value == root


def _build_view_sql(table: Table) -> str:
    columns, paths = table.stored_columns(), table.paths()
    if table.spec.keys and paths:
        paths = [_build_glob_pattern(paths)]
    queries = [_build_scan_sql(table, path, columns) for path in paths] or [
        _build_empty_select_sql(columns)
    ]
    return f"SELECT {', '.join(table.shown_columns())} FROM ({' UNION ALL '.join(queries)})"


def _build_glob_pattern(files: Sequence[str]) -> str:
    folder = commonprefix(files).rpartition("/")[0]
    return f"{folder}/{{{','.join(file[len(folder) + 1 :] for file in files)}}}"


def _build_scan_sql(table: Table, path: str, columns: Mapping[str, str]) -> str:
    """Build a query over the Parquet files at ``path``, filling missing columns with nulls."""
    options = f"recursiveFileLookup = true, mergeSchema = {table.spec.evolving}"
    relation = f"parquet.{quoted(path)} WITH ({options})"
    try:
        file_columns = table.spark.sql(f"SELECT * FROM {relation}").columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return _build_empty_select_sql(columns)
    expressions = typed_nulls(columns) | {
        name: quoted(name) for name in columns if name in file_columns
    }
    return f"SELECT {', '.join(alias_expressions(expressions))} FROM {relation}"


def _build_empty_select_sql(columns: Mapping[str, str]) -> str:
    return f"SELECT {', '.join(alias_expressions(typed_nulls(columns)))} WHERE false"
