"""Diff two snapshots of a keyed table, and apply upserts and deletes to a snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierline.functions.sql import format_column_list, quoted
from tierline.operators.aggregate import summarize


def align_snapshots(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    also_before: Sequence[str] = (),
) -> DataFrame:
    """Full outer join two snapshots, packing ``columns`` into the structs ``old`` and ``new``.

    Keys must be unique and non-null. A struct is null if the key is missing from that snapshot.
    Struct comparison treats null fields as equal. ``also_before`` lists extra columns to include
    from ``before``.
    """
    struct_expr = f"struct({format_column_list(columns)})"
    old = before.selectExpr(
        *map(quoted, [*keys, *also_before]), f"{struct_expr} AS old"
    )
    new = after.selectExpr(*map(quoted, keys), f"{struct_expr} AS new")
    return old.join(new, list(keys), "full")


def change_feed(
    before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return inserted and updated rows with ``change_type``, ``old_*`` and ``new_*`` columns."""
    return (
        align_snapshots(before, after, keys, columns)
        .filter("new IS NOT NULL AND NOT (old <=> new)")
        .selectExpr(
            *map(quoted, keys),
            "IF(old IS NULL, 'insert', 'update') AS change_type",
            *(
                f"{side}.{quoted(name)} AS {quoted(f'{side}_{name}')}"
                for side in ("old", "new")
                for name in columns
            ),
        )
    )


def symmetric_difference(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows present in exactly one snapshot, with ``_after`` indicating which.

    Rows are unique within a snapshot, so they are shuffled without map-side aggregation.
    """
    combined = before.selectExpr("*", "false AS _after").union(
        after.selectExpr("*", "true AS _after")
    )
    repartitioned = combined.repartition(*map(quoted, keys))
    columns = [*map(quoted, before.columns)]
    row_counts = summarize(
        repartitioned, columns, _states="count(*)", _after="max(_after)"
    )
    return row_counts.filter("_states = 1").drop("_states")


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], deleted_col: str
) -> DataFrame:
    """Upsert ``changes`` into ``target`` by key, deleting the rows flagged by ``deleted_col``.

    This requires one shuffle and leaves the result range-partitioned by key.
    """
    combined = changes.selectExpr("*", "false AS _stored").unionByName(
        target.selectExpr("*", "true AS _stored"), allowMissingColumns=True
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {format_column_list(keys)} ORDER BY _stored)"
    )
    return (
        combined.repartitionByRange(*map(quoted, keys))
        .selectExpr("*", f"{row_number_expr} AS _place")
        .filter(f"IF(_stored, _place = 1, NOT {quoted(deleted_col)})")
        .select(*map(quoted, target.columns))
    )
