"""Running aggregates and ranks over windows too large for a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from tierline.functions.sql import (
    alias_expressions,
    format_column_list,
    quoted,
    with_columns,
)
from tierline.functions.times import to_epoch_microseconds
from tierline.operators.aggregate import summarize
from tierline.operators.latest import key_hash
from tierline.operators.skew import HotKeys
from tierline.session import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
POSITION_BITS = 33


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, tuple[str, str]],
    hot_keys: HotKeys,
    *,
    strictly_before: bool = False,
) -> DataFrame:
    """Add running aggregates per key, up to and including each row's non-null ``time_col``.

    ``aggregates`` maps a new column to a function (``sum``, ``min`` or ``max``) and its SQL input.
    With ``strictly_before``, rows with the same timestamp are excluded.

    Each time slice of a hot key is processed independently, preceded by a carry-in row that
    aggregates all earlier slices. Only these rows, one per slice, are windowed by that key alone.
    """
    input_exprs = {name: sql for name, (_, sql) in aggregates.items()}
    agg_exprs = {
        name: f"{function}({quoted(name)})"
        for name, (function, _) in aggregates.items()
    }
    partition_by = f"PARTITION BY {key_hash(keys)}, {format_column_list(keys)}"
    sliced_df = df.selectExpr(
        "*",
        *alias_expressions(input_exprs),
        f"{to_epoch_microseconds(quoted(time_col))} AS _tick",
        f"CASE WHEN {hot_keys.matches} THEN {hot_keys.with_slices(df, time_col).slice_of(time_col)} END AS _slice",
    )

    if hot_keys:
        group_exprs = [*map(quoted, keys), "_slice"]
        slice_totals = summarize(
            sliced_df.filter(hot_keys.matches),
            group_exprs,
            _tick="min(_tick) - 1",
            **agg_exprs,
        )
        prior_slices_window = f"{partition_by} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        carry_in_exprs = {
            name: f"{expr} OVER ({prior_slices_window})"
            for name, expr in agg_exprs.items()
        }
        sliced_df = sliced_df.unionByName(
            with_columns(slice_totals, carry_in_exprs), allowMissingColumns=True
        )

    frame_end = "1 PRECEDING" if strictly_before else "CURRENT ROW"
    running_window = f"{partition_by}, _slice ORDER BY _tick RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return sliced_df.selectExpr(
        *map(quoted, df.columns),
        *alias_expressions(
            {
                name: f"{expr} OVER ({running_window})"
                for name, expr in agg_exprs.items()
            }
        ),
    ).filter(f"{quoted(time_col)} IS NOT NULL")


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> tuple[DataFrame, int]:
    """Return the rows ranked from 1 by the total ordering ``order_by``, and the row count.

    Range partitions are sorted and numbered in parallel, then offset by the row counts of preceding
    partitions. Range bounds are sampled, so the rows are materialized to give both steps the same
    partitioning.
    """
    numbered_df = df.orderBy(*order_by).selectExpr(
        "*", "monotonically_increasing_id() AS _id"
    )
    materialized_df = materialize(numbered_df)
    partition_expr = f"int(shiftright(_id, {POSITION_BITS}))"
    row_counts = dict(
        summarize(materialized_df, [partition_expr], size="count(*)").collect()
    )
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    ranked_df = materialized_df.selectExpr(
        "*", f"{offset_expr} + _id % {2**POSITION_BITS} AS {quoted(rank_col)}"
    )
    return ranked_df.drop("_id"), sum(row_counts.values())
