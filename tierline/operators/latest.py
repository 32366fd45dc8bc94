"""Deduplicate rows, keeping the latest row per key.

"Latest" is defined by a *precedence*: a list of SQL expressions compared in order. Higher values
rank first and nulls rank last. Ending the precedence with all remaining columns makes the result
deterministic regardless of row order and partitioning.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierline.functions.sql import format_column_list, quoted
from tierline.operators.aggregate import summarize
from tierline.operators.sizing import repartition_by_keys
from tierline.operators.skew import HotKeys


def key_hash(keys: Sequence[str]) -> str:
    """Return a SQL hash of ``keys`` for use as the first grouping column.

    Spark sorts on the first eight bytes of the first column and compares whole rows only on a tie.
    IDs such as ``WO0000018241`` almost always share that prefix; their hashes rarely do.
    """
    return f"xxhash64({format_column_list(keys)})"


def latest_by(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the highest-precedence row per key. Null keys are grouped like any other value.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task emits at
    most one row per key, regardless of skew.
    """
    order_by = ", ".join(f"{expr} DESC" for expr in precedence)
    rank_expr = f"row_number() OVER (PARTITION BY {key_hash(keys)}, {format_column_list(keys)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")


def latest_by_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    hot_keys: HotKeys,
    *,
    in_ranges: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Deduplicate like :func:`latest_by`, optimized for data where most keys have few rows.

    A map-side group limit would sort whole input splits while removing few rows, so it is applied
    only to ``hot_keys``, which must refer to one of the ``keys``. With ``in_ranges``, the result is
    range-partitioned, so sorting it by key needs no extra shuffle. ``tasks`` sets the number of
    sort tasks.
    """
    if hot_keys:
        latest_hot_df = latest_by(df.filter(hot_keys.matches), keys, precedence)
        df = df.filter(f"NOT {hot_keys.matches}").union(latest_hot_df)
    return latest_by(
        repartition_by_keys(df, keys, tasks, in_ranges=in_ranges), keys, precedence
    )


class LatestSpec(NamedTuple):
    """Specification for selecting the latest row by ``precedence`` among those matching ``where``.

    The result contains the precedence columns and any extra columns listed in ``also``.
    """

    where: str
    precedence: Sequence[str]
    also: Sequence[str] = ()

    @property
    def sql(self) -> str:
        """SQL aggregate that returns the latest row as a struct ordered by precedence."""
        fields = ", ".join([*self.precedence, *self.also])
        return f"max(CASE WHEN {self.where} THEN struct({fields}) END)"


def latest_by_specs(
    df: DataFrame, keys: Sequence[str], specs: Mapping[str, LatestSpec]
) -> DataFrame:
    """Return each spec's latest row per key (null if none match) in one pre-aggregated shuffle."""
    agg_exprs = {name: spec.sql for name, spec in specs.items()}
    group_exprs = [f"{key_hash(keys)} AS _hash", *map(quoted, keys)]
    return summarize(df, group_exprs, **agg_exprs).drop("_hash")


def select_upserts(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Return the incoming rows to upsert into a table that holds the latest row per key.

    Late-arriving older rows and exact duplicates of existing rows are excluded.
    """
    latest_df = latest_by(
        _union_stored_and_incoming(existing_df, incoming_df),
        keys,
        [*precedence, "_stored"],
    )
    return latest_df.filter("NOT _stored").drop("_stored")


def upsert_latest(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Return the existing rows with :func:`select_upserts` applied, range-partitioned by key."""
    combined_df = _union_stored_and_incoming(existing_df, incoming_df)
    latest_df = latest_by_small_groups(
        combined_df, keys, [*precedence, "_stored"], hot_keys, in_ranges=True
    )
    return latest_df.drop("_stored")


def _union_stored_and_incoming(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    return existing_df.selectExpr(
        *map(quoted, incoming_df.columns), "true AS _stored"
    ).unionByName(incoming_df.selectExpr("*", "false AS _stored"))
