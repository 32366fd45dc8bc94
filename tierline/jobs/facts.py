"""Gold fact jobs. Each fact records its input versions, so unchanged inputs cause no writes."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tierline.functions.sql import format_column_list, literal, union_all
from tierline.functions.times import date_literal
from tierline.lakehouse import Lakehouse
from tierline.operators.sizing import can_broadcast
from tierline.operators.touched import TouchedKeys
from tierline.plans.dimension import Dimension
from tierline.plans.inventory import STOCK, STOCK_SNAPSHOT, stock_snapshot
from tierline.plans.sales import (
    CURRENT_ORDERS,
    FACT_ORDERS,
    ORDER_DIMENSIONS,
    ORDER_KEY,
    ORDER_VALUES,
    union_channels,
    join_order_dimensions,
    fill_unknown_keys,
)
from tierline.session import ScratchSpace, materialize, run_concurrently
from tierline.sources.tables import ChangeSet
from tierline.streaming.flow import add_write_timestamp
from tierline.streaming.gold import add_unknown_member, rebuild_dimension

FACT_INPUTS = tuple(
    source.table for source in (*CURRENT_ORDERS.values(), *ORDER_DIMENSIONS)
)
ORDER_SOURCE_VALUES = (*ORDER_VALUES, "_ingested_at")
ORDER_SOURCE_COLUMNS = (*ORDER_KEY, *ORDER_SOURCE_VALUES)
DIMENSION_SURROGATE_KEYS = tuple(
    dimension.surrogate_key for dimension in ORDER_DIMENSIONS
)
PREVIOUS_START_COLUMNS = {
    dimension: f"_former_{dimension.start_column}" for dimension in ORDER_DIMENSIONS
}


def read_current_orders(lakehouse: Lakehouse) -> DataFrame:
    """Read the current Silver orders from both channels."""
    return union_channels(
        lambda feed: lakehouse.keyed(CURRENT_ORDERS[feed].table).read()
    )


def read_order_changes(
    lakehouse: Lakehouse,
    processed_versions: Mapping[str, str | None],
    columns: Sequence[str] = (),
    scratch: ScratchSpace | None = None,
) -> ChangeSet:
    """Read both channels' Silver changes since ``processed_versions``, keyed by table name."""
    changes = {
        feed: lakehouse.keyed(state.table).changes_since(
            processed_versions[state.name], columns, scratch
        )
        for feed, state in CURRENT_ORDERS.items()
    }
    return ChangeSet(
        union_channels(lambda feed: changes[feed].before),
        union_channels(lambda feed: changes[feed].after),
    )


def read_order_dimensions(lakehouse: Lakehouse) -> dict[Dimension, DataFrame]:
    """Read all SCD2 versions from both dimensions of the order fact."""
    return {
        dimension: lakehouse.keyed(dimension.table).read()
        for dimension in ORDER_DIMENSIONS
    }


def rebuild_order_dimensions(
    lakehouse: Lakehouse, *, loaded_before: date | None = None, keep_keys: bool = True
) -> None:
    """Rebuild both dimensions of the order fact directly from Bronze."""
    rebuild = partial(
        rebuild_dimension, loaded_before=loaded_before, keep_keys=keep_keys
    )
    steps = [partial(rebuild, lakehouse, dimension) for dimension in ORDER_DIMENSIONS]
    run_concurrently(lakehouse.spark, steps)


def use_unknown_members(lakehouse: Lakehouse) -> None:
    """Add an unknown member to both dimensions for unmatched orders to reference in later runs."""
    steps = [
        partial(add_unknown_member, lakehouse, dimension)
        for dimension in ORDER_DIMENSIONS
    ]
    run_concurrently(lakehouse.spark, steps)


def refresh_order_fact(lakehouse: Lakehouse) -> None:
    """Bring the order fact up to date with the Silver orders and both dimensions.

    If the inputs changed only through merges, dimension keys are resolved again for the affected
    orders only. If any input was overwritten, the fact table is fully rebuilt.
    """
    fact_table = lakehouse.keyed(FACT_ORDERS)
    input_tables = {spec.name: lakehouse.keyed(spec) for spec in FACT_INPUTS}
    versions = {name: table.version() for name, table in input_tables.items()}
    metadata = {
        "built_from": versions,
        "unknown_members": _has_unknown_members(lakehouse),
    }

    previous_metadata = fact_table.notes() if fact_table.commits() else {}
    processed_versions = previous_metadata.get("built_from", {})
    if previous_metadata.get("unknown_members") != metadata["unknown_members"] or any(
        table.was_replaced_after(processed_versions[name])
        for name, table in input_tables.items()
    ):
        fact_table.replace(
            add_write_timestamp(
                _build_fact_rows(lakehouse, read_current_orders(lakehouse))
            ),
            **metadata,
        )
    elif processed_versions != versions:
        with ScratchSpace() as scratch:
            before_df, after_df = read_order_changes(
                lakehouse, processed_versions, ORDER_SOURCE_VALUES, scratch
            )
            changes_df = _build_fact_changes(
                lakehouse, processed_versions, after_df, scratch
            )
            fact_table.merge(
                add_write_timestamp(changes_df), moved_from=before_df, **metadata
            )


def repair_order_fact(lakehouse: Lakehouse) -> DataFrame:
    """Recompute the fact's surrogate keys from its natural keys and dates, without the order feeds.

    Returns one row per order and dimension that now resolves to a different version. A new
    surrogate key for the same version is not reported.
    """
    fact_table = lakehouse.keyed(FACT_ORDERS)
    previous_start_exprs = (
        f"{dimension.start_column} AS {name}"
        for dimension, name in PREVIOUS_START_COLUMNS.items()
    )
    table_versions = {
        d.name: lakehouse.keyed(d.table).version() for d in ORDER_DIMENSIONS
    }
    repaired_df = materialize(
        _build_fact_rows(lakehouse, fact_table.read(), *previous_start_exprs)
    )
    fact_table.replace(
        add_write_timestamp(repaired_df.drop(*PREVIOUS_START_COLUMNS.values())),
        built_from=fact_table.notes().get("built_from", {}) | table_versions,
    )
    comparison_structs = ", ".join(
        f"""struct({literal(dimension.entity)} AS dimension_name,
            {dimension.natural_key} AS natural_id,
            {previous_start} AS stored_start_at,
            {dimension.start_column} AS correct_start_at)"""
        for dimension, previous_start in PREVIOUS_START_COLUMNS.items()
    )
    return (
        repaired_df.selectExpr(*ORDER_KEY, f"inline(array({comparison_structs}))")
        .filter("NOT (stored_start_at <=> correct_start_at)")
        .selectExpr(
            "*",
            "IF(stored_start_at IS NULL, 'was_unmatched', 'wrong_version') AS problem",
        )
    )


def refresh_stock_snapshot(lakehouse: Lakehouse) -> None:
    """Replace the warehouse snapshot if stock levels changed since it was built."""
    stock_table = lakehouse.keyed(STOCK.table)
    snapshot_table = lakehouse.keyed(STOCK_SNAPSHOT)
    version = stock_table.version()
    if not snapshot_table.commits() or snapshot_table.notes()["built_from"] != version:
        snapshot_table.replace(
            add_write_timestamp(stock_snapshot(stock_table.read())), built_from=version
        )


def _build_fact_changes(
    lakehouse: Lakehouse,
    processed_versions: Mapping[str, str],
    changed_orders_df: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build fact rows for changed orders and for other orders whose surrogate keys changed."""
    keys_expr = f"array({format_column_list(DIMENSION_SURROGATE_KEYS)})"
    changes_df = _build_fact_rows(
        lakehouse,
        changed_orders_df,
        versions=_read_versions_for_orders(lakehouse, changed_orders_df),
    )
    candidates_df = _find_orders_to_rekey(lakehouse, processed_versions, scratch)
    if candidates_df is None:
        return changes_df
    versions = _read_versions_for_orders(lakehouse, candidates_df)
    resolved_df = _build_fact_rows(
        lakehouse, candidates_df, f"{keys_expr} AS _former_keys", versions=versions
    )
    rekeyed_df = resolved_df.filter(f"NOT (_former_keys <=> {keys_expr})").drop(
        "_former_keys"
    )
    return changes_df.unionByName(
        rekeyed_df.join(changed_orders_df, list(ORDER_KEY), "left_anti")
    )


def _read_versions_for_orders(
    lakehouse: Lakehouse, orders_df: DataFrame
) -> dict[Dimension, DataFrame]:
    """Read the SCD2 versions of the customers and products referenced by the given orders."""
    return {
        dimension: TouchedKeys(orders_df, [dimension.natural_key]).rows_of(dimension_df)
        for dimension, dimension_df in read_order_dimensions(lakehouse).items()
    }


def _find_orders_to_rekey(
    lakehouse: Lakehouse, processed_versions: Mapping[str, str], scratch: ScratchSpace
) -> DataFrame | None:
    """Return candidate fact rows for rekeying, or None if no entity gained or lost a version.

    Only orders on or after the earliest changed start date are read, so older files are skipped.
    Orders for unaffected entities are filtered out if the changed keys can be broadcast. Otherwise
    filtering them would take more shuffles than comparing their surrogate keys.
    """
    fact_df = lakehouse.keyed(FACT_ORDERS).read()
    tables = {
        dimension: lakehouse.keyed(dimension.table) for dimension in ORDER_DIMENSIONS
    }
    changed_starts = {
        dim: scratch.store(
            dim.shifted_starts(table.rewritten_since(processed_versions[dim.name]))
        )
        for dim, table in tables.items()
        if table.version() != processed_versions[dim.name]
    }
    start_dates = [
        df.selectExpr("date(min(start_at))").first()[0]
        for df in changed_starts.values()
    ]
    if not any(start_dates):
        return None

    candidate_dfs = []
    remaining_df = fact_df.filter(
        f"order_date >= {date_literal(min(filter(None, start_dates)))}"
    )
    if not all(
        can_broadcast(df.select(dim.natural_key)) for dim, df in changed_starts.items()
    ):
        return remaining_df
    for dimension, starts_df in changed_starts.items():
        changed_keys = TouchedKeys(starts_df, [dimension.natural_key])
        candidate_dfs.append(changed_keys.rows_of(remaining_df))
        if len(candidate_dfs) < len(changed_starts):
            remaining_df = changed_keys.other_rows_of(remaining_df)
    return scratch.store(
        union_all(candidate_dfs).select(
            *ORDER_SOURCE_COLUMNS, *DIMENSION_SURROGATE_KEYS
        )
    )


def _build_fact_rows(
    lakehouse: Lakehouse,
    orders_df: DataFrame,
    *extra_exprs: str,
    versions: Mapping[Dimension, DataFrame] | None = None,
) -> DataFrame:
    """Build fact rows with any ``extra_exprs``, joining all dimension versions by default."""
    source_df = orders_df.selectExpr(*ORDER_SOURCE_COLUMNS, *extra_exprs)
    fact_df = join_order_dimensions(
        source_df, versions or read_order_dimensions(lakehouse)
    )
    return fill_unknown_keys(fact_df) if _has_unknown_members(lakehouse) else fact_df


def _has_unknown_members(lakehouse: Lakehouse) -> bool:
    tables = (lakehouse.keyed(dimension.table) for dimension in ORDER_DIMENSIONS)
    return all(table.notes().get("has_unknown_member") for table in tables)
