"""Inventory: warehouses report stock levels, not movements."""

from pyspark.sql import DataFrame

from tierline.operators.aggregate import summarize
from tierline.operators.quality import Checks, Rule, required
from tierline.plans.current_state import CurrentState
from tierline.plans.feed import AUDIT_COLUMNS, Feed
from tierline.sources.tables import TableSpec

STOCK_REPORTS = Feed(
    "wms",
    "inventory",
    Checks(
        {
            "sku": "string",
            "warehouse_id": "string",
            "quantity_on_hand": "int",
            "updated_at": "timestamp_ntz",
        },
        reject=(
            required("missing_sku", "sku"),
            required("missing_warehouse_id", "warehouse_id"),
            required("missing_or_invalid_quantity", "quantity_on_hand"),
            Rule("negative_quantity", "quantity_on_hand", "quantity_on_hand < 0"),
        ),
    ),
    keys=("sku", "warehouse_id"),
    sequence="updated_at",
    hints={"pallets": "double"},
)

STOCK = CurrentState(
    "silver_operations.inventory",
    "The latest level of each product in each warehouse.",
    STOCK_REPORTS,
)

STOCK_SNAPSHOT = TableSpec(
    "gold_operations.fact_inventory_snapshot",
    "The current stock of each warehouse.",
    {
        "warehouse_id": "string",
        "distinct_skus": "bigint",
        "total_quantity_on_hand": "bigint",
        **AUDIT_COLUMNS,
    },
    keys=("warehouse_id",),
)


def stock_snapshot(stock_df: DataFrame) -> DataFrame:
    """Return each warehouse's SKU count, including out-of-stock SKUs, and total units on hand."""
    return summarize(
        stock_df,
        ["warehouse_id"],
        distinct_skus="count(sku)",
        total_quantity_on_hand="sum(quantity_on_hand)",
    )
