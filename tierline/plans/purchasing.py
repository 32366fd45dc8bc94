"""Purchasing: purchase orders replicated from a source database via change data capture (CDC)."""

from tierline.plans.replica import Replica

PURCHASE_ORDERS = Replica(
    "silver_purchasing.purchase_orders",
    "The purchase orders that exist in the purchasing database.",
    log="bronze.purchase_order_changes",
    columns={
        "purchase_order_id": "bigint",
        "product_id": "string",
        "warehouse_id": "string",
        "quantity": "int",
        "unit_cost": "double",
        "due_date": "date",
        "status": "string",
    },
    keys=("purchase_order_id",),
)
