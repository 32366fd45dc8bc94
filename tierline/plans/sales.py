"""Sales: orders from two channels, which resend an order whenever it changes."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tierline.functions.parsing import is_finite
from tierline.functions.sql import literal, format_in_list, union_all, with_columns
from tierline.operators.as_of import as_of_join
from tierline.operators.latest import latest_by_small_groups
from tierline.operators.quality import Checks, Rule, accepted, required
from tierline.operators.sizing import estimate_sort_tasks
from tierline.plans.current_state import CurrentState
from tierline.plans.customers import DIM_CUSTOMER
from tierline.plans.dimension import UNKNOWN_KEY, Dimension
from tierline.plans.feed import AUDIT_COLUMNS, Feed
from tierline.plans.products import DIM_PRODUCT
from tierline.sources.tables import TableSpec

# Expected order statuses.
STATUSES = ("pending", "completed", "cancelled", "refunded")

ORDER_CHECKS = Checks(
    {
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "order_date": "date",
        "quantity": "int",
        "amount": "double",
        "status": "string",
        "shipping_region": "string",
    },
    reject=(
        required("missing_order_id", "order_id"),
        required("missing_or_invalid_quantity", "quantity"),
        Rule("non_positive_quantity", "quantity", "quantity <= 0"),
        required("missing_or_invalid_amount", "amount"),
        Rule("non_positive_amount", "amount", "amount <= 0"),
    ),
    warn=(
        Rule("unknown_status", "status", f"status NOT IN {format_in_list(STATUSES)}"),
    ),
)


def _build_order_feed(source: str, hints: Mapping[str, str]) -> Feed:
    return Feed(
        source, "orders", ORDER_CHECKS, ("order_id",), "_source_file_modified_at", hints
    )


SAP_ORDERS = _build_order_feed("sap", {"plant": "bigint"})
WEBSHOP_ORDERS = _build_order_feed(
    "webshop", {"coupon_code": "string", "gift_note": "string", "device": "struct"}
)
CHANNELS = (SAP_ORDERS, WEBSHOP_ORDERS)

CURRENT_ORDERS = {
    feed: CurrentState(
        f"silver_sales.{feed.name}",
        f"Each {feed.source} order as last corrected.",
        feed,
    )
    for feed in CHANNELS
}

ORDER_KEY = ("order_source", "order_id")
ORDER_VALUES = SAP_ORDERS.attributes
ORDER_PRECEDENCE = CURRENT_ORDERS[SAP_ORDERS].precedence
ORDER_DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT)

# Normalizes amounts from sources that use a decimal comma.
DECIMAL_COMMA_REPAIR = {"amount": "replace(amount, ',', '.')"}

# Predicate for orders that count as revenue.
IS_SALE = f"status = 'completed' AND {is_finite('amount')}"

FACT_ORDERS = TableSpec(
    "gold_sales.fact_orders",
    "Each order of both channels, linked to the customer and product versions of its date.",
    {
        "order_id": "string",
        "order_source": "string",
        "customer_key": "bigint",
        "customer_id": "string",
        "product_key": "bigint",
        "product_id": "string",
        "order_date": "date",
        "quantity": "int",
        "amount": "double",
        "status": "string",
        "shipping_region": "string",
        "customer_start_at": "timestamp_ntz",
        "product_start_at": "timestamp_ntz",
        "_ingested_at": "timestamp_ntz",
        **AUDIT_COLUMNS,
    },
    keys=ORDER_KEY,
    cluster_by=("order_date",),
)


def union_channels(read_feed: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the rows of all channels, tagged with ``order_source``."""
    return union_all(
        read_feed(feed).selectExpr(f"{literal(feed.source)} AS order_source", "*")
        for feed in CHANNELS
    )


def accepted_orders(raw_df: DataFrame) -> DataFrame:
    """Return the typed, valid rows from the unioned Bronze rows of both channels."""
    return accepted(raw_df, ORDER_CHECKS)


def latest_orders(raw_df: DataFrame) -> DataFrame:
    """Return each order's latest valid version from the unioned Bronze rows of both channels."""
    hot_keys = SAP_ORDERS.hot_keys(raw_df)
    latest_df = latest_by_small_groups(
        accepted_orders(raw_df),
        ORDER_KEY,
        SAP_ORDERS.precedence,
        hot_keys,
        tasks=estimate_sort_tasks(raw_df),
    )
    return latest_df.select(*ORDER_KEY, *ORDER_VALUES)


def join_order_dimensions(
    orders_df: DataFrame, versions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add each dimension's surrogate key and version start as of the order date, or null if none.

    Natural keys are kept alongside the surrogate keys, so the references can always be repaired.
    """
    fact_df = orders_df
    for dimension, dim_df in versions.items():
        key = dimension.surrogate_key
        column_map = {key: key, dimension.start_column: "start_at"}
        fact_df = as_of_join(
            fact_df,
            dim_df,
            dimension.natural_key,
            "order_date",
            column_map,
            skewed_like=orders_df,
        )
    return fact_df


def fill_unknown_keys(fact_df: DataFrame) -> DataFrame:
    """Replace null surrogate keys with ``UNKNOWN_KEY`` so that inner joins do not drop orders."""
    keys = (dimension.surrogate_key for dimension in ORDER_DIMENSIONS)
    return with_columns(
        fact_df, {key: f"coalesce({key}, {UNKNOWN_KEY})" for key in keys}
    )
