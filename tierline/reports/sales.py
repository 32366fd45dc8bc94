"""Sales reports over the current orders of both channels.

Reports that join a dimension pre-aggregate orders by join key and day. Even a hot key then has
only one row per day, so the as-of joins need no salting.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.parsing import is_finite
from tierline.functions.times import (
    date_literal,
    hours_between,
    truncate_to_month,
    timestamp_literal,
)
from tierline.operators.aggregate import summarize
from tierline.operators.as_of import as_of_join
from tierline.operators.history import current_versions
from tierline.operators.latest import LatestSpec, latest_by_specs
from tierline.operators.sizing import estimate_sort_tasks
from tierline.operators.skew import find_hot_keys
from tierline.plans.customers import SCORE_RANGE
from tierline.plans.event_log import Bronze
from tierline.plans.sales import (
    IS_SALE,
    ORDER_KEY,
    SAP_ORDERS,
    accepted_orders,
    union_channels,
)

ORDER_MONTH = f"{truncate_to_month('order_date')} AS order_month"
TOTALS = {"order_count": "count(*)", "units": "sum(quantity)", "revenue": "sum(amount)"}
ROLLUP_TOTALS = {name: f"sum({name})" for name in TOTALS}

SCORE_BAND_WIDTH = 50


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate sales by channel and order date."""
    sales = orders.filter(f"{IS_SALE} AND order_date IS NOT NULL")
    return summarize(sales, ["order_source", "order_date"], **TOTALS)


def sales_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate sales by channel, shipping region and month, including all subtotals.

    ``total_level`` is the grouping ID, which distinguishes subtotal nulls from nulls in the data.
    The three columns contribute 4, 2 and 1 when rolled up. Sales are pre-aggregated so that the
    cube expands only one row per customer and finest-grained group.
    """
    sales = orders.filter(IS_SALE).selectExpr("*", ORDER_MONTH)
    group_keys = ["order_source", "shipping_region", "order_month"]
    return (
        summarize(sales, [*group_keys, "customer_id"], **TOTALS)
        .cube(*group_keys)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            *(F.sum(name).alias(name) for name in TOTALS),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .select("total_level", *group_keys, *TOTALS, "customer_count")
    )


def category_monthly_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate monthly sales by product category as of the order date."""
    sales = orders.filter(f"{IS_SALE} AND order_date IS NOT NULL")
    category_columns = {"category": "category", "subcategory": "subcategory"}
    daily = _daily_with_version(sales, products, "product_id", category_columns, TOTALS)
    return summarize(
        daily, [ORDER_MONTH, *category_columns], **ROLLUP_TOTALS
    ).selectExpr(
        "*", "revenue / sum(revenue) OVER (PARTITION BY order_month) AS month_share"
    )


def revenue_by_class(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales by the customer's ABC class as of the order date and their current class."""
    as_of_cols = {"class_then": "abc_class"}
    daily = _daily_with_version(
        orders.filter(IS_SALE), customers, "customer_id", as_of_cols, TOTALS
    )
    current_df = current_versions(customers).selectExpr(
        "customer_id", "abc_class AS class_now"
    )
    return summarize(
        summarize(daily, ["customer_id", *as_of_cols], **ROLLUP_TOTALS).join(
            current_df, "customer_id", "left"
        ),
        ["class_then", "class_now"],
        order_count="sum(order_count)",
        customer_count="count(customer_id)",
        revenue="sum(revenue)",
    )


def price_realization(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each product's revenue to its list value at reference prices as of the order date."""
    unit_prices = {
        "cheapest": "min(amount / quantity)",
        "dearest": "max(amount / quantity)",
    }
    daily = _daily_with_version(
        orders.filter(IS_SALE),
        products,
        "product_id",
        {"price": "reference_price", "version": "start_at"},
        TOTALS | unit_prices,
    )
    return summarize(
        daily.filter(f"price > 0 AND {is_finite('price')}"),
        ["product_id"],
        order_count="sum(order_count)",
        version_count="count(DISTINCT version)",
        revenue="sum(revenue)",
        list_value="sum(units * price)",
        realization="sum(revenue) / sum(units * price)",
        min_ratio="min(cheapest / price)",
        max_ratio="max(dearest / price)",
    )


def credit_risk_exposure(orders: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate cancelled and pending orders by credit score band as of the order date."""
    measures = {
        "order_count": "count(*)",
        "cancelled_orders": "count_if(status = 'cancelled')",
        "pending_orders": "count_if(status = 'pending')",
        "pending_amount": f"sum(IF(status = 'pending' AND {is_finite('amount')}, amount, 0))",
    }
    band_expr = f"""CASE WHEN credit_score {SCORE_RANGE}
        THEN credit_score - credit_score % {SCORE_BAND_WIDTH} END"""
    daily = _daily_with_version(
        orders,
        scores,
        "customer_id",
        {"score_band": band_expr},
        measures,
        also_by=["order_source"],
    )
    return summarize(
        daily,
        ["order_source", "score_band"],
        **{name: f"sum({name})" for name in measures},
    )


def top_products(orders: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by units sold per shipping region and month, with current names."""
    sales = orders.filter(IS_SALE).dropna(
        subset=["shipping_region", "order_date", "product_id"]
    )
    rank_expr = """row_number() OVER (
        PARTITION BY shipping_region, order_month ORDER BY units DESC, product_id)"""
    return (
        summarize(sales, ["shipping_region", ORDER_MONTH, "product_id"], **TOTALS)
        .selectExpr("*", f"{rank_expr} AS sales_rank")
        .filter(f"sales_rank <= {top_n}")
        .join(current_versions(products), "product_id", "left")
        .select(
            "shipping_region",
            "order_month",
            "sales_rank",
            "product_id",
            "product_name",
            "category",
            "units",
            "revenue",
        )
    )


def status_transitions(bronze: Bronze) -> DataFrame:
    """Count order status transitions and measure the hours spent in the previous status.

    Reads from Bronze because the order merge retains only the latest status.
    """
    hot_keys = find_hot_keys(
        union_channels(lambda feed: bronze[feed].select("order_id")), "order_id"
    )
    status_intervals = union_channels(
        lambda feed: feed.runs(
            bronze[feed], {"status": "status"}, hot_keys, upcoming=["status"]
        )
    )
    duration_hours = hours_between("start_at", "end_at")
    return summarize(
        status_intervals.filter("end_at IS NOT NULL"),
        ["order_source", "status AS from_status", "next_status AS to_status"],
        transition_count="count(*)",
        order_count="count(DISTINCT order_id)",
        mean_hours=f"avg({duration_hours})",
        max_hours=f"max({duration_hours})",
    )


def revenue_restatement(raw_orders: DataFrame, reported_on: date) -> DataFrame:
    """Compare monthly sales before ``reported_on``, as known on that date, with current figures."""
    snapshots = latest_by_specs(
        accepted_orders(raw_orders),
        ORDER_KEY,
        {
            "reported": LatestSpec(
                f"_ingested_at < {timestamp_literal(reported_on)}",
                SAP_ORDERS.precedence,
            ),
            "current": LatestSpec("true", SAP_ORDERS.precedence),
        },
    )

    def sale_expr(snapshot: str) -> str:
        return f"""CASE
            WHEN {snapshot}.status = 'completed' AND {is_finite(f"{snapshot}.amount")}
                AND {snapshot}.order_date < {date_literal(reported_on)}
            THEN struct({truncate_to_month(f"{snapshot}.order_date")} AS month, {snapshot}.amount AS amount)
        END AS {snapshot}"""

    # An order restated within the same month is counted only once, on the reported side.
    unpivot_expr = """stack(2,
        false, reported, NOT (reported <=> current),
        true, current, NOT (reported.month <=> current.month)) AS (is_current, sale, restated)"""
    sales = (
        snapshots.selectExpr(
            "order_source", sale_expr("reported"), sale_expr("current")
        )
        .selectExpr("order_source", unpivot_expr)
        .filter("sale IS NOT NULL")
    )
    return summarize(
        sales,
        ["order_source", "sale.month AS order_month"],
        reported_orders="count_if(NOT is_current)",
        current_orders="count_if(is_current)",
        reported_revenue="sum(IF(is_current, 0, sale.amount))",
        current_revenue="sum(IF(is_current, sale.amount, 0))",
        restated_orders="count_if(restated)",
    )


def _daily_with_version(
    orders: DataFrame,
    versions: DataFrame,
    key: str,
    columns: Mapping[str, str],
    measures: Mapping[str, str],
    also_by: Sequence[str] = (),
) -> DataFrame:
    daily = summarize(orders, [key, "order_date", *also_by], **measures)
    tasks = estimate_sort_tasks(orders)
    return as_of_join(
        daily, versions, key, "order_date", columns, skewed_like=None, tasks=tasks
    )
