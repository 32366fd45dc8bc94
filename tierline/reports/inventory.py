"""Inventory reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tierline.functions.parsing import is_finite
from tierline.functions.sql import alias_expressions, format_column_list
from tierline.functions.times import date_literal
from tierline.operators.aggregate import summarize
from tierline.operators.history import current_versions
from tierline.operators.latest import key_hash, latest_by
from tierline.operators.skew import find_hot_keys
from tierline.plans.inventory import STOCK_REPORTS

STOCK_KEY = STOCK_REPORTS.keys


def daily_levels(raw_reports: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return end-of-day stock per warehouse over a date range, forward-filling between reports.

    To avoid a row for every SKU and day, each day's latest report is converted to a delta from the
    previous one. Deltas are summed per warehouse and day before computing running totals.
    """
    day_expr = f"greatest(CAST(updated_at AS DATE), {date_literal(start_date)})"
    reports = (
        STOCK_REPORTS.accepted(raw_reports)
        .filter(f"CAST(updated_at AS DATE) <= {date_literal(end_date)}")
        .selectExpr("*", f"{day_expr} AS day")
    )
    stock_window = f"PARTITION BY {key_hash(STOCK_KEY)}, {format_column_list(STOCK_KEY)} ORDER BY day"
    levels = latest_by(
        reports, [*STOCK_KEY, "day"], STOCK_REPORTS.precedence
    ).selectExpr("*", f"lag(quantity_on_hand) OVER ({stock_window}) AS previous")
    deltas = {
        "distinct_skus": "count_if(previous IS NULL)",
        "empty_skus": "count_if(quantity_on_hand = 0) - count_if(previous = 0)",
        "total_quantity_on_hand": "sum(quantity_on_hand - coalesce(previous, 0))",
    }
    warehouse_window = "PARTITION BY warehouse_id ORDER BY day"
    valid_to = f"coalesce(date_sub(lead(day) OVER ({warehouse_window}), 1), {date_literal(end_date)})"
    return (
        summarize(levels, ["warehouse_id", "day"], **deltas)
        .selectExpr(
            "warehouse_id",
            "day",
            f"{valid_to} AS until",
            *alias_expressions(
                {name: f"sum({name}) OVER ({warehouse_window})" for name in deltas}
            ),
        )
        .selectExpr(
            "warehouse_id", "explode(sequence(day, until)) AS stock_date", *deltas
        )
    )


def stockout_periods(raw_reports: DataFrame) -> DataFrame:
    """Group consecutive zero-stock reports into periods, with the restock time and quantity."""
    hot_keys = find_hot_keys(raw_reports, "sku")
    state_exprs = {"empty": "quantity_on_hand = 0"}
    periods = STOCK_REPORTS.runs(
        raw_reports, state_exprs, hot_keys, upcoming=["quantity_on_hand"]
    )
    return periods.filter("empty").selectExpr(
        *STOCK_KEY,
        "start_at",
        "end_at",
        "event_count AS report_count",
        "next_quantity_on_hand AS restocked_quantity",
    )


def valuation(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the value of current stock at current reference prices, by warehouse and category."""
    has_valid_price = f"reference_price > 0 AND {is_finite('reference_price')}"
    prices = current_versions(products).selectExpr(
        "product_id AS sku",
        "category",
        f"CASE WHEN {has_valid_price} THEN reference_price END AS price",
    )
    return summarize(
        stock.join(prices, "sku", "left"),
        ["warehouse_id", "category"],
        sku_count="count(*)",
        units="sum(quantity_on_hand)",
        unpriced_units="sum(IF(price IS NULL, quantity_on_hand, 0))",
        stock_value="coalesce(sum(quantity_on_hand * price), 0)",
    )


def days_of_cover(
    stock: DataFrame, orders: DataFrame, end_date: date, days: int
) -> DataFrame:
    """Compute days of cover per product from sales in the ``days`` days ending on ``end_date``."""
    start_date = end_date - timedelta(days - 1)
    units_sold = orders.filter(
        "status = 'completed' AND product_id IS NOT NULL "
        f"AND order_date BETWEEN {date_literal(start_date)} AND {date_literal(end_date)}"
    ).selectExpr("product_id", "0 AS on_hand", "quantity AS sold")
    on_hand = stock.selectExpr(
        "sku AS product_id", "quantity_on_hand AS on_hand", "0 AS sold"
    )
    return summarize(
        on_hand.unionByName(units_sold),
        ["product_id"],
        units_on_hand="sum(on_hand)",
        units_sold="sum(sold)",
        days_of_cover=f"try_divide({days} * double(sum(on_hand)), sum(sold))",
    )
