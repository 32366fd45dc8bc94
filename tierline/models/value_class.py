"""Impute value classes for customers that Finance has not classified."""

from pyspark.sql import DataFrame

from tierline.functions.sql import format_in_list
from tierline.models.classifier import with_probabilities
from tierline.operators.aggregate import summarize
from tierline.plans.customers import VALUE_CLASSES
from tierline.plans.sales import IS_SALE
from tierline.session import materialize

FEATURES = (
    "ln(1 + order_count)",
    "ln(1 + sale_count)",
    "ln(1 + units)",
    "ln(1 + revenue)",
)

# Default to the lowest class when there is no training data.
PRIOR = (0.0, 0.0, 1.0)

# Hold out 20% of the labelled customers to evaluate the predictions.
HELD_OUT = "right(customer_id, 1) IN ('0', '5')"


def impute_classes(orders: DataFrame, finance_classes: DataFrame) -> DataFrame:
    """Predict a value class for every customer with orders, based on order volume and revenue.

    ``data_role`` indicates whether a customer's ``known_class`` was used for training ('train'),
    held out ('test') or missing ('unlabeled').
    """
    order_stats = summarize(
        orders.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        order_count="count(*)",
        sale_count=f"count_if({IS_SALE})",
        units="sum(quantity)",
        revenue=f"least(sum(IF({IS_SALE}, amount, 0)), 1e308)",
    )
    labels = finance_classes.filter(
        f"abc_class IN {format_in_list(VALUE_CLASSES)}"
    ).selectExpr("customer_id", "abc_class AS known_class")
    split_expr = f"""CASE WHEN known_class IS NULL THEN 'unlabeled'
        WHEN {HELD_OUT} THEN 'test' ELSE 'train' END"""
    customers = materialize(
        order_stats.join(labels, "customer_id", "left").selectExpr(
            "*", f"{split_expr} AS data_role"
        )
    )
    classes_expr = f"array{format_in_list(VALUE_CLASSES)}"
    train_df = customers.filter("data_role = 'train'").selectExpr(
        "*", f"array_position({classes_expr}, known_class) - 1 AS label"
    )
    argmax_expr = "int(array_position(probabilities, array_max(probabilities)))"
    return with_probabilities(customers, train_df, FEATURES, PRIOR).selectExpr(
        "customer_id",
        "known_class",
        "data_role",
        f"element_at({classes_expr}, {argmax_expr}) AS predicted_class",
    )
