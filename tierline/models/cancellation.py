"""Predict order cancellation risk."""

from datetime import date

from pyspark.sql import DataFrame

from tierline.functions.parsing import is_finite
from tierline.functions.times import date_literal
from tierline.models.classifier import with_probabilities
from tierline.operators.as_of import as_of_join
from tierline.plans.customers import SCORE_RANGE
from tierline.plans.sales import ORDER_KEY, latest_orders
from tierline.session import materialize

FEATURES = (
    "score IS NULL",
    "coalesce(score - 600, 0)",
    f"IF({is_finite('amount')}, ln(1 + amount), 0)",
    "ln(quantity)",
    "order_source = 'webshop'",
)
PRIOR = (0.5, 0.5)


def cancellation_risk(
    raw_orders: DataFrame, credit_scores: DataFrame, cutoff_date: date
) -> DataFrame:
    """Score orders on or after ``cutoff_date`` with a model trained on earlier settled orders.

    Each order uses only the credit score effective at the start of its order date. ``cancelled``
    is the actual outcome, or null while the order is open.
    """
    orders = latest_orders(raw_orders)
    dated_orders = orders.filter("order_date IS NOT NULL").selectExpr(
        *ORDER_KEY,
        "customer_id",
        "order_date",
        "quantity",
        "amount",
        """CASE WHEN status = 'cancelled' THEN true
            WHEN status IN ('completed', 'refunded') THEN false END AS cancelled""",
    )
    score_columns = {
        "score": f"CASE WHEN credit_score {SCORE_RANGE} THEN credit_score END"
    }
    enriched = materialize(
        as_of_join(
            dated_orders,
            credit_scores,
            "customer_id",
            "order_date",
            score_columns,
            skewed_like=raw_orders,
        )
    )
    before_cutoff = f"order_date < {date_literal(cutoff_date)}"
    train_df = enriched.filter(f"{before_cutoff} AND cancelled IS NOT NULL").selectExpr(
        "*", "int(cancelled) AS label"
    )
    return with_probabilities(
        enriched.filter(f"NOT {before_cutoff}"), train_df, FEATURES, PRIOR
    ).selectExpr(*ORDER_KEY, "order_date", "cancelled", "probabilities[1] AS risk")
