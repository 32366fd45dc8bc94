"""Test that the models avoid data leakage and handle degenerate input."""

from datetime import date

from tests.support import (
    assert_same_rows,
    parse_datetime,
    create_bronze_df,
    create_df,
    rows_of,
    tuples,
)
from tierline.models.cancellation import cancellation_risk
from tierline.models.segments import segment_customers
from tierline.models.value_class import impute_classes
from tierline.plans.sales import SAP_ORDERS

SALES_SCHEMA = (
    "customer_id string, status string, quantity int, amount double, order_date date"
)
ORDER_DATE = date(2025, 1, 1)


def create_sales_df(spark, amounts):
    return create_df(
        spark,
        SALES_SCHEMA,
        [(key, "completed", 1, amount, ORDER_DATE) for key, amount in amounts],
    )


def test_held_out_classes_do_not_influence_predictions(spark):
    orders_df = create_sales_df(spark, [(f"C{n}", 10.0 ** (n % 3)) for n in range(60)])
    true_labels = {f"C{n}": "CBA"[n % 3] for n in range(60)}
    corrupted_labels = true_labels | {
        key: "A" for key in true_labels if key.endswith(("0", "5"))
    }
    held_out_labels = {key: "A" for key in true_labels if key.endswith(("0", "5"))}

    def predict_classes(labels):
        labels_df = create_df(
            spark, "customer_id string, abc_class string", labels.items()
        )
        return dict(
            tuples(
                impute_classes(orders_df, labels_df), "customer_id", "predicted_class"
            )
        )

    assert predict_classes(corrupted_labels) == true_labels
    assert set(predict_classes(held_out_labels).values()) == {"C"}


def test_cancellation_risk_does_not_leak_labels_or_future_scores(spark):
    def predict_risks(test_status, future_score):
        def make_order(index, order_date, status):
            ids = {
                "order_id": f"{order_date} {index}",
                "customer_id": ("weak", "strong")[index % 2],
            }
            return ids | {
                "order_date": order_date,
                "quantity": "1",
                "amount": "9",
                "status": status,
            }

        train_orders = [
            make_order(n, "2025-02-01", "completed" if n % 4 else "cancelled")
            for n in range(40)
        ]
        test_orders = [make_order(n, "2025-10-01", test_status) for n in range(2)]
        bronze_df = create_bronze_df(
            spark, SAP_ORDERS, train_orders + test_orders
        ).selectExpr("'sap' AS order_source", "*")
        score_changed_at = parse_datetime("2025-10-01T12:00")
        scores_df = create_df(
            spark,
            "customer_id string, credit_score int, start_at timestamp_ntz, end_at timestamp_ntz",
            [
                ("weak", 400, parse_datetime("2025-01-01"), score_changed_at),
                ("weak", future_score, score_changed_at, None),
                ("strong", 800, parse_datetime("2025-01-01"), None),
            ],
        )
        predictions_df = cancellation_risk(bronze_df, scores_df, date(2025, 10, 1))
        return rows_of(predictions_df.select("order_id", "risk").orderBy("order_id"))

    weak_credit, strong_credit = predict_risks("cancelled", 300)
    assert weak_credit["risk"] > 0.4 > 0.1 > strong_credit["risk"]
    assert_same_rows(predict_risks("completed", 850), [weak_credit, strong_credit])


def test_segmentation_handles_identical_customers_and_revenue_overflow(spark):
    orders_df = create_sales_df(
        spark, [("a", 1.0), ("b", 1.0), ("rich", 1.7e308), ("rich", 1.7e308)]
    )
    segments = tuples(
        segment_customers(orders_df, ORDER_DATE), "customer_id", "segment"
    )
    assert segments == [("a", 1), ("b", 1), ("rich", 2)]
