import pytest

from tests.support import create_bronze_df, tuples
from tierline.operators.quality import (
    REJECTION,
    WARNING,
    accepted,
    classify,
    findings,
    raw_field,
)
from tierline.plans.sales import ORDER_CHECKS, SAP_ORDERS

# Raw quantity, amount and status, followed by the expected rejection and warning.
CASES = [
    ("1", "5", "completed", None, None),
    ("1", "NaN", None, None, None),
    ("1", "5", "returned", None, "unknown_status"),
    ("1", "-12.5", "returned", "non_positive_amount", "unknown_status"),
    ("1", "12,5", "pending", "missing_or_invalid_amount", None),
    ("0", "12,5", "pending", "non_positive_quantity", None),
    ("five", "0", "pending", "missing_or_invalid_quantity", None),
    (None, None, None, "missing_or_invalid_quantity", None),
]


@pytest.fixture
def raw(spark):
    rows = [
        {
            "order_id": str(index),
            "quantity": quantity,
            "amount": amount,
            "status": status,
        }
        for index, (quantity, amount, status, _, _) in enumerate(CASES)
    ]
    return create_bronze_df(spark, SAP_ORDERS, rows)


def test_classify_reports_first_failed_rule(raw):
    columns = ("order_id", "quantity", "amount", "status", REJECTION, WARNING)
    assert [row[1:] for row in tuples(classify(raw, ORDER_CHECKS), *columns)] == CASES


def test_rows_are_accepted_or_rejected_and_rejections_override_warnings(raw):
    assert tuples(accepted(raw, ORDER_CHECKS), "order_id") == [("0",), ("1",), ("2",)]
    findings_df = findings(raw, ORDER_CHECKS, "bronze.orders")
    assert tuples(
        findings_df, raw_field("order_id"), "_severity", "_finding_reason"
    ) == [
        ("2", "warning", "unknown_status"),
        *((str(index), "rejected", CASES[index][3]) for index in range(3, len(CASES))),
    ]


def test_findings_preserve_unchecked_columns(raw):
    findings_df = findings(
        raw.selectExpr("*", "array(7) AS extra"), ORDER_CHECKS, "bronze.orders"
    )
    assert set(
        tuples(findings_df, raw_field("extra[0]", "int"), raw_field("absent"))
    ) == {(7, None)}


def test_checks_accept_already_typed_columns(spark):
    df = spark.sql(
        "SELECT 'a' order_id, DATE '2025-01-01' order_date, 2L quantity, 1e10 amount"
    )
    assert tuples(accepted(df, ORDER_CHECKS), "quantity", "amount") == [(2, 1e10)]
