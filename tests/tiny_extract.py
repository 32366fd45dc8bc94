"""A synthetic test extract small enough to calculate expected results by hand."""

from tests.support import parse_datetime

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "amount",
    "status",
)


def build_tiny_tables():
    """Build the extract tables as lists of dictionaries, keyed by table name."""

    def make_row(modified_day, ingested_day=None, **values):
        lineage_days = {
            "_source_file_modified_at": modified_day,
            "_ingested_at": ingested_day or modified_day,
        }
        return (
            values
            | {"_source_file": modified_day}
            | {k: parse_datetime(f"2025-{day}") for k, day in lineage_days.items()}
        )

    def make_order(modified_day, *values):
        return make_row(
            modified_day, shipping_region="EMEA-N", **dict(zip(ORDER_COLUMNS, values))
        )

    customer = {"customer_id": "C1", "updated_at": "2025-01-01"}
    return {
        "webshop_orders": [
            make_order("02-01", "a", "C1", "lamp", "2025-02-01", "1", "9", "completed"),
            make_order(
                "04-01", "b", "C1", "lamp", "2025-04-01", "2", "20", "completed"
            ),
            make_order("08-01", "b", "C1", "lamp", "2025-04-01", "2", "20", "refunded"),
            make_order(
                "08-15", "c", "C9", "sofa", "2025-08-15", "1", "40", "completed"
            ),
            make_order(
                "02-01", "d", "C1", "lamp", "2025-02-01", "1", "7,5", "completed"
            ),
        ],
        "prodman_product_pricing": [
            make_row("01-01", product_id="lamp", reference_price="10"),
            make_row("03-01", "08-01", product_id="lamp", reference_price="12"),
            make_row("09-01", product_id="sofa", reference_price="50"),
        ],
        "mdm_products": [make_row("01-01", product_id="lamp", category="Home")],
        "crm_customers": [make_row("01-01", region="EMEA", **customer)],
        "finance_customer_credit_score": [
            make_row(modified_day, credit_score="700", **customer)
            for modified_day in ("01-01", "11-01")
        ],
    }
