"""Tests for the order fact table and related order tables across multiple runs."""

from tests.awkward_extract import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    parse_datetime,
    create_bronze_df,
    append_to_bronze,
    rows_of,
    list_data_files,
    tuples,
)
from tierline import Checks, CurrentState, Feed, required
from tierline.jobs import facts, upkeep
from tierline.jobs.domains import PRODUCTS, SALES, start_over, update, update_accepted
from tierline.lakehouse import Lakehouse
from tierline.plans.products import MASTER, PRICES
from tierline.plans.sales import (
    CURRENT_ORDERS,
    FACT_ORDERS,
    SAP_ORDERS,
    WEBSHOP_ORDERS,
)
from tierline.streaming.silver import update_current_state

ORDER_DEFAULTS = {
    "product_id": "lamp",
    "order_date": "2025-03-01",
    "quantity": "1",
    "amount": "10",
    "status": "completed",
}


def ingest_orders(
    lakehouse, day, ingested_at=None, feed=WEBSHOP_ORDERS, **overrides_by_order
):
    rows = [
        ORDER_DEFAULTS | {"order_id": key} | overrides
        for key, overrides in overrides_by_order.items()
    ]
    append_to_bronze(lakehouse, feed, rows, day, ingested_at)


def ingest_reference_price(lakehouse, day, price):
    append_to_bronze(
        lakehouse, PRICES, [{"product_id": "lamp", "reference_price": price}], day
    )


def assert_job_is_noop(lakehouse, job):
    files = list_data_files(lakehouse)
    job(lakehouse)
    assert list_data_files(lakehouse) == files


def test_fact_merge_applies_corrections_and_late_dimension_versions(
    either_spark, tmp_path
):
    lakehouse = Lakehouse(either_spark, str(tmp_path))
    fact = lakehouse.keyed(FACT_ORDERS)
    ingest_reference_price(lakehouse, "2025-01-01", "1")
    ingest_orders(
        lakehouse,
        "2025-03-01",
        early={"order_date": "2025-01-15"},
        relinked={},
        corrected={},
    )
    ingest_orders(lakehouse, "2025-03-01", feed=SAP_ORDERS, corrected={})
    update(lakehouse, PRODUCTS, SALES)
    upkeep.compact(lakehouse, PRODUCTS, SALES)
    initial_version = fact.version()
    ingest_reference_price(lakehouse, "2025-02-01", "2")
    ingest_orders(
        lakehouse,
        "2025-03-02",
        corrected={"product_id": "sofa"},
        early={"amount": "-1"},
    )
    ingest_orders(lakehouse, "2025-02-01", "2025-03-02", early={"amount": "99"})
    update(lakehouse, PRODUCTS, SALES)

    columns = ("order_source", "order_id", "amount", "product_start_at")
    assert tuples(fact.read(), *columns) == [
        ("sap", "corrected", 10.0, parse_datetime("2025-02-01")),
        ("webshop", "corrected", 10.0, None),
        ("webshop", "early", 10.0, parse_datetime("1900-01-01")),
        ("webshop", "relinked", 10.0, parse_datetime("2025-02-01")),
    ]
    assert fact.changes_since(initial_version).after.count() == 3
    assert_job_is_noop(lakehouse, lambda lakehouse: update(lakehouse, SALES))

    merged_rows = tuples(fact.read().drop("_updated_at"))
    fact.start_over()
    facts.refresh_order_fact(lakehouse)
    assert tuples(fact.read().drop("_updated_at")) == merged_rows


def test_orders_relink_to_previous_version_when_dimension_version_is_deleted(lakehouse):
    def update_and_read_product_start():
        update(lakehouse, PRODUCTS, SALES)
        return tuples(lakehouse.keyed(FACT_ORDERS).read(), "product_start_at")

    ingest_reference_price(lakehouse, "2025-01-01", "1")
    ingest_reference_price(lakehouse, "2025-06-01", "2")
    append_to_bronze(lakehouse, MASTER, [{"product_id": "lamp"}], "2025-02-01")
    ingest_orders(lakehouse, "2025-03-01", a={})
    assert update_and_read_product_start() == [
        (parse_datetime("2025-02-01"),)
    ], "the master event borrows the latest price"
    ingest_reference_price(lakehouse, "2025-02-01", "1")
    assert update_and_read_product_start() == [(parse_datetime("1900-01-01"),)]


def test_silver_state_is_independent_of_batch_boundaries(either_spark, tmp_path):
    rows = generate_edge_case_tables()[SAP_ORDERS.name]
    state = CURRENT_ORDERS[SAP_ORDERS]
    lakehouse = Lakehouse(either_spark, str(tmp_path))

    # Split mid-load so that rows with the same ingestion timestamp are compared across runs.
    sorted_rows = sorted(rows, key=lambda row: row["_ingested_at"])
    for batch in (
        sorted_rows[100:250],
        sorted_rows[250:400],
        [],
        sorted_rows[400:],
        sorted_rows[:100],
    ):
        append_to_bronze(lakehouse, SAP_ORDERS, batch)
        update_current_state(lakehouse, state)
    actual_df = lakehouse.keyed(state.table).read().drop("_updated_at")
    expected_df = state.winners(create_bronze_df(either_spark, SAP_ORDERS, rows))
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))


def test_stale_row_is_ignored_when_keys_match_after_casting(either_spark, tmp_path):
    types = dict(SAP_ORDERS.checks.types, order_id="int")
    checks = Checks(types, reject=(required("missing_id", "order_id"),))
    feed = Feed("sap", "orders", checks, ("order_id",), "_source_file_modified_at")
    state = CurrentState("silver_trial.orders", "Orders by number.", feed)
    lakehouse = Lakehouse(either_spark, str(tmp_path))
    for day, order_id in (("02", "7"), ("03", "+7"), ("01", " 007")):
        append_to_bronze(
            lakehouse, feed, [{"order_id": order_id, "status": day}], f"2025-03-{day}"
        )
        update_current_state(lakehouse, state)
    assert tuples(lakehouse.keyed(state.table).read(), "order_id", "status") == [
        (7, "03")
    ]


def test_order_before_first_product_version_is_reported_as_unmatched(lakehouse):
    ingest_reference_price(lakehouse, "2025-04-01", "1")
    update(lakehouse, PRODUCTS)
    append_to_bronze(lakehouse, PRICES, [{"product_id": "sofa"}], "2025-04-01")
    ingest_orders(
        lakehouse, "2025-03-01", a={}, b={"product_id": "sofa"}, c={"product_id": "rug"}
    )
    update(lakehouse, PRODUCTS, SALES)
    unmatched_df = upkeep.list_unmatched_ids(lakehouse)
    assert tuples(
        unmatched_df, "dimension_name", "natural_id", "cause", "order_count"
    ) == [
        ("customer", None, "null_id", 3),
        ("product", "rug", "unknown_id", 1),
        ("product", "sofa", "before_first_version", 1),
    ]


def test_repair_resolves_each_foreign_key_to_exactly_one_member(lakehouse):
    ingest_reference_price(lakehouse, "2025-01-01", "1")
    ingest_orders(lakehouse, "2025-03-01", known={}, unknown={"product_id": "sofa"})
    facts.use_unknown_members(lakehouse)
    facts.rebuild_order_dimensions(lakehouse)
    update(lakehouse, SALES)

    def join_orders_to_products():
        orders_df = (
            lakehouse.keyed(FACT_ORDERS).read().select("order_id", "product_key")
        )
        products_df = lakehouse.keyed(PRODUCTS.gold_table).read()
        return tuples(
            orders_df.join(products_df, "product_key"), "order_id", "product_id"
        )

    facts.rebuild_order_dimensions(lakehouse, keep_keys=False)
    assert join_orders_to_products() == [("unknown", "UNKNOWN")]
    assert facts.repair_order_fact(lakehouse).isEmpty()
    assert join_orders_to_products() == [("known", "lamp"), ("unknown", "UNKNOWN")]
