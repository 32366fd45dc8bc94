"""Shuffle volume stays bounded when a run updates most rows of tables too large to broadcast."""

import pyarrow.parquet as pq
import pytest

from tests.support import count_rows_shuffled, tuples
from tierline.functions.sql import alias_expressions, typed_nulls
from tierline.jobs import domains, facts
from tierline.lakehouse import Lakehouse
from tierline.plans.customers import CREDIT_SCORES
from tierline.plans.products import PRICES
from tierline.plans.sales import FACT_ORDERS, SAP_ORDERS
from tierline.sources.tables import TableSpec

pytestmark = pytest.mark.alone

ROW_COUNT = 5_000
SMALL_ROW_COUNT = 10
ORDER_EXPRESSIONS = {
    "order_id": "format_string('O%06d', id)",
    **dict.fromkeys(["customer_id", "product_id"], f"id % {SMALL_ROW_COUNT}"),
    "order_date": "date_add('2025-03-01', int(id % 7))",
    "quantity": "1",
    "amount": "5",
    "status": "'completed'",
}
STATE_TABLE = TableSpec(
    "gold_trial.state", "One row per id.", {"id": "int", "value": "int"}, ("id",)
)


@pytest.fixture
def lakehouse(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Lakehouse(session, str(tmp_path))


def append_generated_rows(lakehouse, feed, row_count, day, **overrides):
    timestamps = dict.fromkeys(
        ["updated_at", "_source_file_modified_at", "_ingested_at"], repr(day)
    )
    columns = typed_nulls(feed.bronze.columns)
    columns |= {
        name: sql
        for name, sql in (ORDER_EXPRESSIONS | timestamps | overrides).items()
        if name in columns
    }
    df = lakehouse.spark.range(row_count, numPartitions=2).selectExpr(
        *alias_expressions(columns)
    )
    table = lakehouse.appended(feed.bronze)
    table.append(df, table.next_batch("test"))


def measure_shuffle_ratio(job, lakehouse, *args):
    """Run a job and return its shuffled row count as a multiple of ``ROW_COUNT``."""
    return (
        count_rows_shuffled(lakehouse.spark, lambda: job(lakehouse, *args)) / ROW_COUNT
    )


def test_finding_orders_affected_by_dimension_changes_avoids_extra_shuffles(lakehouse):
    append_generated_rows(lakehouse, SAP_ORDERS, ROW_COUNT, "2025-03-09")
    domains.update_accepted(lakehouse, domains.SALES)
    for month in "12":
        append_generated_rows(
            lakehouse,
            PRICES,
            SMALL_ROW_COUNT,
            f"2025-0{month}-01",
            reference_price=month,
        )
        append_generated_rows(
            lakehouse,
            CREDIT_SCORES,
            SMALL_ROW_COUNT // 2,
            f"2025-0{month}-01",
            credit_score=month,
        )
        for domain, feed in (
            (domains.PRODUCTS, PRICES),
            (domains.CUSTOMERS, CREDIT_SCORES),
        ):
            domain.silver_flow(lakehouse, feed)
            domain.gold_step(lakehouse)
        shuffle_ratio = measure_shuffle_ratio(facts.refresh_order_fact, lakehouse)
    updated_count_exprs = (
        f"count_if(month({name}_start_at) = 2)" for name in ("product", "customer")
    )
    assert tuples(lakehouse.keyed(FACT_ORDERS).read(), *updated_count_exprs) == [
        (ROW_COUNT, ROW_COUNT // 2)
    ]
    assert shuffle_ratio < 10


def test_merge_shuffles_target_keys_and_rows_once_each(lakehouse):
    table = lakehouse.keyed(STATE_TABLE)
    table.replace(lakehouse.spark.range(ROW_COUNT).selectExpr("id", "0 AS value"))
    changes_df = lakehouse.spark.range(0, ROW_COUNT, 100).selectExpr("id", "1 AS value")
    shuffled_rows = count_rows_shuffled(
        lakehouse.spark, lambda: table.merge(changes_df)
    )
    assert tuples(table.read(), "count(*)", "sum(value)") == [
        (ROW_COUNT, ROW_COUNT // 100)
    ]
    assert shuffled_rows < 2 * ROW_COUNT


def test_silver_orders_are_deduplicated_and_sorted_in_one_shuffle(lakehouse):
    append_generated_rows(lakehouse, SAP_ORDERS, ROW_COUNT, "2025-03-09")
    assert (
        measure_shuffle_ratio(domains.update_accepted, lakehouse, domains.SALES) < 1.1
    )
    append_generated_rows(lakehouse, SAP_ORDERS, ROW_COUNT, "2025-03-10", amount="6")
    assert (
        measure_shuffle_ratio(domains.update_accepted, lakehouse, domains.SALES) < 6.1
    )
    assert tuples(facts.read_current_orders(lakehouse), "count(*)", "min(amount)") == [
        (ROW_COUNT, 6.0)
    ]


def test_duplicate_orders_are_reduced_before_shuffle(lakehouse):
    constant_columns = dict.fromkeys(
        ["order_id", "customer_id", "product_id", "order_date"], "'same'"
    )
    append_generated_rows(
        lakehouse,
        SAP_ORDERS,
        10 * ROW_COUNT,
        "2025-03-09",
        amount="id + 1",
        **constant_columns,
    )
    assert (
        measure_shuffle_ratio(domains.update_accepted, lakehouse, domains.SALES) < 0.1
    )
    assert tuples(facts.read_current_orders(lakehouse), "amount") == [
        (10.0 * ROW_COUNT,)
    ]


def test_dimension_is_rebuilt_and_sorted_in_one_shuffle(lakehouse):
    append_generated_rows(lakehouse, PRICES, ROW_COUNT, "2025-01-01", product_id="id")
    assert measure_shuffle_ratio(facts.rebuild_order_dimensions, lakehouse) < 1.1
    products_df = lakehouse.keyed(domains.PRODUCTS.gold_table).read()
    assert tuples(products_df, "count(*)", "count(DISTINCT product_key)") == [
        (ROW_COUNT, ROW_COUNT)
    ]


def test_versions_are_built_from_change_log_and_sorted_in_one_shuffle(lakehouse):
    append_generated_rows(lakehouse, PRICES, ROW_COUNT, "2025-01-01", product_id="id")
    domains.update_accepted(lakehouse, domains.PRODUCTS)
    assert measure_shuffle_ratio(domains.PRODUCTS.gold_step, lakehouse) < 1.1
    assert lakehouse.keyed(domains.PRODUCTS.gold_table).read().count() == ROW_COUNT


def test_tables_use_zstd_compression(lakehouse):
    table = lakehouse.keyed(STATE_TABLE)
    table.replace(lakehouse.spark.range(ROW_COUNT).selectExpr("id", "0 AS value"))
    columns = (pq.read_metadata(path).row_group(0).column(0) for path in table.paths())
    assert {column.compression for column in columns} == {"ZSTD"}
