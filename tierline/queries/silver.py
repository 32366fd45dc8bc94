"""Queries that build Silver tables from the Bronze rows of an extract."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.sql import union_all
from tierline.functions.times import timestamp_literal
from tierline.jobs.database import update_purchase_orders
from tierline.jobs.domains import (
    CUSTOMERS,
    OPERATIONS,
    PRODUCTS,
    SALES,
    Domain,
    update_accepted,
    update_silver,
)
from tierline.jobs.facts import read_current_orders
from tierline.jobs.sales import (
    ORDER_CHANGES,
    merge_and_publish_changes,
    replay_rejected_orders,
)
from tierline.lakehouse import Lakehouse
from tierline.operators.changes import align_snapshots
from tierline.plans.customers import CREDIT_SCORES, CRM, CUSTOMER_LOG, SCORE_LOG
from tierline.plans.feed import LINEAGE
from tierline.plans.inventory import STOCK
from tierline.plans.products import PRICES, PRODUCT_LOG
from tierline.plans.purchasing import PURCHASE_ORDERS
from tierline.plans.sales import (
    CHANNELS,
    DECIMAL_COMMA_REPAIR,
    ORDER_KEY,
    ORDER_VALUES,
    WEBSHOP_ORDERS,
)
from tierline.queries.extract import MIDYEAR, Extract
from tierline.sources.tables import Batch
from tierline.streaming import orders
from tierline.streaming.silver import log_events


def silver_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest validated, typed record for each order in both channels."""
    return read_current_orders(_build_silver_lakehouse(spark, folder, SALES)).drop(
        "_updated_at"
    )


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer change log from three feeds, enriching each from the other two."""
    lakehouse = _build_silver_lakehouse(spark, folder, CUSTOMERS)
    return lakehouse.appended(CUSTOMER_LOG.table).read().drop("_updated_at")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product change log from master data and prices, enriching each from the other."""
    lakehouse = _build_silver_lakehouse(spark, folder, PRODUCTS)
    return lakehouse.appended(PRODUCT_LOG.table).read().drop("_updated_at")


def silver_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest accepted stock level for each product and warehouse."""
    stock = _build_silver_lakehouse(spark, folder, OPERATIONS).keyed(STOCK.table).read()
    return stock.select(*STOCK.feed.raw_columns, "_ingested_at")


def silver_customers_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer change log, excluding rejected rows from enrichment."""
    log = replace(CUSTOMER_LOG, validated_only=True)
    return log.derive(Extract(spark, folder).bronze(log.feeds))


def customer_events_daily_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the customer change log as daily runs would have written it, preserving history."""
    return CUSTOMER_LOG.replay_daily(Extract(spark, folder).bronze(CUSTOMER_LOG.feeds))


def latest_crm_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest CRM record, valid or not, as used to enrich the other feeds."""
    return CRM.latest_known(Extract(spark, folder).raw(CRM))


def order_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts and updates applied to the Silver orders by loads from midyear on."""
    extract = Extract(spark, folder)
    lakehouse = extract.lakehouse(loaded=())
    for run_no in extract.replay(lakehouse, CHANNELS, [MIDYEAR]):
        if run_no == 1:
            update_accepted(lakehouse, SALES)
        else:
            merge_and_publish_changes(lakehouse)
    return lakehouse.appended(ORDER_CHANGES).read().drop("merge_no", "_updated_at")


def orders_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's first and last ingestion times, plus that of its current record."""
    lakehouse = Extract(spark, folder).after_two_runs(orders.track_arrivals, CHANNELS)
    arrivals = lakehouse.keyed(orders.ORDER_ARRIVALS).read()
    return arrivals.select(
        *ORDER_KEY, "status", "amount", "_ingested_at", "first_seen_at", "last_seen_at"
    )


def stream_dedup_score_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate credit score events, including late or differently formatted duplicates."""
    log_score_events = partial(log_events, log=SCORE_LOG, feed=CREDIT_SCORES)
    lakehouse = Extract(spark, folder).after_two_runs(log_score_events, [CREDIT_SCORES])
    score_events = lakehouse.appended(SCORE_LOG.table).read()
    return score_events.select("customer_id", "updated_at", "credit_score")


def stream_orders_priced(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each accepted webshop row with the list price effective on its order date."""
    extract = Extract(spark, folder)
    lakehouse = extract.after_two_runs(
        orders.price_webshop_orders, [WEBSHOP_ORDERS], [PRICES]
    )
    return lakehouse.appended(orders.PRICED_ORDERS).read().drop("_updated_at")


def rejected_orders_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Silver orders after reprocessing rows rejected for decimal-comma amounts."""
    lakehouse = _build_silver_lakehouse(spark, folder, SALES)
    before = read_current_orders(lakehouse)
    replay_rejected_orders(lakehouse, DECIMAL_COMMA_REPAIR)
    aligned = align_snapshots(
        before, read_current_orders(lakehouse), ORDER_KEY, [*ORDER_VALUES, *LINEAGE]
    )
    effect_expr = (
        "IF(old IS NULL, 'inserted', IF(old <=> new, 'unchanged', 'updated')) AS effect"
    )
    return aligned.selectExpr(*ORDER_KEY, "new.*", effect_expr)


def silver_purchase_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Apply purchase order CDC events and return the midyear and final snapshots."""
    extract = Extract(spark, folder)
    lakehouse = extract.lakehouse(loaded=())
    changes = extract.table("purchase_order_changes")
    snapshots = []
    for run_no, comparison in enumerate(["<", ">="], 1):
        cdc_batch = changes.filter(
            f"captured_at {comparison} {timestamp_literal(MIDYEAR)}"
        )
        lakehouse.appended(PURCHASE_ORDERS.bronze).append(
            cdc_batch, Batch("replay", run_no)
        )
        update_purchase_orders(lakehouse)
        snapshot = lakehouse.keyed(PURCHASE_ORDERS.table).read()
        snapshots.append(
            snapshot.selectExpr(f"{run_no} AS run_no", "* EXCEPT (_updated_at)")
        )
    return union_all(snapshots)


def _build_silver_lakehouse(
    spark: SparkSession, folder: str, domain: Domain
) -> Lakehouse:
    lakehouse = Extract(spark, folder).lakehouse()
    update_silver(lakehouse, domain)
    return lakehouse
