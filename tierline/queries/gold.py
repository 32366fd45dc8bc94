"""Queries that build Gold tables from the Bronze rows of an extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierline.jobs import facts
from tierline.jobs.domains import (
    CUSTOMERS,
    OPERATIONS,
    PRODUCTS,
    SALES,
    Domain,
    update_accepted,
)
from tierline.jobs.sales import DAILY_REVENUE, track_daily_revenue
from tierline.lakehouse import Lakehouse
from tierline.operators.changes import align_snapshots
from tierline.operators.skew import lookup_join
from tierline.plans.customers import SCORE_HISTORY
from tierline.plans.dimension import Dimension
from tierline.plans.products import PRICE_HISTORY
from tierline.plans.sales import CHANNELS, FACT_ORDERS, ORDER_KEY
from tierline.queries.extract import MIDYEAR, Extract
from tierline.session import run_concurrently
from tierline.streaming.gold import update_dimension
from tierline.streaming.silver import log_events


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, tracking address, credit score and value class."""
    return _build_gold(spark, folder, CUSTOMERS)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 product dimension, tracking reference price."""
    return _build_gold(spark, folder, PRODUCTS)


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order fact for both channels, with customer and product keys as of order date."""
    return _build_order_fact(Extract(spark, folder).lakehouse()).drop("_updated_at")


def fact_inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build the snapshot of current stock per warehouse."""
    return _build_gold(spark, folder, OPERATIONS)


def fact_unknown_members(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order fact, mapping unmatched orders to each dimension's unknown member."""
    lakehouse = Extract(spark, folder).lakehouse()
    facts.use_unknown_members(lakehouse)
    fact = _build_order_fact(lakehouse)
    for dimension, versions in facts.read_order_dimensions(lakehouse).items():
        surrogate_key = dimension.surrogate_key
        natural_key = dimension.natural_key
        members = versions.selectExpr(
            surrogate_key, f"{natural_key} AS member_{natural_key}"
        )
        fact = lookup_join(fact, members, surrogate_key, "inner")
    key_columns = (
        "customer_key",
        "product_key",
        "member_customer_id",
        "member_product_id",
    )
    return fact.select(*ORDER_KEY, "customer_id", "product_id", *key_columns, "amount")


def fact_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the order fact after rebuilding its midyear dimensions and return the key changes."""
    lakehouse = Extract(spark, folder).lakehouse()
    _build_order_fact(lakehouse, dimensions_as_of=MIDYEAR)
    facts.rebuild_order_dimensions(lakehouse, keep_keys=False)
    return facts.repair_order_fact(lakehouse)


def score_history_late_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the midyear and final credit score versions, including late-arriving ratings."""
    before, after = _build_history_snapshots(spark, folder, SCORE_HISTORY)
    value_columns = ["credit_score", "end_at"]
    return align_snapshots(
        before, after, SCORE_HISTORY.identity, value_columns
    ).selectExpr(
        *SCORE_HISTORY.identity,
        "coalesce(new, old).credit_score AS credit_score",
        "old.end_at AS old_end_at",
        "new.end_at AS new_end_at",
        """CASE
            WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL THEN 'deleted'
            WHEN old.end_at <=> new.end_at THEN 'unchanged'
            ELSE 'updated'
        END AS change_type""",
    )


def stable_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each price version's surrogate key between the midyear and final snapshots."""
    before, after = _build_history_snapshots(spark, folder, PRICE_HISTORY)
    value_columns = ["reference_price", PRICE_HISTORY.surrogate_key]
    return align_snapshots(
        before, after, PRICE_HISTORY.identity, value_columns
    ).selectExpr(
        *PRICE_HISTORY.identity,
        "coalesce(new, old).reference_price AS reference_price",
        """CASE WHEN new IS NULL THEN 'first' WHEN old IS NULL THEN 'second' ELSE 'both' END
            AS present_in""",
        f"old.{PRICE_HISTORY.surrogate_key} AS first_key",
        f"new.{PRICE_HISTORY.surrogate_key} AS second_key",
    )


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales per channel and day, updated incrementally from the order streams."""
    lakehouse = Extract(spark, folder).after_two_runs(track_daily_revenue, CHANNELS)
    return lakehouse.keyed(DAILY_REVENUE).read().drop("_updated_at")


def _build_gold(spark: SparkSession, folder: str, domain: Domain) -> DataFrame:
    lakehouse = Extract(spark, folder).lakehouse()
    update_accepted(lakehouse, domain)
    domain.gold_step(lakehouse)
    return lakehouse.keyed(domain.gold_table).read().drop("_updated_at")


def _build_order_fact(
    lakehouse: Lakehouse, dimensions_as_of: date | None = None
) -> DataFrame:
    """Write the Silver orders and both dimensions, then build the order fact from them."""
    run_concurrently(
        lakehouse.spark,
        [
            lambda: facts.rebuild_order_dimensions(
                lakehouse, loaded_before=dimensions_as_of
            ),
            lambda: update_accepted(lakehouse, SALES),
        ],
    )
    facts.refresh_order_fact(lakehouse)
    return lakehouse.keyed(FACT_ORDERS).read()


def _build_history_snapshots(
    spark: SparkSession, folder: str, dimension: Dimension
) -> list[DataFrame]:
    """Return snapshots of a single-feed history table at midyear and after all loads."""
    extract = Extract(spark, folder)
    lakehouse = extract.lakehouse(loaded=())
    snapshots = []
    for _ in extract.replay(lakehouse, dimension.log.feeds, [MIDYEAR]):
        log_events(lakehouse, dimension.log, *dimension.log.feeds)
        update_dimension(lakehouse, dimension)
        snapshots.append(lakehouse.keyed(dimension.table).read())
    return snapshots
