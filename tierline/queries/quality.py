"""Queries that check an extract's feed quality and fact-to-dimension referential integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.sql import union_all
from tierline.jobs.domains import (
    CUSTOMERS,
    FEEDS,
    OPERATIONS,
    PRODUCTS,
    SALES,
    update_findings,
)
from tierline.operators.quality import REJECTION, WARNING, classify, raw_field
from tierline.plans.customers import CUSTOMER_LOG
from tierline.plans.dimension import Dimension
from tierline.plans.feed import Feed
from tierline.plans.sales import CHANNELS, ORDER_DIMENSIONS, union_channels
from tierline.queries.extract import Extract
from tierline.reports import links, profiles, quality
from tierline.streaming.orders import DAILY_FINDINGS, monitor_findings


def findings_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return order rejections and warnings, each with its reason and full raw row."""
    findings = _findings(spark, folder, SALES.feeds)
    return _format_findings(findings, "order_id", "quantity", "amount", "status")


def findings_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected CRM, credit score and value class rows."""
    return _format_findings(
        _findings(spark, folder, CUSTOMERS.feeds), "customer_id", "updated_at"
    )


def findings_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product master and price rows with a missing product ID."""
    return _format_findings(
        _findings(spark, folder, PRODUCTS.feeds), "product_name", "reference_price"
    )


def findings_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected stock reports."""
    findings = _findings(spark, folder, OPERATIONS.feeds)
    return _format_findings(findings, "sku", "warehouse_id", "quantity_on_hand")


def findings_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize invalid raw values per feed: frequency, file count and first occurrence."""
    return quality.bad_values(_findings(spark, folder, FEEDS), FEEDS)


def orders_classified(spark: SparkSession, folder: str) -> DataFrame:
    """Label each raw order row with its first failed hard rule and, independently, any warning."""
    extract = Extract(spark, folder)
    columns = (
        "order_id",
        "quantity",
        "amount",
        "status",
        "_source_file",
        REJECTION,
        WARNING,
    )
    return union_channels(
        lambda feed: classify(extract.raw(feed), feed.checks).select(*columns)
    )


def dq_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each feed's Bronze rows as rejected, warned, superseded or loaded to Silver."""
    log_feeds = CUSTOMERS.feeds + PRODUCTS.feeds
    keys = {
        feed: (*feed.keys, feed.sequence) if feed in log_feeds else feed.keys
        for feed in FEEDS
    }
    return quality.reconcile(Extract(spark, folder).bronze(), keys)


def rejected_orders_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Classify orders with rejected rows as corrected, missing or stale in Silver."""
    return quality.rejected_orders_followup(Extract(spark, folder).bronze(CHANNELS))


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report ingestion lag and out-of-order record counts per feed and month."""
    return quality.feed_lateness(Extract(spark, folder).bronze())


def enrichment_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer events enriched from a rejected row or a row dated after the event."""
    return quality.enrichment_leaks(
        CUSTOMER_LOG, Extract(spark, folder).bronze(CUSTOMERS.feeds)
    )


def unmatched_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer and product IDs whose orders match no dimension version, with the cause."""
    extract = Extract(spark, folder)
    return links.unmatched_keys(extract.orders(), _dimension_coverage(extract))


def seed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per month that match only because first versions are backdated to 1900."""
    extract = Extract(spark, folder)
    return links.seed_coverage(extract.orders(), _dimension_coverage(extract))


def same_day_version_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose dimension match is ambiguous because of an intraday version change."""
    extract = Extract(spark, folder)
    versions = {
        dimension: extract.versions(dimension) for dimension in ORDER_DIMENSIONS
    }
    return links.same_day_changes(extract.orders(), versions)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feed column: nulls, blanks, maximum length and approximate distinct count."""
    return profiles.column_profile(Extract(spark, folder).bronze())


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys in the order feeds: all IDs with at least 1% of rows, and none below 0.5%."""
    bronze = Extract(spark, folder).bronze(CHANNELS)
    return profiles.frequent_values(bronze, ["customer_id", "product_id"])


def stream_findings_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily rejection and warning rates, updated incrementally from the order streams."""
    lakehouse = Extract(spark, folder).after_two_runs(monitor_findings, CHANNELS)
    return lakehouse.keyed(DAILY_FINDINGS).read().drop("_updated_at")


def _findings(spark: SparkSession, folder: str, feeds: Sequence[Feed]) -> DataFrame:
    lakehouse = Extract(spark, folder).lakehouse()
    update_findings(lakehouse, feeds)
    return union_all(lakehouse.appended(feed.findings_table).read() for feed in feeds)


def _format_findings(findings: DataFrame, *fields: str) -> DataFrame:
    """Serialize each raw row to JSON and extract ``fields`` and the source file as columns."""
    return findings.selectExpr(
        "* EXCEPT (_row_data, _checked_at)",
        "to_json(_row_data) AS _row_data",
        *(f"{raw_field(name)} AS {name}" for name in (*fields, "_source_file")),
    )


def _dimension_coverage(extract: Extract) -> dict[Dimension, DataFrame]:
    return {
        dimension: dimension.coverage(
            dimension.log.accepted(extract.bronze(dimension.log.feeds))
        )
        for dimension in ORDER_DIMENSIONS
    }
