"""Sales reports and models over an extract. A sale is a completed order with a finite amount."""

from pyspark.sql import DataFrame, SparkSession

from tierline.models.cancellation import cancellation_risk
from tierline.plans.customers import CREDIT_SCORES, DIM_CUSTOMER
from tierline.plans.products import DIM_PRODUCT
from tierline.plans.sales import CHANNELS
from tierline.queries.extract import LAST_QUARTER, MIDYEAR, Extract
from tierline.reports import profiles, sales


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by channel, shipping region and month, with all subtotals."""
    return sales.sales_rollup(Extract(spark, folder).orders())


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly revenue by product category as of the order date."""
    extract = Extract(spark, folder)
    return sales.category_monthly_revenue(
        extract.orders(), extract.versions(DIM_PRODUCT)
    )


def revenue_by_class_then_and_now(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by the customer's value class at order time and their current class."""
    extract = Extract(spark, folder)
    return sales.revenue_by_class(extract.orders(), extract.versions(DIM_CUSTOMER))


def price_realization(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's selling price with its reference price as of the order date."""
    extract = Extract(spark, folder)
    return sales.price_realization(extract.orders(), extract.versions(DIM_PRODUCT))


def credit_risk_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate open order value and cancellations by customer credit score at order time."""
    extract = Extract(spark, folder)
    scores = CREDIT_SCORES.in_force_by_day(extract.raw(CREDIT_SCORES))
    return sales.credit_risk_exposure(extract.orders(), scores)


def top_products_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products per shipping region and month."""
    extract = Extract(spark, folder)
    return sales.top_products(extract.orders(), extract.versions(DIM_PRODUCT))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the status transitions that the order merge overwrites, with their durations."""
    return sales.status_transitions(Extract(spark, folder).bronze(CHANNELS))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restate the monthly revenue reported at midyear for late orders, corrections and refunds."""
    return sales.revenue_restatement(Extract(spark, folder).raw_orders(), MIDYEAR)


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct ordering customers per day and over a trailing 30-day window."""
    return profiles.active_customers(Extract(spark, folder).orders())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order amount quantiles per channel and month, for setting soft rule thresholds."""
    return profiles.amount_quantiles(Extract(spark, folder).orders())


def order_cancellation_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict cancellation risk for orders from the last quarter on, training on earlier ones."""
    extract = Extract(spark, folder)
    scores = CREDIT_SCORES.in_force_by_day(extract.raw(CREDIT_SCORES))
    return cancellation_risk(extract.raw_orders(), scores, LAST_QUARTER)
