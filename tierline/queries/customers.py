"""Customer reports and models over an extract."""

from pyspark.sql import DataFrame, SparkSession

from tierline.models.segments import segment_customers
from tierline.models.value_class import impute_classes
from tierline.plans.customers import ABC_CLASSES, CRM, CUSTOMER_LOG, DIM_CUSTOMER
from tierline.queries.extract import YEAR, YEAR_END, Extract
from tierline.reports import customers


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer with their current version and version count."""
    return customers.current_members(
        DIM_CUSTOMER, Extract(spark, folder).versions(DIM_CUSTOMER)
    )


def dimension_change_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tracked columns that triggered each customer version, with old and new values."""
    return customers.change_reasons(
        DIM_CUSTOMER, Extract(spark, folder).versions(DIM_CUSTOMER)
    )


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's addresses with their actual start and end times."""
    return customers.address_history(Extract(spark, folder).raw(CRM))


def customer_history_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time customer versions, with no values taken from later events."""
    bronze = Extract(spark, folder).bronze(CUSTOMER_LOG.feeds)
    return CUSTOMER_LOG.point_in_time(bronze, DIM_CUSTOMER.tracked)


def customer_month_end_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by region and value class as of each month end."""
    return customers.month_end_counts(
        customer_history_point_in_time(spark, folder), YEAR
    )


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's current attributes and order totals across both channels."""
    extract = Extract(spark, folder)
    return customers.order_summary(extract.orders(), extract.versions(DIM_CUSTOMER))


def abc_class_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Report how customers moved between value classes in each quarter."""
    return customers.class_migration(Extract(spark, folder).raw(ABC_CLASSES), YEAR)


def abc_class_from_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the class derived from each customer's revenue rank with the one Finance assigned."""
    extract = Extract(spark, folder)
    return customers.classes_from_revenue(extract.orders(), extract.raw(ABC_CLASSES))


def abc_class_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a value class from order history for customers that Finance has not classified."""
    extract = Extract(spark, folder)
    return impute_classes(
        extract.orders(), customers.finance_classes(extract.raw(ABC_CLASSES))
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(Extract(spark, folder).orders(), YEAR_END)


def phone_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize every CRM phone number to a single international format."""
    extract = Extract(spark, folder)
    return customers.normalized_phones(extract.raw(CRM), extract.table("calling_codes"))


def customer_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group duplicate CRM accounts linked by shared email addresses or phone numbers."""
    return customers.duplicate_groups(Extract(spark, folder).raw(CRM))
