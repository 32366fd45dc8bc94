"""Stock reports over an extract."""

from pyspark.sql import DataFrame, SparkSession

from tierline.plans.inventory import STOCK_REPORTS
from tierline.plans.products import DIM_PRODUCT
from tierline.queries.extract import YEAR_END, YEAR_START, Extract
from tierline.reports import inventory


def inventory_daily_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock levels per warehouse for every day of the year."""
    return inventory.daily_levels(
        Extract(spark, folder).raw(STOCK_REPORTS), YEAR_START, YEAR_END
    )


def stockout_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-of-stock periods for each product and warehouse."""
    return inventory.stockout_periods(Extract(spark, folder).raw(STOCK_REPORTS))


def inventory_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the value of current stock at current reference prices, by warehouse and category."""
    extract = Extract(spark, folder)
    return inventory.valuation(extract.stock(), extract.versions(DIM_PRODUCT))


def inventory_days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days of cover per product from the last four weeks of sales."""
    extract = Extract(spark, folder)
    return inventory.days_of_cover(extract.stock(), extract.orders(), YEAR_END, days=28)
