"""Maintenance and audit jobs for domain tables. None of them change table contents."""

from pyspark.sql import DataFrame

from tierline.functions.sql import literal, union_all
from tierline.jobs.domains import Domain
from tierline.jobs.facts import read_current_orders, read_order_dimensions
from tierline.lakehouse import Lakehouse
from tierline.reports.links import dimension_integrity, unmatched_keys
from tierline.session import run_concurrently


def row_counts(lakehouse: Lakehouse, *domains: Domain) -> DataFrame:
    """Return the row count of every table in the given domains."""
    return union_all(
        lakehouse.table(spec)
        .read()
        .selectExpr(f"{literal(spec.name)} AS table_name", "count(*) AS row_count")
        for domain in domains
        for spec in domain.tables
    )


def check_dimensions(lakehouse: Lakehouse) -> DataFrame:
    """Count each dimension's integrity violations that would drop or duplicate facts in a join."""
    return dimension_integrity(read_order_dimensions(lakehouse))


def list_unmatched_ids(lakehouse: Lakehouse) -> DataFrame:
    """List natural keys whose orders match no dimension version, with the reason.

    Results are sorted by descending order count.
    """
    coverage = {
        dimension: dimension.coverage(
            lakehouse.appended(dimension.log.table).read(), dimension_df
        )
        for dimension, dimension_df in read_order_dimensions(lakehouse).items()
    }
    unmatched_df = unmatched_keys(read_current_orders(lakehouse), coverage)
    return unmatched_df.orderBy("order_count", ascending=False)


def compact(lakehouse: Lakehouse, *domains: Domain) -> None:
    """Rewrite the keyed tables to compact the small files left by merges."""
    specs = [spec for domain in domains for spec in domain.tables if spec.keys]
    run_concurrently(lakehouse.spark, [lakehouse.keyed(spec).compact for spec in specs])


def obsolete_folders(lakehouse: Lakehouse, *domains: Domain) -> list[str]:
    """List folders that new reads no longer reference, for a retention job to remove."""
    tables = (lakehouse.table(spec) for domain in domains for spec in domain.tables)
    return [folder for table in tables for folder in table.obsolete_folders()]
