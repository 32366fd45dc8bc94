"""Grouped aggregation over named SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.sql import alias_expressions


def summarize(df: DataFrame, group_by: Sequence[str], /, **measures: str) -> DataFrame:
    """Aggregate the named measures per group. ``group_by`` takes columns or ``sql AS name`` items."""
    return df.groupBy(*map(F.expr, group_by)).agg(
        *map(F.expr, alias_expressions(measures))
    )
