"""Single-pass data profiling with mergeable sketches. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierline.functions.parsing import is_finite
from tierline.functions.sql import literal, union_all
from tierline.functions.times import truncate_to_month
from tierline.operators.aggregate import summarize
from tierline.plans.event_log import Bronze

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
REGISTER_BITS = 14

# A frequent-items sketch of this size has an error below 0.1% of the row count.
TRACKED_ITEMS = 4096

# The relative error of quantile ranks is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def column_profile(bronze: Bronze) -> DataFrame:
    """Profile each feed's raw columns: nulls, blanks, max length and approximate distinct count."""

    def profile_expr(column: str) -> str:
        return f"""struct({literal(column)} AS column_name,
            count(*) AS row_count,
            count_if({column} IS NULL) AS null_count,
            count_if(trim({column}) = '') AS blank_count,
            max(length({column})) AS max_length,
            hll_sketch_estimate({_distinct_sketch(column)}) AS distinct_estimate)"""

    feed_profiles = union_all(
        raw_df.selectExpr(
            f"{literal(feed.name)} AS feed",
            f"array({', '.join(map(profile_expr, feed.raw_columns))}) AS profiles",
        )
        for feed, raw_df in bronze.items()
    )
    return feed_profiles.selectExpr("feed", "inline(profiles)")


def active_customers(orders: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct customers per order date and over a trailing window of ``days`` days.

    Orders are scanned once to build daily sketches, which are then merged for each window.
    """
    daily_sketches = summarize(
        orders.dropna(subset=["customer_id", "order_date"]),
        ["order_date AS day"],
        orders="count(*)",
        sketch=_distinct_sketch("customer_id"),
    )
    rolling_counts = summarize(
        daily_sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age"),
        ["date_add(day, age) AS order_date"],
        order_count="max(orders) FILTER (WHERE age = 0)",
        daily_customers="max(CASE WHEN age = 0 THEN hll_sketch_estimate(sketch) END)",
        **{f"customers_{days}_days": "hll_sketch_estimate(hll_union_agg(sketch))"},
    )
    return rolling_counts.filter("order_count IS NOT NULL")


def amount_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order amounts per channel and month."""
    group_keys = ["order_source", f"{truncate_to_month('order_date')} AS order_month"]
    return summarize(
        orders.filter(f"order_date IS NOT NULL AND {is_finite('amount')}"),
        group_keys,
        order_count="count(*)",
        at=f"approx_percentile(amount, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    ).selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")


def frequent_values(
    bronze: Bronze, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Find values estimated to cover at least ``min_share`` of a feed column's non-null rows."""

    def top_k_expr(column: str) -> str:
        return f"""struct({literal(column)} AS column_name,
            count({column}) AS filled_rows,
            approx_top_k({column}, {int(2 / min_share)}, {TRACKED_ITEMS})
                FILTER (WHERE {column} IS NOT NULL) AS top)"""

    top_values = union_all(
        raw_df.selectExpr(
            f"{literal(feed.name)} AS feed",
            f"array({', '.join(map(top_k_expr, columns))}) AS tops",
        )
        for feed, raw_df in bronze.items()
    )
    return (
        top_values.selectExpr("feed", "inline(tops)")
        .selectExpr("*", "inline(top) AS (key_value, row_estimate)")
        .filter(f"row_estimate >= {min_share} * filled_rows")
        .select("feed", "column_name", "key_value", "row_estimate", "filled_rows")
    )


def _distinct_sketch(column: str) -> str:
    # Hash the values first because the sketch ignores empty strings.
    hash_expr = f"CASE WHEN {column} IS NOT NULL THEN xxhash64({column}) END"
    return f"hll_sketch_agg({hash_expr}, {REGISTER_BITS})"
