"""Audits of dimension integrity and order-to-dimension joins."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from tierline.functions.sql import literal, union_all
from tierline.functions.times import truncate_to_month
from tierline.operators.aggregate import summarize
from tierline.operators.latest import key_hash
from tierline.plans.dimension import Dimension
from tierline.plans.sales import ORDER_KEY

MEMBER_KEY = ["dimension_name", "natural_id"]
MEMBER_DAY_KEY = [*MEMBER_KEY, "order_date"]
INTEGRITY_COUNTS = (
    "entity_count",
    "version_count",
    "not_one_open_version",
    "gaps_or_overlaps",
    "empty_versions",
    "ambiguous_keys",
)


def unmatched_keys(
    orders: DataFrame, coverage: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Summarize unmatched orders by natural key and cause. See :meth:`Dimension.coverage`."""
    cause_expr = """CASE
        WHEN natural_id IS NULL THEN 'null_id'
        WHEN first_start_at IS NULL THEN 'unknown_id'
        WHEN order_date IS NULL THEN 'null_date'
        WHEN order_date < first_start_at THEN 'before_first_version'
    END"""
    classified = _daily_orders_with_coverage(orders, coverage).selectExpr(
        "*", f"{cause_expr} AS cause"
    )
    return summarize(
        classified.filter("cause IS NOT NULL"),
        [*MEMBER_KEY, "cause"],
        order_count="sum(orders)",
        units="sum(units)",
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
    )


def seed_coverage(
    orders: DataFrame, coverage: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Count orders per month that match recorded history, only a backdated seed, or no version."""
    match_type_expr = """CASE
        WHEN order_date >= first_event_at THEN 'history'
        WHEN order_date >= first_start_at THEN 'seed'
    END"""
    return summarize(
        _daily_orders_with_coverage(orders, coverage).selectExpr(
            "*", f"{match_type_expr} AS matched_by"
        ),
        ["dimension_name", f"{truncate_to_month('order_date')} AS order_month"],
        order_count="sum(orders)",
        history_orders="sum(IF(matched_by = 'history', orders, 0))",
        seed_only_orders="sum(IF(matched_by = 'seed', orders, 0))",
        unmatched_orders="sum(IF(matched_by IS NULL, orders, 0))",
    )


def same_day_changes(
    orders: DataFrame, versions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return orders whose dimension match is ambiguous because of an intraday version change.

    Such an order matches the version that started by midnight and ended during the order date.
    Grouping versions by their start and end dates finds that version without an as-of join.
    """

    def unpivot_boundaries(dimension: Dimension) -> DataFrame:
        return versions[dimension].selectExpr(
            f"{dimension.natural_key} AS natural_id",
            "start_at",
            "stack(2, start_at, true, end_at, false) AS (changed_at, begins)",
        )

    intraday_changes = (
        _union_dimensions(versions, unpivot_boundaries)
        .selectExpr("*", "CAST(changed_at AS DATE) AS order_date")
        .filter("changed_at > order_date")
    )
    daily_summary = summarize(
        intraday_changes,
        [key_hash(MEMBER_DAY_KEY), *MEMBER_DAY_KEY],
        matched_start_at="max(start_at) FILTER (WHERE start_at <= order_date)",
        day_end_start_at="max(start_at) FILTER (WHERE begins)",
        later_versions="count_if(begins)",
    )
    return (
        _unpivot_dimension_ids(orders, versions)
        .join(daily_summary, MEMBER_DAY_KEY)
        .select(
            *ORDER_KEY,
            *MEMBER_DAY_KEY,
            "matched_start_at",
            "day_end_start_at",
            "later_versions",
        )
    )


def dimension_integrity(versions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Count entities, versions and integrity violations per dimension. Violations should be zero.

    In a history without gaps or overlaps, each interior boundary ends one version and starts
    another. Counting boundaries checks this without sorting each entity's history.
    """

    def compute_counts(dimension: Dimension) -> DataFrame:
        key = dimension.natural_key
        dated_versions = versions[dimension].filter("start_at IS NOT NULL")
        boundaries = summarize(
            dated_versions.selectExpr(
                key, "stack(2, start_at, true, end_at, false) AS (moment, begins)"
            ),
            [key, "moment"],
            starts="count_if(begins)",
            ends="count_if(NOT begins)",
        )
        entity_checks = summarize(
            boundaries,
            [key],
            entity_count="1L",
            not_one_open_version="bigint(sum(IF(moment IS NULL, ends, 0)) != 1)",
            gaps_or_overlaps="""bigint(max(starts) > 1
                OR count_if(moment IS NOT NULL AND starts != ends) > 1)""",
        )
        key_checks = summarize(
            dated_versions,
            [f"{dimension.surrogate_key} AS key"],
            version_count="count(*)",
            empty_versions="count_if(end_at <= start_at)",
            ambiguous_keys=f"count(*) - bigint(count({dimension.surrogate_key}) = 1)",
        )
        return summarize(
            entity_checks.unionByName(key_checks, allowMissingColumns=True),
            [],
            **{name: f"coalesce(sum({name}), 0)" for name in INTEGRITY_COUNTS},
        )

    return _union_dimensions(versions, compute_counts)


def _union_dimensions(
    dimensions: Iterable[Dimension], build_df: Callable[[Dimension], DataFrame]
) -> DataFrame:
    return union_all(
        build_df(dimension).selectExpr(
            f"{literal(dimension.entity)} AS dimension_name", "*"
        )
        for dimension in dimensions
    )


def _unpivot_dimension_ids(
    orders: DataFrame, dimensions: Iterable[Dimension]
) -> DataFrame:
    """Return one row per order and dimension, with the order's natural key for that dimension."""
    map_entries = ", ".join(f"{literal(d.entity)}, {d.natural_key}" for d in dimensions)
    return orders.selectExpr(
        "*", f"explode(map({map_entries})) AS (dimension_name, natural_id)"
    )


def _daily_orders_with_coverage(
    orders: DataFrame, coverage: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Pre-aggregate orders by natural key and day to reduce skew, then join dimension coverage."""
    daily_orders = summarize(
        _unpivot_dimension_ids(orders, coverage),
        MEMBER_DAY_KEY,
        orders="count(*)",
        units="sum(quantity)",
    )
    return daily_orders.join(
        _union_dimensions(coverage, coverage.get), MEMBER_KEY, "left"
    )
