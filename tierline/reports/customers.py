"""Reports on customers, their history and their contact details."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.contacts import (
    comparable_email,
    comparable_phone,
    normalize_phone,
)
from tierline.functions.sql import format_column_list, literal, format_in_list
from tierline.functions.times import date_literal, timestamp_literal
from tierline.operators.aggregate import summarize
from tierline.operators.components import component_roots
from tierline.operators.history import current_versions
from tierline.operators.latest import LatestSpec, key_hash, latest_by_specs
from tierline.operators.running import with_global_rank, with_running_aggregates
from tierline.operators.skew import find_hot_keys, lookup_join
from tierline.plans.customers import (
    ABC_CLASSES,
    ADDRESS,
    CRM,
    SCORE_RANGE,
    VALUE_CLASSES,
)
from tierline.plans.dimension import Dimension
from tierline.plans.sales import IS_SALE


def current_members(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Return the current version and total version count for each entity."""
    column_list = format_column_list([*dimension.log.attributes, "start_at"])
    key = dimension.natural_key
    return summarize(
        versions.filter("start_at IS NOT NULL"),
        [key_hash([key]), key],
        newest=f"max_by(struct({column_list}), start_at)",
        version_count="count(*)",
    ).select(key, "newest.*", "version_count")


def change_reasons(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Return the tracked columns that changed between consecutive versions, with values as strings.

    Versions are paired by matching ``start_at`` to the previous ``end_at``, which avoids sorting
    an entity's full history. An entity's first version produces no rows.
    """
    key = dimension.natural_key
    state_expr = f"struct({format_column_list(dimension.tracked)})"
    boundaries = versions.selectExpr(
        key,
        f"{state_expr} AS state",
        "stack(2, end_at, false, start_at, true) AS (changed_at, begins)",
    )
    changes = summarize(
        boundaries.filter("changed_at IS NOT NULL"),
        [key_hash([key, "changed_at"]), key, "changed_at"],
        old="first(state) FILTER (WHERE NOT begins)",
        new="first(state) FILTER (WHERE begins)",
    )
    diff_structs = ", ".join(
        f"""struct({literal(name)} AS column_name, string(old.{name}) AS old_value,
            string(new.{name}) AS new_value, old.{name} <=> new.{name} AS same)"""
        for name in dimension.tracked
    )
    return (
        changes.filter("old IS NOT NULL")
        .selectExpr(key, "changed_at", f"inline(array({diff_structs}))")
        .filter("NOT same")
        .drop("same")
    )


def address_history(raw_crm: DataFrame) -> DataFrame:
    """Return numbered address versions per customer, each with its latest contact details.

    Start times are not backdated.
    """
    hot_keys = find_hot_keys(raw_crm, "customer_id").with_slices(
        CRM.timed(raw_crm), CRM.sequence
    )
    addresses = CRM.runs(raw_crm, {name: name for name in ADDRESS}, hot_keys)
    return with_running_aggregates(
        addresses, CRM.keys, "start_at", {"version_no": ("sum", "1")}, hot_keys
    ).selectExpr(
        "customer_id",
        "int(version_no) AS version_no",
        *CRM.attributes,
        "start_at",
        "end_at",
        "event_count",
    )


def month_end_counts(history: DataFrame, year: int) -> DataFrame:
    """Count customers by region and value class as of the end of each month in ``year``."""

    def month_index(column: str) -> str:
        return f"(year({column}) - {year}) * 12 + month({column}) - 1"

    month_ranges = history.selectExpr(
        "*",
        f"greatest({month_index('start_at')}, 0) AS first_month",
        f"least({month_index('end_at')} - 1, 11) AS last_month",
        f"CASE WHEN credit_score {SCORE_RANGE} THEN credit_score END AS score",
    ).filter("first_month <= last_month")
    month_end = f"last_day(make_date({year}, month + 1, 1))"
    return summarize(
        month_ranges.selectExpr(
            "*", "explode(sequence(first_month, last_month)) AS month"
        ),
        [f"{month_end} AS month_end", "region", "abc_class"],
        customer_count="count(*)",
        scored_count="count(score)",
        mean_credit_score="avg(score)",
    )


def order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return current attributes and order totals for each customer in the dimension."""
    metrics = {
        "order_count": "count(*)",
        "webshop_orders": "count_if(order_source = 'webshop')",
        "refunded_orders": "count_if(status = 'refunded')",
        "product_count": "count(DISTINCT product_id)",
        "revenue": f"sum(IF({IS_SALE}, amount, 0))",
    }
    totals = summarize(
        orders,
        ["customer_id"],
        **metrics,
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
    )
    return (
        current_versions(customers)
        .select("customer_id", "country", "region", "credit_score", "abc_class")
        .join(totals, "customer_id", "left")
        .fillna(0, subset=list(metrics))
    )


def finance_classes(raw_classes: DataFrame) -> DataFrame:
    """Return each customer's latest dated Finance ``abc_class``, without validating its value."""
    return ABC_CLASSES.latest_accepted(raw_classes).select("customer_id", "abc_class")


def class_migration(raw_classes: DataFrame, year: int) -> DataFrame:
    """Count customer transitions between value classes for each quarter of ``year``."""
    quarter_starts = [
        date(year + quarter // 4, quarter % 4 * 3 + 1, 1) for quarter in range(5)
    ]
    specs = {
        f"before_{index}": LatestSpec(
            f"updated_at < {timestamp_literal(start)}", ABC_CLASSES.precedence
        )
        for index, start in enumerate(quarter_starts)
    }
    class_exprs = [f"""CASE WHEN {name} IS NULL THEN 'none'
            WHEN {name}.abc_class IN {format_in_list(VALUE_CLASSES)} THEN {name}.abc_class
            ELSE 'other' END""" for name in specs]
    quarter_structs = ", ".join(
        f"struct({date_literal(start)} AS quarter_start, {old} AS from_class, {new} AS to_class)"
        for start, old, new in zip(quarter_starts, class_exprs, class_exprs[1:])
    )
    transitions = latest_by_specs(
        ABC_CLASSES.accepted(raw_classes), ABC_CLASSES.keys, specs
    ).selectExpr(f"inline(array({quarter_structs}))")
    return summarize(
        transitions.filter("to_class != 'none'"),
        transitions.columns,
        customer_count="count(*)",
    )


def classes_from_revenue(orders: DataFrame, raw_classes: DataFrame) -> DataFrame:
    """Classify customers by revenue (top 20% A, next 30% B, rest C) and join Finance's class."""
    sales = orders.filter(f"{IS_SALE} AND customer_id IS NOT NULL")
    revenue = summarize(sales, ["customer_id"], revenue="round(sum(amount), 2)")
    ranked, customer_count = with_global_rank(
        revenue, [F.desc("revenue"), F.asc("customer_id")], "revenue_rank"
    )
    return ranked.join(finance_classes(raw_classes), "customer_id", "left").selectExpr(
        "customer_id",
        "revenue",
        "revenue_rank",
        f"""CASE WHEN 5 * revenue_rank <= {customer_count} THEN 'A'
            WHEN 2 * revenue_rank <= {customer_count} THEN 'B'
            ELSE 'C' END AS revenue_class""",
        "abc_class AS finance_class",
    )


def normalized_phones(raw_crm: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """Normalize CRM phone numbers to international format, adding the calling code if needed."""
    phones = raw_crm.select("customer_id", "country", "phone")
    return lookup_join(phones, calling_codes, "country").selectExpr(
        "customer_id",
        "country",
        "phone",
        f"{normalize_phone('phone', 'calling_code')} AS phone_international",
    )


def duplicate_groups(
    raw_crm: DataFrame, max_customers_per_contact: int = 10
) -> DataFrame:
    """Group duplicate customers into connected components by shared email or phone.

    Contacts shared by more than ``max_customers_per_contact`` customers are treated as placeholders
    and ignored. One customer over the limit is enough to detect this, so no more are collected.
    """
    crm_records = raw_crm.filter("customer_id IS NOT NULL")
    contacts_expr = f"array({comparable_email('email')}, {comparable_phone('phone')})"
    rank_expr = "dense_rank() OVER (PARTITION BY contact ORDER BY customer_id)"
    customer_contacts = (
        crm_records.selectExpr("customer_id", f"explode({contacts_expr}) AS contact")
        .filter("contact IS NOT NULL")
        .distinct()
        .selectExpr("*", f"{rank_expr} AS place")
        .filter(f"place <= {max_customers_per_contact + 1}")
    )
    edges = (
        summarize(customer_contacts, ["contact"], users="collect_list(customer_id)")
        .filter(f"size(users) BETWEEN 2 AND {max_customers_per_contact}")
        .selectExpr("array_min(users)", "explode(users)")
    )
    node_roots = component_roots(edges)
    component_sizes = summarize(node_roots, ["root"], size="count(*) + 1")
    components = lookup_join(node_roots, component_sizes, "root", "inner").unionByName(
        component_sizes.selectExpr("*", "root AS node")
    )
    return (
        crm_records.select("customer_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .selectExpr(
            "customer_id",
            "coalesce(root, customer_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
