"""Data quality reports for the source feeds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tierline.functions.sql import (
    alias_expressions,
    format_column_list,
    literal,
    union_all,
)
from tierline.functions.times import hours_between, truncate_to_month
from tierline.operators.aggregate import summarize
from tierline.operators.quality import (
    REJECTION,
    WARNING,
    evaluate_checks,
    raw_field,
    typed,
)
from tierline.operators.running import with_running_aggregates
from tierline.operators.skew import HotKeys, find_hot_keys, lookup_join
from tierline.plans.event_log import Bronze, EventLog, driven_by
from tierline.plans.feed import Feed
from tierline.plans.sales import ORDER_KEY, union_channels


def reconcile(bronze: Bronze, silver_keys: Mapping[Feed, Sequence[str]]) -> DataFrame:
    """Count each feed's rows that were rejected, warned about, superseded or kept in Silver.

    ``silver_keys`` maps each feed to the key columns of its Silver table.
    """

    def reconcile_feed(feed: Feed) -> DataFrame:
        key_counts = summarize(
            evaluate_checks(bronze[feed], feed.checks.tested_only),
            [*silver_keys[feed], f"{REJECTION} IS NULL AS accepted"],
            row_count="count(*)",
            warned=f"count({WARNING})",
        )
        return summarize(
            key_counts,
            [],
            feed=literal(feed.name),
            input_rows="coalesce(sum(row_count), 0)",
            rejected_rows="coalesce(sum(IF(accepted, 0, row_count)), 0)",
            warned_rows="coalesce(sum(IF(accepted, warned, 0)), 0)",
            accepted_rows="coalesce(sum(IF(accepted, row_count, 0)), 0)",
            silver_rows="count_if(accepted)",
        )

    feed_counts = union_all(map(reconcile_feed, bronze))
    return feed_counts.selectExpr("*", "accepted_rows - silver_rows AS superseded_rows")


def bad_values(findings: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Report counts and ingestion times of invalid raw values per rule, using only the findings."""
    value_cases = " ".join(
        f"WHEN {driven_by(feed)} AND _finding_reason = {literal(rule.reason)} "
        f"THEN {raw_field(rule.column)}"
        for feed in feeds
        for rule in feed.checks.rules
    )
    invalid_values = findings.selectExpr(
        "_driving_table",
        "_finding_reason",
        f"CASE {value_cases} END AS bad_value",
        f"{raw_field('_source_file')} AS source_file",
        f"{raw_field('_ingested_at', 'timestamp_ntz')} AS ingested_at",
    )
    return summarize(
        invalid_values,
        ["_driving_table", "_finding_reason", "bad_value"],
        finding_count="count(*)",
        file_count="count(DISTINCT source_file)",
        first_ingested_at="min(ingested_at)",
        last_ingested_at="max(ingested_at)",
    )


def rejected_orders_followup(bronze: Bronze) -> DataFrame:
    """Classify each order with a rejected row as missing, stale or resolved in Silver."""

    def flag_rejected_rows(feed: Feed) -> DataFrame:
        df = evaluate_checks(
            bronze[feed].filter("order_id IS NOT NULL"), feed.checks.tested_only
        )
        return df.selectExpr(
            "order_id",
            f"{feed.sequence} AS sent_at",
            f"{REJECTION} IS NOT NULL AS rejected",
        )

    orders = summarize(
        union_channels(flag_rejected_rows),
        ORDER_KEY,
        rejected_rows="count_if(rejected)",
        last_rejected_at="max(sent_at) FILTER (WHERE rejected)",
        last_accepted_at="max(sent_at) FILTER (WHERE NOT rejected)",
    )
    outcome_expr = """CASE
        WHEN last_accepted_at IS NULL THEN 'missing'
        WHEN last_rejected_at > last_accepted_at THEN 'stale'
        ELSE 'resolved'
    END"""
    return orders.filter("rejected_rows > 0").selectExpr(
        "*", f"{outcome_expr} AS outcome"
    )


def feed_lateness(bronze: Bronze) -> DataFrame:
    """Report ingestion delay and out-of-order row counts per feed and load month."""

    def select_arrivals(feed: Feed) -> DataFrame:
        sequence_type = {
            n: dtype for n, dtype in feed.checks.types.items() if n == feed.sequence
        }
        df = typed(bronze[feed], sequence_type).dropna(
            subset=[*feed.keys, feed.sequence]
        )
        return df.selectExpr(
            f"{literal(feed.name)} AS feed",
            *alias_expressions(
                {f"key_{index}": name for index, name in enumerate(feed.keys)}
            ),
            f"{feed.sequence} AS sequence",
            "_ingested_at",
        )

    arrivals = union_all(map(select_arrivals, bronze), pad=True)
    keys = [
        name for name in arrivals.columns if name not in ("sequence", "_ingested_at")
    ]
    leading_keys = union_all(
        df.selectExpr(f"{f.keys[0]} AS key_0") for f, df in bronze.items()
    )
    with_prior_max = union_all(
        _with_prior_max_sequence(arrivals.filter(condition), keys, hot_keys)
        for condition, hot_keys in find_hot_keys(leading_keys, "key_0").parts()
    )
    delay_hours = hours_between("sequence", "_ingested_at")
    return summarize(
        with_prior_max,
        ["feed", f"{truncate_to_month('_ingested_at')} AS load_month"],
        row_count="count(*)",
        out_of_order_rows="count_if(newest_before > sequence)",
        mean_delay_hours=f"avg({delay_hours})",
        max_delay_hours=f"max({delay_hours})",
    )


def enrichment_leaks(log: EventLog, bronze: Bronze) -> DataFrame:
    """Count events whose enrichment row is rejected, in the future or missing, per feed pair."""
    enrichment_structs = ", ".join(
        f"""struct({literal(feed.bronze.name)} AS enriching_table,
            {feed.name} IS NULL AS missing,
            {feed.name}._rejected AS rejected,
            {feed.name}.{log.sequence} > {log.sequence} AS future)""" for feed in bronze
    )
    events = union_all(
        df.selectExpr(
            log.key,
            log.sequence,
            "_driving_table",
            f"array({enrichment_structs}) AS lenders",
        ).distinct()
        for df, _ in log.beside_latest(bronze)
    )
    enrichments = events.selectExpr("_driving_table", "inline(lenders)").filter(
        "enriching_table != _driving_table"
    )
    return summarize(
        enrichments,
        ["_driving_table", "enriching_table"],
        event_count="count(*)",
        missing_count="count_if(missing)",
        rejected_count="count_if(rejected)",
        future_count="count_if(future)",
    )


def _with_prior_max_sequence(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add ``newest_before``, the maximum sequence for each row's key across earlier loads."""
    aggs = {"newest_before": ("max", "sequence")}
    if not hot_keys:
        return with_running_aggregates(
            df, keys, "_ingested_at", aggs, hot_keys, strictly_before=True
        )

    # A single load may contain most of a hot key's rows, so aggregate per load before sorting.
    loads = summarize(df, [*keys, "_ingested_at"], sequence="max(sequence)")
    loads = with_running_aggregates(
        loads, keys, "_ingested_at", aggs, hot_keys, strictly_before=True
    )
    join_key = f"struct({format_column_list(keys)}, _ingested_at) AS load"
    lookup_df = loads.selectExpr(join_key, "newest_before")
    return lookup_join(df.selectExpr("*", join_key), lookup_df, "load").drop("load")
