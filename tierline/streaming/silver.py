"""Validate, cast and deduplicate new Bronze rows, and load them into Silver."""

from pyspark.sql import DataFrame

from tierline.functions.sql import alias_expressions
from tierline.lakehouse import Lakehouse
from tierline.operators.quality import raw_field
from tierline.operators.touched import TouchedKeys
from tierline.plans.current_state import CurrentState
from tierline.plans.event_log import EventLog
from tierline.plans.feed import Feed
from tierline.plans.replica import Replica
from tierline.sources.tables import DELETED, Batch
from tierline.streaming.flow import run_flow, add_write_timestamp


def record_findings(lakehouse: Lakehouse, feed: Feed) -> None:
    """Append the feed's new rejected and suspicious rows to its data quality findings table."""
    bronze = lakehouse.appended(feed.bronze)
    table = lakehouse.appended(feed.findings_table)

    def write_batch(findings_df: DataFrame, batch: Batch) -> None:
        # Findings are sparse, so rebalance to avoid writing one small file per input split.
        table.append(
            add_write_timestamp(findings_df, "_checked_at").hint("rebalance"), batch
        )

    run_flow(
        feed.findings(bronze.stream(declared_only=False)), table, feed.name, write_batch
    )
    table.declare_whole()


def update_current_state(lakehouse: Lakehouse, state: CurrentState) -> None:
    """Upsert a feed's new valid rows into its current-state table.

    The highest-precedence row for each key is kept, regardless of arrival order or batching.
    """
    table = lakehouse.keyed(state.table)

    def write_batch(raw_df: DataFrame, batch: Batch) -> None:
        if table.commits():
            valid_df = add_write_timestamp(state.feed.accepted(raw_df))
            hot_keys = state.feed.hot_keys(raw_df)
            table.rewrite(
                valid_df,
                lambda existing_df: state.updated(existing_df, valid_df, hot_keys),
                batch,
            )
        else:
            table.replace(add_write_timestamp(state.winners(raw_df)), batch)

    run_flow(
        lakehouse.appended(state.feed.bronze).stream(), table, "upsert", write_batch
    )


def replay_rejected(lakehouse: Lakehouse, state: CurrentState) -> None:
    """Merge previously rejected rows that pass a feed's corrected data quality checks.

    Rows are ranked by their original timestamps, as if they had never been rejected. The findings are
    retained for auditing, Bronze is not read, and a second replay is a no-op.
    """
    table = lakehouse.keyed(state.table)
    findings = lakehouse.appended(state.feed.findings_table)
    field_exprs = {
        name: raw_field(name, dtype)
        for name, dtype in state.feed.bronze.columns.items()
    }
    rejected_df = (
        findings.read()
        .filter("_severity = 'rejected'")
        .selectExpr(*alias_expressions(field_exprs))
    )
    table.merge(add_write_timestamp(state.updates(table.read(), rejected_df)))


def update_replica(lakehouse: Lakehouse, replica: Replica) -> None:
    """Apply new CDC inserts, updates and deletes. Late changes never overwrite newer ones."""
    log = lakehouse.appended(replica.bronze)
    table = lakehouse.keyed(replica.table)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        changes_df = add_write_timestamp(replica.changes(batch_df, log.read_declared()))
        if table.commits():
            table.merge(changes_df, batch)
        else:
            table.replace(changes_df.filter(f"NOT {DELETED}").drop(DELETED), batch)

    run_flow(log.stream(), table, "changes", write_batch)


def log_events(lakehouse: Lakehouse, log: EventLog, feed: Feed) -> None:
    """Append one feed's new events to the log, enriched with current data from the other feeds.

    Events are deduplicated against the log itself, so duplicates are dropped however late they
    arrive, without a separate, ever-growing state store.
    """
    table = lakehouse.appended(log.table)
    other_feeds = [other for other in log.feeds if other != feed]

    def write_batch(raw_df: DataFrame, batch: Batch) -> None:
        lookup_dfs = [
            lakehouse.appended(other.bronze).read_declared() for other in other_feeds
        ]
        existing_df = table.read_commits(table.commits(batch.flow))
        if batch.number > 0:
            existing_df, *lookup_dfs = map(
                TouchedKeys(raw_df, [log.key]).rows_of, [existing_df, *lookup_dfs]
            )
        events_df = log.events_of(feed, raw_df, dict(zip(other_feeds, lookup_dfs)))
        table.append(
            add_write_timestamp(
                events_df.join(existing_df, [log.key, log.sequence], "left_anti")
            ),
            batch,
        )

    run_flow(lakehouse.appended(feed.bronze).stream(), table, feed.name, write_batch)
