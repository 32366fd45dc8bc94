"""Build Gold dimensions from Silver event logs."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from tierline.functions.times import timestamp_literal
from tierline.lakehouse import Lakehouse
from tierline.operators.sizing import repartition_for_sorts
from tierline.operators.skew import find_hot_keys
from tierline.operators.touched import TouchedKeys
from tierline.plans.dimension import Dimension
from tierline.sources.tables import Batch, KeyedTable
from tierline.streaming.flow import run_flow, add_write_timestamp


def update_dimension(lakehouse: Lakehouse, dimension: Dimension) -> None:
    """Incrementally update a dimension from its event log.

    The initial load builds versions from the full log and seeds its entities. It records which log
    commits it read, which pins the seeds permanently. Later runs recompute only the entities with new
    events, using their full event history, and merge the versions that changed.
    """
    log = lakehouse.appended(dimension.log.table)
    table = lakehouse.keyed(dimension.table)
    key = dimension.natural_key
    if not log.is_whole():
        raise RuntimeError(f"{log.spec.name} is being rebuilt; update it first")

    def run_initial_load(batch: Batch) -> None:
        commits = log.commits()
        events_df = log.read_commits(commits)
        hot_keys = find_hot_keys(events_df, key)
        if not hot_keys:
            # Range partitioning suits both versioning and the write, but puts a hot key in one task.
            events_df = repartition_for_sorts(
                events_df, key, [events_df], in_ranges=True
            )
        versions_df = dimension.fold(events_df, hot_keys)
        _publish(
            table,
            dimension,
            versions_df,
            batch,
            seeded_from=commits if dimension.seeded else [],
        )

    def merge_new_events(new_events_df: DataFrame, batch: Batch) -> None:
        touched_keys = TouchedKeys(new_events_df, [key])
        events_df = touched_keys.rows_of(log.read())
        seeds_df = dimension.seeds(
            touched_keys.rows_of(log.read_commits(table.notes()["seeded_from"]))
        )
        versions_df = dimension.refold(
            events_df, seeds_df, find_hot_keys(events_df, key)
        )
        table.merge(
            add_write_timestamp(
                dimension.changes(touched_keys.rows_of(table.read()), versions_df)
            ),
            batch,
        )

    def write_batch(new_events_df: DataFrame, batch: Batch) -> None:
        if batch.number == 0:
            run_initial_load(batch)
        else:
            merge_new_events(new_events_df, batch)

    run_flow(log.stream().select(key), table, "events", write_batch)


def rebuild_dimension(
    lakehouse: Lakehouse,
    dimension: Dimension,
    *,
    loaded_before: date | None = None,
    keep_keys: bool = True,
) -> None:
    """Rebuild a dimension directly from Bronze in one batch job, bypassing its event log.

    This is the fastest way to backfill or repair a dimension. Incremental updates resume from their
    checkpoint and change only entities with new events. ``loaded_before`` excludes later loads but
    does not remove them from the log, so they are reapplied once their entity gets a new event.
    """
    ingestion_filter = (
        f"_ingested_at < {timestamp_literal(loaded_before)}"
        if loaded_before
        else "true"
    )
    bronze_by_feed = {
        feed: lakehouse.appended(feed.bronze).read_declared().filter(ingestion_filter)
        for feed in dimension.log.feeds
    }
    log_commits = (
        lakehouse.appended(dimension.log.table).commits() if dimension.seeded else []
    )
    table = lakehouse.keyed(dimension.table)
    versions_df = dimension.derive(bronze_by_feed, in_ranges=True)
    _publish(
        table, dimension, versions_df, keep_keys=keep_keys, seeded_from=log_commits
    )


def add_unknown_member(lakehouse: Lakehouse, dimension: Dimension) -> None:
    """Insert the dimension's unknown member row if missing. Updates and rebuilds preserve it."""
    table = lakehouse.keyed(dimension.table)
    if not table.notes().get("has_unknown_member"):
        table.merge(
            add_write_timestamp(dimension.unknown_member(lakehouse.spark)),
            has_unknown_member=True,
        )


def _publish(
    table: KeyedTable,
    dimension: Dimension,
    versions_df: DataFrame,
    batch: Batch | None = None,
    keep_keys: bool = True,
    **metadata: Any,
) -> None:
    """Overwrite a dimension, optionally preserving surrogate keys. Keys are never reissued."""
    dimension_df = dimension.with_keys(
        versions_df, table.read() if keep_keys else table.read().limit(0)
    )
    if table.notes().get("has_unknown_member"):
        dimension_df = dimension_df.unionByName(dimension.unknown_member(table.spark))
    table.replace(add_write_timestamp(dimension_df), batch, **metadata)
