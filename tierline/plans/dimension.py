"""SCD Type 2 dimensions with surrogate keys, built from event logs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.sql import (
    alias_expressions,
    literal,
    typed_nulls,
    union_all,
    with_columns,
)
from tierline.functions.times import earliest_first_priority, timestamp_literal
from tierline.operators.aggregate import summarize
from tierline.operators.changes import align_snapshots
from tierline.operators.history import collapse_runs
from tierline.operators.latest import latest_by
from tierline.operators.skew import HotKeys
from tierline.plans.event_log import Bronze, EventLog, driven_by
from tierline.plans.feed import AUDIT_COLUMNS, Feed
from tierline.sources.tables import DELETED, ChangeSet, TableSpec

# Seeded first versions are backdated to this date so that facts predating all events still match.
SEED_START = timestamp_literal(date(1900, 1, 1))

# The unknown member, referenced by facts that have no matching version.
UNKNOWN_KEY = -1
UNKNOWN_ID = "UNKNOWN"


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension that versions ``tracked`` attributes (Type 2) and overwrites the rest in place.

    ``entity`` is the prefix of the key columns in fact tables, as in ``customer_key``. When an
    entity's events share a timestamp, the feed listed first in ``preferred`` takes precedence.
    """

    name: str
    comment: str
    entity: str
    log: EventLog
    tracked: tuple[str, ...]
    preferred: tuple[Feed, ...] = ()
    seeded: bool = True

    @property
    def natural_key(self) -> str:
        """Name of the column that holds the source system ID."""
        return self.log.key

    @property
    def surrogate_key(self) -> str:
        """Name of the column that uniquely identifies a version."""
        return f"{self.entity}_key"

    @property
    def start_column(self) -> str:
        """Name of the fact column that holds the start time of the referenced version."""
        return f"{self.entity}_start_at"

    @property
    def identity(self) -> list[str]:
        """Columns that identify a version. Its surrogate key is stable while they are unchanged."""
        return [self.natural_key, "start_at"]

    @cached_property
    def version_columns(self) -> dict[str, str]:
        """Names and types of the columns derived solely from events."""
        time_cols = ["start_at", "end_at", self.log.sequence, "_ingested_at"]
        return {
            self.natural_key: "string",
            **self.log.attributes,
            **dict.fromkeys(time_cols, "timestamp_ntz"),
        }

    @cached_property
    def table(self) -> TableSpec:
        """The table spec of the dimension."""
        columns = {
            self.surrogate_key: "bigint",
            **self.version_columns,
            **AUDIT_COLUMNS,
        }
        keys = (self.surrogate_key,)
        cluster_by = tuple(self.identity)
        return TableSpec(
            self.name, self.comment, columns, keys, cluster_by, numbered=True
        )

    def fold(
        self, events: DataFrame, hot_keys: HotKeys, *, repeats: bool = False
    ) -> DataFrame:
        """Build versions for an initial load, seeding every entity if seeding is enabled.

        A seed is a copy of the first event, so here it only backdates the first version's start.
        Set ``repeats`` if the events have not yet been deduplicated by the event log.
        """
        runs = self._runs(
            events, self.log.sequence, hot_keys, self.log.tie_breaks if repeats else []
        )
        if self.seeded:
            runs = with_columns(
                runs,
                {"start_at": f"IF(is_first, least(start_at, {SEED_START}), start_at)"},
            )
        return runs.select(*self.version_columns)

    def derive(self, bronze: Bronze, *, in_ranges: bool = False) -> DataFrame:
        """Build initial-load versions directly from Bronze, deduplicating events in the process."""
        parts = replace(self.log, in_ranges=in_ranges).enriched_parts(bronze)
        return union_all(
            self.fold(events, hot_keys, repeats=True) for events, hot_keys in parts
        )

    def seeds(self, initial_events: DataFrame) -> DataFrame:
        """Return each entity's earliest initial-load event, provided it is after ``SEED_START``."""
        sequence_col = self.log.sequence
        precedence = [
            earliest_first_priority(sequence_col),
            *map(driven_by, self.preferred),
        ]
        return latest_by(initial_events, [self.natural_key], precedence).filter(
            f"{sequence_col} > {SEED_START}"
        )

    def refold(
        self, events: DataFrame, seeds: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Rebuild versions in an incremental load from the entities' full history and existing seeds.

        Stored versions are not sufficient: events A, A collapse into one version, losing the time
        at which to revert to A if a late-arriving B falls between them.
        """
        seeded_events = events.selectExpr(
            "*", f"{self.log.sequence} AS _at", "true AS _real"
        ).unionByName(seeds.selectExpr("*", f"{SEED_START} AS _at", "false AS _real"))
        if not hot_keys:
            # Repartition first so that collapse_runs adds its helper columns after the shuffle.
            seeded_events = seeded_events.repartition(self.natural_key)
        runs = self._runs(
            seeded_events, "_at", hot_keys, ["_real"] if self.seeded else []
        )
        return runs.select(*self.version_columns)

    def coverage(
        self, events: DataFrame, versions: DataFrame | None = None
    ) -> DataFrame:
        """Return ``first_event_at`` and ``first_start_at`` for each ``natural_id``.

        Versions are contiguous, so these timestamps determine whether and why a fact matches one.
        If ``versions`` is omitted, start times are computed as for an initial load.
        """
        group_exprs = [f"{self.natural_key} AS natural_id"]
        first_event_times = summarize(
            events, group_exprs, first_event_at=f"min({self.log.sequence})"
        )
        if versions is not None:
            first_start_times = summarize(
                versions, group_exprs, first_start_at="min(start_at)"
            )
            return first_event_times.join(first_start_times, "natural_id", "right")
        start_expr = (
            f"least(first_event_at, {SEED_START})" if self.seeded else "first_event_at"
        )
        return first_event_times.selectExpr("*", f"{start_expr} AS first_start_at")

    def with_keys(self, versions: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Look up surrogate keys in ``existing_df``. New versions have a null key until written."""
        existing_keys = existing_df.select(*self.identity, self.surrogate_key)
        return versions.join(existing_keys, self.identity, "left")

    def changes(self, existing_df: DataFrame, versions: DataFrame) -> DataFrame:
        """Return the changed rows to merge into ``existing_df`` so that it matches ``versions``."""
        key = self.surrogate_key
        value_cols = [
            name for name in self.version_columns if name not in self.identity
        ]
        existing_versions = existing_df.filter(f"{key} != {UNKNOWN_KEY}")
        return (
            align_snapshots(
                existing_versions,
                versions,
                self.identity,
                value_cols,
                also_before=[key],
            )
            .filter("NOT (old <=> new)")
            .selectExpr(key, *self.identity, "new.*", f"new IS NULL AS {DELETED}")
        )

    def shifted_starts(self, changes: ChangeSet) -> DataFrame:
        """Return the keys and start time of each inserted or deleted version.

        A fact references the latest version starting on or before its date, so only these changes
        can affect its foreign key.
        """
        before, after = (
            df.select(self.surrogate_key, *self.identity) for df in changes
        )
        return before.union(after).groupBy(*before.columns).count().filter("count = 1")

    def unknown_member(self, spark: SparkSession) -> DataFrame:
        """Build the unknown member row. Its start is null, so point-in-time joins never match it."""
        key_exprs = {
            self.surrogate_key: f"{UNKNOWN_KEY}L",
            self.natural_key: literal(UNKNOWN_ID),
        }
        column_exprs = typed_nulls(self.version_columns) | key_exprs
        return spark.range(1, numPartitions=1).selectExpr(
            *alias_expressions(column_exprs)
        )

    def _runs(
        self,
        events: DataFrame,
        time_col: str,
        hot_keys: HotKeys,
        tiebreakers: Sequence[str],
    ) -> DataFrame:
        precedence = [*map(driven_by, self.preferred), *tiebreakers]
        return collapse_runs(
            events,
            [self.natural_key],
            time_col,
            self.tracked,
            hot_keys,
            precedence=precedence,
        )
