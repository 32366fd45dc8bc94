"""A Silver event log of the changes to one entity type, combined from several feeds."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.sql import (
    alias_expressions,
    format_column_list,
    literal,
    union_all,
)
from tierline.operators.history import collapse_runs
from tierline.operators.latest import LatestSpec, key_hash, latest_by, latest_by_specs
from tierline.operators.quality import REJECTION, evaluate_checks
from tierline.operators.running import with_running_aggregates
from tierline.operators.sizing import repartition_for_sorts
from tierline.operators.skew import HotKeys, find_hot_keys, lookup_join
from tierline.plans.feed import AUDIT_COLUMNS, Feed
from tierline.sources.tables import TableSpec

# Maps each feed to its raw Bronze DataFrame.
Bronze = Mapping[Feed, DataFrame]


def driven_by(feed: Feed) -> str:
    """Return a SQL predicate that matches events originating from ``feed``."""
    return f"_driving_table = {literal(feed.bronze.name)}"


@dataclass(frozen=True, eq=False)
class EventLog:
    """One event per feed, key and timestamp, enriched with the other feeds' latest attributes.

    The feeds share one string key and one sequence column and have no attribute in common. By
    default, enrichment uses the other feeds' latest rows even if they fail validation;
    ``validated_only`` excludes rejected rows. ``in_ranges`` uses range instead of hash
    partitioning, which costs a sampling pass but lets the result be written in key order without
    another shuffle.
    """

    name: str
    comment: str
    feeds: tuple[Feed, ...]
    validated_only: bool = False
    in_ranges: bool = False

    def __post_init__(self) -> None:
        if any(feed.checks.types[self.key] != "string" for feed in self.feeds):
            raise ValueError(
                f"{self.name}: the key {self.key} must be a string in every feed"
            )

    @property
    def key(self) -> str:
        """The entity key column."""
        return self.feeds[0].keys[0]

    @property
    def sequence(self) -> str:
        """The event time column."""
        return self.feeds[0].sequence

    @cached_property
    def attributes(self) -> dict[str, str]:
        """The attributes of all feeds, with their data types."""
        return {
            name: dtype
            for feed in self.feeds
            for name, dtype in feed.attributes.items()
        }

    @cached_property
    def tie_breaks(self) -> list[str]:
        """The tie-breakers for rows with the same feed, key and timestamp."""
        return list(
            dict.fromkeys(expr for feed in self.feeds for expr in feed.tie_breaks)
        )

    @cached_property
    def table(self) -> TableSpec:
        """The log's table spec; ``_driving_table`` holds each event's source Bronze table."""
        columns = {
            self.key: "string",
            **self.attributes,
            self.sequence: "timestamp_ntz",
            "_ingested_at": "timestamp_ntz",
            "_driving_table": "string",
            **AUDIT_COLUMNS,
        }
        return TableSpec(self.name, self.comment, columns, cluster_by=(self.key,))

    def rows(self, bronze: Bronze) -> DataFrame:
        """Union the typed rows with a non-null key, flagging those rejected by their feed."""
        feed_dfs = (
            evaluate_checks(
                raw_df.filter(f"{self.key} IS NOT NULL"), feed.checks
            ).selectExpr(
                self.key,
                *feed.attributes,
                self.sequence,
                "_ingested_at",
                f"{literal(feed.bronze.name)} AS _driving_table",
                f"{REJECTION} IS NOT NULL AS _rejected",
            )
            for feed, raw_df in bronze.items()
        )
        return union_all(feed_dfs, pad=True)

    def accepted(self, bronze: Bronze) -> DataFrame:
        """Union the rows that pass their feed's validation, including duplicates."""
        return self.rows(bronze).filter("NOT _rejected").drop("_rejected")

    def derive(self, bronze: Bronze) -> DataFrame:
        """Build the events of all feeds, as a single run over Bronze would write them."""
        return union_all(self._once(df) for df, _ in self.enriched_parts(bronze))

    def events_of(self, feed: Feed, raw_df: DataFrame, lookups: Bronze) -> DataFrame:
        """Build one feed's events, reducing lookup feeds to one row per key before the shuffle."""
        df = self.accepted({feed: raw_df})
        if lookups:
            latest_df = latest_by_specs(
                self.rows(lookups), [self.key], self._latest_picks(lookups)
            )
            lookup_cols = [
                f"{other.name}.{name}" for other in lookups for name in other.attributes
            ]
            df = lookup_join(df, latest_df.select(self.key, *lookup_cols), self.key)
        return latest_by(df, [self.key, self.sequence], feed.tie_breaks)

    def enriched_parts(self, bronze: Bronze) -> list[tuple[DataFrame, HotKeys]]:
        """Enrich the valid rows, including duplicates, with the other feeds' latest attributes.

        Regular and hot keys are returned separately, so later keyed steps need not split them again.
        """
        return [
            (self._filled(df), hot_keys) for df, hot_keys in self.beside_latest(bronze)
        ]

    def beside_latest(self, bronze: Bronze) -> Iterator[tuple[DataFrame, HotKeys]]:
        """Yield the valid rows with one struct per feed, holding its latest row for the key.

        Regular keys take one shuffle, which later keyed steps reuse. Rows with hot keys are not
        shuffled: their latest rows are aggregated to one row per hot key and broadcast.
        """
        specs = self._latest_picks(bronze)
        for df, hot_keys in self._parts(bronze):
            if hot_keys:
                latest = F.broadcast(latest_by_specs(df, [self.key], specs))
                yield df.join(latest, self.key, "left").filter(
                    "NOT _rejected"
                ), hot_keys
            else:
                latest = {
                    name: f"{spec.sql} OVER ({self._by_key})"
                    for name, spec in specs.items()
                }
                yield df.selectExpr("*", *alias_expressions(latest)).filter(
                    "NOT _rejected"
                ), hot_keys

    def replay_daily(self, bronze: Bronze) -> DataFrame:
        """Rebuild the log as daily runs would have written it, with each event's ``run_date``.

        Rows with hot keys are pre-aggregated to one per key and day, and only those are sorted.
        """
        specs = self._latest_picks(bronze)
        day_keys = [self.key, "run_date"]
        window = f"OVER ({self._by_key} ORDER BY run_date)"

        def enrich_as_of_run_date(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
            df = df.selectExpr("*", "CAST(_ingested_at AS DATE) AS run_date")
            if not hot_keys:
                latest = alias_expressions(
                    {name: f"{spec.sql} {window}" for name, spec in specs.items()}
                )
                as_of_df = df.selectExpr("*", *latest).filter("NOT _rejected")
                return self._once(self._filled(as_of_df, "run_date"))
            daily_df = latest_by_specs(df, day_keys, specs).selectExpr(
                *day_keys,
                *alias_expressions({name: f"max({name}) {window}" for name in specs}),
            )
            salted_df = hot_keys.scatter(self._once(df.filter("NOT _rejected")))
            return self._filled(
                salted_df.join(hot_keys.replicate(daily_df), [*day_keys, "_salt"]),
                "run_date",
            )

        return union_all(starmap(enrich_as_of_run_date, self._parts(bronze)))

    def point_in_time(self, bronze: Bronze, tracked: tuple[str, ...]) -> DataFrame:
        """Build point-in-time versions of the ``tracked`` attributes, with no look-ahead.

        A feed's state at an instant is the running maximum of its events, compared by time first.
        """
        keys, time_col = [self.key], self.sequence
        feed_cols = {
            feed: [name for name in tracked if name in feed.attributes]
            for feed in bronze
        }
        state_aggs = {
            feed.name: (
                "max",
                f"IF({driven_by(feed)}, struct({format_column_list([time_col, *names])}), NULL)",
            )
            for feed, names in feed_cols.items()
        }
        value_cols = [
            f"{feed.name}.{name}" for feed, names in feed_cols.items() for name in names
        ]

        def build_versions(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
            events_df = self._once(df.filter("NOT _rejected"))
            hot_keys = hot_keys.with_slices(df, time_col)
            as_of_df = with_running_aggregates(
                events_df, keys, time_col, state_aggs, hot_keys
            )
            timeline_df = as_of_df.select(
                *keys, time_col, "_driving_table", *value_cols
            )
            runs_df = collapse_runs(
                timeline_df,
                keys,
                time_col,
                tracked,
                hot_keys,
                precedence=["_driving_table"],
            )
            return runs_df.select(*keys, *tracked, "start_at", "end_at")

        return union_all(starmap(build_versions, self._parts(bronze)))

    @property
    def _by_key(self) -> str:
        return f"PARTITION BY {key_hash([self.key])}, {self.key}"

    def _parts(self, bronze: Bronze) -> Iterator[tuple[DataFrame, HotKeys]]:
        """Split the rows into regular keys, repartitioned by key, and any hot keys, unshuffled."""
        keys_df = union_all(raw_df.select(self.key) for raw_df in bronze.values())
        for condition, hot_keys in find_hot_keys(keys_df, self.key).parts():
            df = self.rows(
                {feed: raw_df.filter(condition) for feed, raw_df in bronze.items()}
            )
            if not hot_keys:
                df = repartition_for_sorts(
                    df, self.key, bronze.values(), in_ranges=self.in_ranges
                )
            yield df, hot_keys

    def _latest_picks(self, bronze: Bronze) -> dict[str, LatestSpec]:
        """Map each feed name to the spec that selects the row used to enrich the other feeds."""
        row_filter = "NOT _rejected" if self.validated_only else "true"
        return {
            feed.name: LatestSpec(
                f"{driven_by(feed)} AND {row_filter}", feed.precedence, ["_rejected"]
            )
            for feed in bronze
        }

    def _once(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one row per feed, key and timestamp."""
        return latest_by(
            df, [self.key, self.sequence, "_driving_table"], self.tie_breaks
        )

    def _filled(self, joined_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Keep each event's own attributes and fill the rest from the other feeds' structs."""
        exprs = {
            name: f"IF({driven_by(feed)}, {name}, {feed.name}.{name})"
            for feed in self.feeds
            for name in feed.attributes
        }
        return joined_df.selectExpr(
            self.key,
            *alias_expressions(exprs),
            self.sequence,
            "_ingested_at",
            "_driving_table",
            *extra_cols,
        )
