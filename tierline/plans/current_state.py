"""SCD Type 1 Silver tables, where the latest row per key overwrites the previous one."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from tierline.operators.latest import (
    latest_by_small_groups,
    select_upserts,
    upsert_latest,
)
from tierline.operators.skew import HotKeys
from tierline.operators.touched import TouchedKeys
from tierline.plans.feed import LINEAGE, AUDIT_COLUMNS, Feed
from tierline.sources.tables import TableSpec


@dataclass(frozen=True, eq=False)
class CurrentState:
    """The latest valid row per key of a feed. Stale or rejected rows never overwrite it."""

    name: str
    comment: str
    feed: Feed

    @cached_property
    def table(self) -> TableSpec:
        """The table spec: the feed's typed columns plus lineage and audit columns."""
        columns = {**self.feed.checks.types, **LINEAGE, **AUDIT_COLUMNS}
        return TableSpec(self.name, self.comment, columns, self.feed.keys)

    @cached_property
    def precedence(self) -> list[str]:
        """The feed's precedence, with the source file as final tiebreaker since it is stored too."""
        exprs = [*self.feed.precedence, "_source_file", "_source_file_modified_at"]
        return list(dict.fromkeys(exprs))

    def winners(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest valid Bronze row per key for an initial load, range-partitioned by key."""
        valid_df = self.feed.accepted(raw_df)
        hot_keys = self.feed.hot_keys(raw_df)
        return latest_by_small_groups(
            valid_df, self.feed.keys, self.precedence, hot_keys, in_ranges=True
        )

    def updated(
        self, existing_df: DataFrame, incoming_df: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Return the result of upserting the validated ``incoming_df`` into ``existing_df``."""
        return upsert_latest(
            existing_df, incoming_df, self.feed.keys, self.precedence, hot_keys
        )

    def updates(self, existing_df: DataFrame, raw_df: DataFrame) -> DataFrame:
        """Return the parsed Bronze rows that add a new key or supersede an existing row."""
        incoming_df = self.feed.accepted(raw_df)
        matched_df = TouchedKeys(incoming_df, self.feed.keys).rows_of(existing_df)
        return select_upserts(matched_df, incoming_df, self.feed.keys, self.precedence)

    def with_repairs(self, repairs: Mapping[str, str]) -> "CurrentState":
        """Return a copy whose feed checks include additional repair expressions for raw strings."""
        checks = replace(
            self.feed.checks, repairs={**self.feed.checks.repairs, **repairs}
        )
        return replace(self, feed=replace(self.feed, checks=checks))
