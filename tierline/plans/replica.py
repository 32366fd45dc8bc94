"""A Silver replica of a source database table, kept up to date from its CDC log."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tierline.operators.aggregate import summarize
from tierline.operators.latest import latest_by
from tierline.operators.touched import TouchedKeys
from tierline.plans.feed import AUDIT_COLUMNS
from tierline.sources.tables import DELETED, TableSpec

CDC_COLUMNS = {"change_no": "bigint", "changed_at": "timestamp_ntz"}


@dataclass(frozen=True, eq=False)
class Replica:
    """The latest state of each key, by highest ``change_no``. Values are not validated.

    Each change in the Bronze table ``log`` holds a full row image or has ``operation`` 'delete'.
    """

    name: str
    comment: str
    log: str
    columns: Mapping[str, str]
    keys: tuple[str, ...]

    @cached_property
    def bronze(self) -> TableSpec:
        """The spec of the Bronze table, which holds all captured changes."""
        columns = {**CDC_COLUMNS, "operation": "string", **self.columns}
        comment = f"The captured changes behind {self.name}."
        return TableSpec(
            self.log, comment, columns, cluster_by=self.keys, evolving=True
        )

    @cached_property
    def table(self) -> TableSpec:
        """The spec of the replica table: current rows with the metadata of their last change."""
        columns = {**self.columns, **CDC_COLUMNS, **AUDIT_COLUMNS}
        return TableSpec(self.name, self.comment, columns, self.keys)

    def changes(self, batch_df: DataFrame, log_df: DataFrame) -> DataFrame:
        """Return the upserts and deletes to merge for ``batch_df``, a subset of ``log_df``.

        The full log retains every delete, so the table needs no tombstones to ignore stale changes
        that arrive late.
        """
        history_df = TouchedKeys(batch_df, self.keys).rows_of(
            log_df.select(*self.keys, "change_no")
        )
        max_change_df = summarize(history_df, self.keys, change_no="max(change_no)")
        candidates_df = latest_by(batch_df, self.keys, ["change_no"])
        latest_df = candidates_df.join(
            max_change_df, [*self.keys, "change_no"], "left_semi"
        )
        return latest_df.selectExpr(
            *self.columns, *CDC_COLUMNS, f"operation <=> 'delete' AS {DELETED}"
        )
