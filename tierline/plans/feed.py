"""A feed: one entity delivered by one source system."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from tierline.functions.sql import format_column_list, with_columns
from tierline.functions.times import earliest_first_priority, ceil_to_day
from tierline.operators import quality
from tierline.operators.history import collapse_runs
from tierline.operators.latest import key_hash, latest_by
from tierline.operators.skew import HotKeys, find_hot_keys
from tierline.sources.tables import TableSpec

LINEAGE = {
    "_source_file": "string",
    "_source_file_modified_at": "timestamp_ntz",
    "_ingested_at": "timestamp_ntz",
}
AUDIT_COLUMNS = {"_updated_at": "timestamp_ntz"}
FINDING_COLUMNS = {
    "_driving_table": "string",
    "_severity": "string",
    "_finding_reason": "string",
    "_finding_reason_expr": "string",
    "_row_data": "variant",
    "_checked_at": "timestamp_ntz",
}


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed whose rows hold the state of the entity identified by ``keys`` as of ``sequence``.

    ``hints`` sets the Bronze types of optional fields, which would otherwise be inferred from the
    files. ``bronze_only`` columns are not propagated beyond Bronze.
    """

    source: str
    entity: str
    checks: quality.Checks
    keys: tuple[str, ...]
    sequence: str
    hints: Mapping[str, str] = field(default_factory=dict)
    bronze_only: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The feed name, combining source and entity, e.g. ``sap_orders``."""
        return f"{self.source}_{self.entity}"

    @cached_property
    def raw_columns(self) -> dict[str, str]:
        """The feed's source columns, stored in Bronze as strings since any value may be invalid."""
        return dict.fromkeys(self.checks.types, "string")

    @cached_property
    def declared_fields(self) -> dict[str, str]:
        """The declared ingestion schema: the raw columns plus the schema hints."""
        return self.raw_columns | self.hints

    @cached_property
    def attributes(self) -> dict[str, str]:
        """The typed columns, excluding key, sequence and Bronze-only columns."""
        excluded = {*self.keys, self.sequence, *self.bronze_only}
        return {
            name: dtype
            for name, dtype in self.checks.types.items()
            if name not in excluded
        }

    @property
    def tie_breaks(self) -> list[str]:
        """The tie-breakers within a key and timestamp: earliest ingestion, then greatest values."""
        return [earliest_first_priority("_ingested_at"), *self.attributes]

    @property
    def precedence(self) -> list[str]:
        """The ordering that selects the latest row per key: sequence, then the tie-breakers."""
        return [self.sequence, *self.tie_breaks]

    @cached_property
    def bronze(self) -> TableSpec:
        """The spec of the Bronze table, which holds every delivered line."""
        return TableSpec(
            f"bronze.{self.name}",
            f"The {self.entity} lines from {self.source}, as delivered.",
            self.raw_columns | LINEAGE,
            cluster_by=self.keys,
            evolving=True,
        )

    @cached_property
    def findings_table(self) -> TableSpec:
        """The spec of the data quality findings table, kept outside the reporting schemas."""
        return TableSpec(
            f"silver_data_quality.{self.name}_findings",
            f"The rows of {self.bronze.name} that broke a rule.",
            FINDING_COLUMNS,
        )

    def accepted(self, raw_df: DataFrame) -> DataFrame:
        """Return the typed rows that pass validation, with their lineage columns."""
        return quality.accepted(raw_df, self.checks).select(
            *self.checks.types, *LINEAGE
        )

    def hot_keys(self, raw_df: DataFrame) -> HotKeys:
        """Find the typed values of the first key column that have too many rows for one task."""
        key = self.keys[0]
        rules = tuple(
            rule for rule in self.checks.reject if rule.broken_if == f"{key} IS NULL"
        )
        checks = quality.Checks(
            {key: self.checks.types[key]}, rules, repairs=self.checks.repairs
        )
        return find_hot_keys(quality.accepted(raw_df, checks), key)

    def findings(self, raw_df: DataFrame) -> DataFrame:
        """Return the data quality findings: rejected rows and rows with warnings."""
        return quality.findings(raw_df, self.checks, self.bronze.name)

    def timed(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows with a non-null sequence timestamp."""
        return self.accepted(raw_df).filter(f"{self.sequence} IS NOT NULL")

    def runs(
        self,
        raw_df: DataFrame,
        tracked: Mapping[str, str],
        hot_keys: HotKeys,
        upcoming: Sequence[str] = (),
    ) -> DataFrame:
        """Collapse each key's consecutive valid rows with equal ``tracked`` values into runs."""
        df = with_columns(self.timed(raw_df), tracked)
        return collapse_runs(
            df,
            self.keys,
            self.sequence,
            list(tracked),
            hot_keys,
            precedence=self.tie_breaks,
            upcoming=upcoming,
        )

    def in_force_by_day(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows that are a key's latest at some midnight, for an as-of join."""
        dated_df = self.timed(raw_df).selectExpr(
            "*", f"{ceil_to_day(self.sequence)} AS _day"
        )
        window = f"PARTITION BY {key_hash(self.keys)}, {format_column_list(self.keys)} ORDER BY _day"
        return latest_by(dated_df, [*self.keys, "_day"], self.precedence).selectExpr(
            *self.keys,
            *self.attributes,
            f"{self.sequence} AS start_at",
            f"lead({self.sequence}) OVER ({window}) AS end_at",
        )

    def latest_accepted(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest valid row for each key."""
        return latest_by(self.accepted(raw_df), self.keys, self.precedence).select(
            *self.checks.types
        )

    def latest_known(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest typed row for each key, whether or not it passes validation."""
        checked_df = quality.evaluate_checks(
            raw_df.dropna(subset=list(self.keys)), self.checks
        )
        return latest_by(checked_df, self.keys, self.precedence).select(
            *self.checks.types
        )
