"""Parse raw rows, validate them against ordered data quality rules and report the violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tierline.functions.parsing import PARSERS_BY_TYPE
from tierline.functions.sql import compute_once, literal, quoted

REJECTION = "_rejection_reason"
WARNING = "_warning_reason"


@dataclass(frozen=True)
class Rule:
    """A data quality rule, violated when SQL predicate ``broken_if`` holds on parsed ``column``."""

    reason: str
    column: str
    broken_if: str


def required(reason: str, column: str) -> Rule:
    """Build a rule that requires a column to be non-null after parsing."""
    return Rule(reason, column, f"{column} IS NULL")


def first_violation_expr(rules: Sequence[Rule]) -> str:
    """Return SQL that yields the reason of the first violated rule, or null if all rules pass."""
    if not rules:
        return "CAST(NULL AS STRING)"
    branches = " ".join(
        f"WHEN {rule.broken_if} THEN {literal(rule.reason)}" for rule in rules
    )
    return f"CASE {branches} END"


@dataclass(frozen=True)
class Checks:
    """The column types, rejection rules and warning rules of a feed.

    Rejected rows are excluded downstream. Rows with warnings are kept and also reported.
    ``repairs`` maps a typed column to a SQL expression that cleans its raw string before parsing.
    """

    types: Mapping[str, str]
    reject: tuple[Rule, ...] = ()
    warn: tuple[Rule, ...] = ()
    repairs: Mapping[str, str] = field(default_factory=dict)

    @property
    def rules(self) -> tuple[Rule, ...]:
        """The rejection rules followed by the warning rules."""
        return self.reject + self.warn

    @property
    def tested_only(self) -> "Checks":
        """A copy that parses only the columns used by rules, so the others can be pruned."""
        return replace(
            self, types={rule.column: self.types[rule.column] for rule in self.rules}
        )


def typed(
    raw_df: DataFrame,
    types: Mapping[str, str],
    repairs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse string columns into their target types. Unparseable values become null."""
    source_exprs = {name: quoted(name) for name in types} | dict(repairs or {})
    return compute_once(
        raw_df,
        {
            name: PARSERS_BY_TYPE[data_type](f"CAST({source_exprs[name]} AS STRING)")
            for name, data_type in types.items()
            if data_type != "string"
        },
    )


def evaluate_checks(raw_df: DataFrame, checks: Checks) -> DataFrame:
    """Parse all rows and add independently evaluated rejection and warning reasons."""
    return typed(raw_df, checks.types, checks.repairs).selectExpr(
        "*", *_reason_exprs(checks)
    )


def accepted(raw_df: DataFrame, checks: Checks) -> DataFrame:
    """Return the parsed rows that pass all rejection rules."""
    return typed(raw_df, checks.types, checks.repairs).filter(
        f"{first_violation_expr(checks.reject)} IS NULL"
    )


def classify(raw_df: DataFrame, checks: Checks) -> DataFrame:
    """Add independently evaluated rejection and warning reasons, leaving raw columns unchanged."""
    return _with_reasons(raw_df, checks).select("_raw.*", REJECTION, WARNING)


def findings(raw_df: DataFrame, checks: Checks, driving_table: str) -> DataFrame:
    """Return one finding per row that violates a rule, in a schema shared by all feeds.

    Rejections take precedence over warnings. ``_row_data`` holds the whole raw row as a variant, so
    it stays queryable by field as the feed's schema evolves.
    """
    is_rejected = f"{REJECTION} IS NOT NULL"
    reject_sql = literal(first_violation_expr(checks.reject))
    warn_sql = literal(first_violation_expr(checks.warn))
    return (
        _with_reasons(raw_df, checks)
        .filter(f"{is_rejected} OR {WARNING} IS NOT NULL")
        .selectExpr(
            f"{literal(driving_table)} AS _driving_table",
            f"IF({is_rejected}, 'rejected', 'warning') AS _severity",
            f"coalesce({REJECTION}, {WARNING}) AS _finding_reason",
            f"IF({is_rejected}, {reject_sql}, {warn_sql}) AS _finding_reason_expr",
            "to_variant_object(_raw) AS _row_data",
        )
    )


def raw_field(name: str, data_type: str = "string") -> str:
    """Return SQL that extracts a field from a finding's raw row, or null if it is missing."""
    return f"try_variant_get(_row_data, {literal('$.' + name)}, '{data_type}')"


def _reason_exprs(checks: Checks) -> tuple[str, str]:
    return (
        f"{first_violation_expr(checks.reject)} AS {REJECTION}",
        f"{first_violation_expr(checks.warn)} AS {WARNING}",
    )


def _with_reasons(raw_df: DataFrame, checks: Checks) -> DataFrame:
    checked_types = checks.tested_only.types
    projected_df = raw_df.selectExpr("struct(*) AS _raw", *map(quoted, checked_types))
    return typed(projected_df, checked_types, checks.repairs).selectExpr(
        "_raw", *_reason_exprs(checks)
    )
