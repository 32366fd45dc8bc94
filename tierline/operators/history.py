"""Collapse timestamped events into SCD Type 2 versions.

The algorithm works on *partial runs*: consecutive events of a key with equal tracked columns. A
partial run has the columns of its last event, plus its ``_first`` event, its ``event_count`` and,
once it is closed, the ``_next`` event. Each event starts as a partial run, and adjacent ones are
then merged.

Non-hot keys are collapsed in one sorted pass. The events of a hot key are first deduplicated on the
map side and collapsed per time slice. Runs strictly inside a slice are then final; only the first
and last can continue in another slice. The per-key pass therefore processes at most two rows per
slice of a hot key, even if that key accounts for most of the events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierline.functions.sql import format_column_list, quoted, with_columns
from tierline.operators.latest import key_hash, latest_by
from tierline.operators.skew import HotKeys


def collapse_runs(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
    hot_keys: HotKeys,
    *,
    precedence: Sequence[str] = (),
    upcoming: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive events with equal ``tracked_cols``.

    Comparisons are null-safe, and reverting to earlier values starts a new run. ``time_col`` must
    not be null. Events must be unique per key and timestamp unless ``precedence`` is given to break
    ties. ``hot_keys`` must refer to one of the ``keys``.

    Each run has all columns of its last event, so untracked columns are overwritten, plus:

    * ``start_at``, the time of its first event, and ``end_at``, the next run's start or null;
    * ``event_count``, and ``is_first``, true for the earliest run of its key;
    * ``next_<column>`` for each column in ``upcoming``: its value in the event that closed the run.
    """
    boundary_expr = f"struct({format_column_list([time_col, *upcoming])})"

    def to_partial_runs(df: DataFrame, slice_expr: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"{key_hash(keys)} AS _hash",
            f"{slice_expr} AS _slice",
            f"{boundary_expr} AS _first",
            f"IF(false, {boundary_expr}, NULL) AS _next",
            "1L AS event_count",
        )

    # A null slice represents the full history of a key.
    partial_runs = to_partial_runs(
        events.filter(f"NOT {hot_keys.matches}"), "int(NULL)"
    )
    if hot_keys:
        hot_events = events.filter(hot_keys.matches)
        slice_expr = hot_keys.with_slices(hot_events, time_col).slice_of(time_col)
        if precedence:
            hot_events = latest_by(hot_events, [*keys, time_col], precedence)
        hot_runs = _merge_adjacent_runs(
            to_partial_runs(hot_events, slice_expr), keys, time_col, tracked_cols
        )
        slice_if_final = "CASE WHEN NOT _leads AND _next IS NOT NULL THEN _slice END"
        partial_runs = partial_runs.unionByName(
            with_columns(hot_runs, {"_slice": slice_if_final}).drop("_leads")
        )
    if precedence:
        partial_runs = _deduplicate_by_time(partial_runs, keys, time_col, precedence)

    return _merge_adjacent_runs(partial_runs, keys, time_col, tracked_cols).selectExpr(
        *map(quoted, events.columns),
        f"_first.{quoted(time_col)} AS start_at",
        f"_next.{quoted(time_col)} AS end_at",
        "event_count",
        "_leads AND _slice IS NULL AS is_first",
        *(f"_next.{quoted(name)} AS {quoted('next_' + name)}" for name in upcoming),
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the current (open-ended) version of each key."""
    return versions.filter("end_at IS NULL AND start_at IS NOT NULL")


def _window_spec(keys: Sequence[str], time_col: str) -> str:
    return f"PARTITION BY _hash, {format_column_list(keys)}, _slice ORDER BY {quoted(time_col)}"


def _deduplicate_by_time(
    partial_runs: DataFrame,
    keys: Sequence[str],
    time_col: str,
    precedence: Sequence[str],
) -> DataFrame:
    """Keep the highest-precedence row per key and timestamp. The run merge reuses this sort."""
    next_time = f"lead({quoted(time_col)}) OVER ({_window_spec(keys, time_col)}, {', '.join(precedence)})"
    return partial_runs.selectExpr(
        "*", f"{next_time} <=> {quoted(time_col)} AS _loses"
    ).filter("NOT _loses")


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Merge adjacent partial runs with equal tracked columns in each slice, keeping the last row.

    A closed run is never merged with later rows. ``_leads`` flags the first output run of a slice.
    """
    window = _window_spec(keys, time_col)
    running_window = f"{window} ROWS UNBOUNDED PRECEDING"
    unchanged_exprs = (
        f"lead({name}) OVER ({window}) <=> {name}" for name in map(quoted, tracked_cols)
    )
    run_ends = partial_runs.selectExpr(
        "*",
        f"{' AND '.join(unchanged_exprs)} AS _unchanged",
        f"lead(_first) OVER ({window}) AS _following",
        f"min(_first) OVER ({running_window}) AS _earliest",
        f"sum(event_count) OVER ({running_window}) AS _through",
    ).filter("_next IS NOT NULL OR _following IS NULL OR NOT _unchanged")
    merged_exprs = {
        "_first": f"coalesce(lag(_following) OVER ({window}), _earliest)",
        "_next": "coalesce(_next, _following)",
        "event_count": f"_through - lag(_through, 1, 0) OVER ({window})",
        "_leads": f"lag(false, 1, true) OVER ({window})",
    }
    return with_columns(run_ends, merged_exprs).select(
        *map(quoted, partial_runs.columns), "_leads"
    )
