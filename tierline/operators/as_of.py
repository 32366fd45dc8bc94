"""Point-in-time (as-of) joins of facts to the dimension version effective on each fact's date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.sql import alias_expressions, quoted
from tierline.functions.times import ceil_to_day
from tierline.operators.latest import key_hash
from tierline.operators.sizing import can_broadcast, repartition_by_keys
from tierline.operators.skew import HotKeys, find_hot_keys

# Range join bin size. A version valid for at most this many days overlaps at most two periods.
PERIOD_DAYS = 16


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    join_key: str,
    date_col: str,
    columns: Mapping[str, str],
    *,
    skewed_like: DataFrame | None,
    tasks: int | None = None,
) -> DataFrame:
    """Left join each fact to the version of ``join_key`` effective at 00:00 on ``date_col``.

    ``columns`` maps output names to SQL expressions over ``versions``. A version is valid over
    ``[start_at, end_at)``, and a null ``end_at`` is open-ended. Versions of a key must not overlap.
    Every fact is returned exactly once, with null added columns if unmatched. Versions that span no
    midnight can never match, which leaves at most one per key and day, however often a key changes.

    The versions are broadcast if they are small enough. Otherwise hot keys are salted. They are
    detected in ``skewed_like``, which is either the facts or a cheaper DataFrame with the same
    keys; pass None only if there is no skew. ``tasks`` sets the number of partitions for the
    sort-based fallback.
    """
    fields = alias_expressions({**columns, "_end_day": ceil_to_day("end_at")})
    intervals = versions.selectExpr(
        quoted(join_key),
        f"{ceil_to_day('start_at')} AS _first_day",
        f"struct({', '.join(fields)}) AS _version",
    ).filter(
        f"{quoted(join_key)} IS NOT NULL AND _first_day IS NOT NULL AND {_not_expired_expr('_first_day')}"
    )
    if not can_broadcast(intervals):
        hot_keys = (
            HotKeys(join_key)
            if skewed_like is None
            else find_hot_keys(skewed_like, join_key)
        )
        joined = _union_sort_join(facts, intervals, hot_keys, date_col, tasks)
    elif skewed_like is None:
        joined = _broadcast_join(facts, intervals, join_key, date_col)
    else:
        joined = _broadcast_join_by_period(facts, intervals, join_key, date_col)
    return joined.select(
        *map(quoted, facts.columns), *(f"_version.{quoted(name)}" for name in columns)
    )


def _not_expired_expr(date_col: str) -> str:
    return f"(_version._end_day <= {quoted(date_col)}) IS NOT TRUE"


def _period_expr(date_expr: str) -> str:
    return f"floor(unix_date({date_expr}) / {PERIOD_DAYS})"


def _broadcast_join(
    facts: DataFrame,
    intervals: DataFrame,
    join_key: str,
    date_col: str,
    also: str = "true",
) -> DataFrame:
    """Broadcast the intervals to avoid shuffling the facts. ``also`` is an extra join condition."""
    join_condition = f"{quoted(join_key)} = _key AND _first_day <= {quoted(date_col)} AND {_not_expired_expr(date_col)}"
    lookup = F.broadcast(intervals.withColumnRenamed(join_key, "_key"))
    return facts.join(lookup, F.expr(f"{join_condition} AND {also}"), "left").drop(
        "_key", "_first_day"
    )


def _broadcast_join_by_period(
    facts: DataFrame, intervals: DataFrame, join_key: str, date_col: str
) -> DataFrame:
    """Join long-lived versions on the key, and short-lived versions on the key and period.

    This keeps the candidate versions per fact few, even if its key changes daily for years.
    """
    is_short_lived = f"(datediff(_version._end_day, _first_day) <= {PERIOD_DAYS})"
    periods = (
        f"sequence({_period_expr('_first_day')}, {_period_expr('_version._end_day')})"
    )
    short_lived = intervals.filter(is_short_lived).selectExpr(
        "*", f"explode({periods}) AS _period"
    )
    long_lived = intervals.filter(f"{is_short_lived} IS NOT TRUE")

    joined = _broadcast_join(facts, long_lived, join_key, date_col).withColumnRenamed(
        "_version", "_lasting"
    )
    joined = _broadcast_join(
        joined,
        short_lived,
        join_key,
        date_col,
        also=f"_period = {_period_expr(quoted(date_col))}",
    )
    return joined.withColumn("_version", F.coalesce("_version", "_lasting"))


def _union_sort_join(
    facts: DataFrame,
    intervals: DataFrame,
    hot_keys: HotKeys,
    date_col: str,
    tasks: int | None,
) -> DataFrame:
    """Union facts and versions, sort by date and forward-fill the latest version onto each fact.

    Unlike a shuffled range join, this never compares a fact with all versions of its key. The hash
    that speeds up the sort is incompressible, so it is computed only after the shuffle.
    """
    version_starts = intervals.selectExpr("*", f"_first_day AS {quoted(date_col)}")
    timeline = hot_keys.scatter(facts).unionByName(
        hot_keys.replicate(version_starts), allowMissingColumns=True
    )
    latest_version_expr = f"""last(_version, true) OVER (
        PARTITION BY {key_hash([hot_keys.key, "_salt"])}, {quoted(hot_keys.key)}, _salt
        ORDER BY {quoted(date_col)} NULLS FIRST, _first_day NULLS LAST ROWS UNBOUNDED PRECEDING)"""
    return (
        repartition_by_keys(timeline, [hot_keys.key, "_salt"], tasks)
        .withColumn("_version", F.expr(latest_version_expr))
        .filter("_first_day IS NULL")
        .withColumn(
            "_version",
            F.expr(f"CASE WHEN {_not_expired_expr(date_col)} THEN _version END"),
        )
    )
