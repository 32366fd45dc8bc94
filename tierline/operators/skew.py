"""Detect hot keys and mitigate data skew by distributing their rows across tasks.

For joins, the rows of a hot key are *salted*, and the few matching rows on the other side are
replicated for each salt. For time-ordered processing, a hot key's history is split into time
*slices* with similar row counts. Hot key detection affects work distribution, never the result.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.sql import format_column_list, quoted
from tierline.functions.times import to_epoch_microseconds
from tierline.operators.sizing import can_broadcast

# Session setting for the row count that a key must exceed to be considered hot.
HOT_ROWS_SETTING = "spark.tierline.hotKeyRows"
DEFAULT_HOT_ROWS = 20_000

# The sampling fraction is chosen to yield about this many rows for a key at that threshold.
SAMPLED_ROWS = 100

# Divisors of the average shuffle partition's row count, giving the minimum size of a hot key and
# the target size of each salt bucket. Many small buckets smooth out uneven hash distribution.
HOT_THRESHOLD_DIVISOR = 4
SALT_PARTS = 16

# Slicing replicates no rows, so slices can outnumber salts. Their boundaries are sample quantiles.
SLICES_PER_SALT = 2
SAMPLED_PER_SLICE = 8

# Upper limit on the number of salts or slices, regardless of the partition count.
MAX_SPREAD = 2**14


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values in the ``key`` column, grouped by required salt count.

    ``HotKeys(key)`` represents data with no hot keys, such as pre-aggregated rows. ``isolated``
    indicates that the data contains only hot keys.
    """

    key: str
    hashes_by_salts: Mapping[int, Sequence[int]] = field(default_factory=dict)
    estimated_rows: float = 0
    isolated: bool = False
    slice_starts: Sequence[int] | None = None

    def __bool__(self) -> bool:
        return bool(self.hashes_by_salts)

    @property
    def matches(self) -> str:
        """SQL predicate that is true for rows with a hot key and false otherwise."""
        return (
            "true"
            if self.isolated
            else f"({self._by_salts(lambda num_salts: '1L')} = 1L)"
        )

    def parts(self) -> list[tuple[str, "HotKeys"]]:
        """Return ``(predicate, HotKeys)`` pairs that split rows into non-hot and hot subsets."""
        non_hot_part = (f"NOT {self.matches}", HotKeys(self.key))
        return (
            [non_hot_part, (self.matches, replace(self, isolated=True))]
            if self
            else [non_hot_part]
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign a ``_salt`` to each row.

        The salt depends on the row's values and input partition rather than its position, so it is
        stable across task retries and still distributes exact duplicates.
        """
        hashable_cols = [
            name
            for name, data_type in df.dtypes
            if not re.search("map<|variant", data_type)
        ]
        hash_expr = (
            f"hash({format_column_list(hashable_cols)}) + bigint(spark_partition_id())"
        )
        salt_expr = self._by_salts(lambda num_salts: f"pmod({hash_expr}, {num_salts})")
        return df.selectExpr("*", f"{salt_expr} AS _salt")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``_salt`` value of its key."""
        if not self:
            return self.scatter(df)
        max_salt = self._by_salts(lambda num_salts: f"{num_salts - 1}L")
        return df.selectExpr("*", f"explode(sequence(0L, {max_salt})) AS _salt")

    def with_slices(self, df: DataFrame, time_col: str) -> "HotKeys":
        """Derive slice boundaries from quantiles of the hot rows' timestamps, unless already set.

        Quantiles give narrower slices where rows are dense, whether they span years or one second.
        """
        if not self or self.slice_starts is not None:
            return self
        total_salts = sum(
            num_salts * len(hashes)
            for num_salts, hashes in self.hashes_by_salts.items()
        )
        sample_size = min(total_salts * SLICES_PER_SALT, MAX_SPREAD) * SAMPLED_PER_SLICE
        sampled_rows = (
            df.filter(f"{self.matches} AND {quoted(time_col)} IS NOT NULL")
            .selectExpr(f"{to_epoch_microseconds(quoted(time_col))} AS start")
            .sample(min(1.0, sample_size / self.estimated_rows), seed=0)
            .orderBy("start")
            .take(2 * sample_size)
        )
        return replace(
            self, slice_starts=[row.start for row in sampled_rows[::SAMPLED_PER_SLICE]]
        )

    def slice_of(self, time_col: str) -> str:
        """Return SQL that finds the slice index by binary search. Requires :meth:`with_slices`."""
        if not self.slice_starts:
            return "0"
        boundaries = ", ".join(f"{start}L" for start in self.slice_starts)
        steps = (
            str(1 << bit)
            for bit in reversed(range(len(self.slice_starts).bit_length()))
        )
        boundary_reached = f"get(array({boundaries}), _begun + _step - 1) <= {to_epoch_microseconds(quoted(time_col))}"
        step_lambda = (
            f"(_begun, _step) -> IF({boundary_reached}, _begun + _step, _begun)"
        )
        return f"aggregate(array({', '.join(steps)}), 0, {step_lambda})"

    def _by_salts(self, build_hot_expr: Callable[[int], str]) -> str:
        branches = " ".join(
            f"WHEN xxhash64({quoted(self.key)}) IN ({', '.join(f'{h}L' for h in hashes)}) "
            f"THEN {build_hot_expr(num_salts)}"
            for num_salts, hashes in self.hashes_by_salts.items()
        )
        return f"CASE {branches} ELSE 0L END" if branches else "0L"


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Detect values of ``key`` that are too frequent for one task, using a single sampling pass.

    Each hot key exceeds a quarter of an average partition, so there are at most four per partition.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    row_threshold = int(conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    fraction = min(SAMPLED_ROWS / row_threshold, 1.0)
    sample_counts = dict(
        df.select(F.xxhash64(key).alias("hashed"))
        .sample(fraction, seed=0)
        .rollup("hashed")
        .count()
        .filter(f"count > {fraction * row_threshold}")
        .orderBy("count", ascending=False)
        .take(HOT_THRESHOLD_DIVISOR * num_partitions + 1)
    )
    rows_per_partition = sample_counts.pop(None, 0) / num_partitions
    hot_counts = {
        h: count
        for h, count in sample_counts.items()
        if count * HOT_THRESHOLD_DIVISOR > rows_per_partition
    }
    hashes_by_salts = defaultdict(list)
    for key_hash, count in hot_counts.items():
        num_salts = min(int(count * SALT_PARTS / rows_per_partition), MAX_SPREAD)
        hashes_by_salts[_next_power_of_two(num_salts)].append(key_hash)
    return HotKeys(key, dict(hashes_by_salts), sum(hot_counts.values()) / fraction)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key; ``how`` is inner, left, semi or anti.

    The lookup table is broadcast if it is small enough. Otherwise, hot keys in ``df`` are salted.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    hot_keys = find_hot_keys(df, join_key)
    if not hot_keys:
        return df.join(lookup_df, join_key, how)
    return (
        hot_keys.scatter(df)
        .join(hot_keys.replicate(lookup_df), [join_key, "_salt"], how)
        .drop("_salt")
    )


def _next_power_of_two(number: int) -> int:
    """Round up to a power of two. Fewer distinct salt counts keep the CASE expression short."""
    return 1 << (number - 1).bit_length()
