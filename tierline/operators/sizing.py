"""Estimate DataFrame sizes from Spark's plan statistics, without running a job."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tierline.functions.sql import quoted

# Rows sorted several times in one task need up to 100x their Parquet size in memory.
STORED_BYTES_PER_TASK = 2**20

# Rows sorted once and then aggregated need about 25x their Parquet size in memory.
STORED_BYTES_PER_SORT = 4 * 2**20


def can_broadcast(df: DataFrame) -> bool:
    """Whether the columns of a frame stay within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_size(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_for_sorts(
    df: DataFrame, key: str, sources: Iterable[DataFrame], *, in_ranges: bool = False
) -> DataFrame:
    """Hash- or range-partition by ``key`` ahead of several consecutive sorts.

    AQE coalesces partitions by compressed size, which greatly underestimates the memory these tasks
    need. Large ``sources`` therefore get a fixed partition count, capped at
    ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if in_ranges else df.repartition
    target_partitions = sum(map(_estimate_size, sources)) // STORED_BYTES_PER_TASK
    if target_partitions <= spark.sparkContext.defaultParallelism:
        return repartition(key)
    return repartition(
        min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))), key
    )


def estimate_sort_tasks(df: DataFrame) -> int | None:
    """Estimate the tasks needed to sort the source tables once; None if small or of unknown size.

    The result may exceed ``spark.sql.shuffle.partitions``, but only up to the bypass merge
    threshold. Above it, map tasks would buffer their output instead of writing it directly to
    shuffle files.
    """
    spark = df.sparkSession
    target_tasks = _estimate_scan_size(df) // STORED_BYTES_PER_SORT
    if target_tasks <= spark.sparkContext.defaultParallelism:
        return None
    bypass_threshold = spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    return min(
        target_tasks,
        max(int(bypass_threshold), int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )


def repartition_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None,
    *,
    in_ranges: bool = False
) -> DataFrame:
    """Hash- or range-partition by ``keys``. Spark picks the count if ``num_partitions`` is None."""
    repartition = df.repartitionByRange if in_ranges else df.repartition
    columns = map(quoted, keys)
    return (
        repartition(*columns)
        if num_partitions is None
        else repartition(num_partitions, *columns)
    )


def _estimate_size(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _estimate_scan_size(df: DataFrame) -> int:
    """Sum the known scan sizes in bytes. The plan's own estimate multiplies sizes across joins."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (scans.apply(index).stats().sizeInBytes() for index in range(scans.size()))
    unknown_size = df.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in sizes if size < unknown_size)
