"""Spark session setup, shared scratch storage and concurrent execution of independent steps."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job's concurrent flows generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Compression codec for persisted and intermediate tables.
COMPRESSION = "zstd"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("tierline").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_folder()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{shared_folder(spark)}/tierline-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder so that it survives executor loss.

    Unlike a checkpoint, a Parquet table is compressed, allows column pruning and has a known size.
    """
    return _stored(df, scratch_folder(df.sparkSession))


class ScratchSpace(AbstractContextManager):
    """Context manager that materializes intermediate tables and deletes them on exit.

    Only folders created by this instance are ever deleted.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame and retain it until it is released."""
        folder = scratch_folder(df.sparkSession)
        materialized_df = _stored(df, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing the given DataFrames, which must not be read again."""
        for df in dfs:
            spark = df.sparkSession
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
                self._folders.pop(df)
            )
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that they share the cluster, and return their results.

    Waits for all steps to finish before raising the first failure in submission order.
    """
    steps = list(steps)
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tierline-")
