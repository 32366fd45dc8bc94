"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.functions.sql import quoted
from tierline.llm.arrays import groups
from tierline.llm.words import SLICE_BYTES, iter_slices

T = TypeVar("T")

# Small per-tile results are buffered into output batches of about this many rows.
RESULT_BATCH_ROWS = 4096

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if a downstream filter references it.
    """
    fields = F.inline(F.array(struct_col))
    return df.select(*map(quoted, df.drop(*df.select(fields).columns).columns), fields)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow text batches, unless the session already configures a limit.

    The executor and its Python worker hold several off-heap copies of each batch.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(SLICE_BYTES))


def iter_with_memory_release(batches: Iterable[T]) -> Iterator[T]:
    """Yield batches, releasing unused memory to the OS before each one and after the last.

    Workers are reused across tasks and would otherwise retain their peak memory allocation.
    """
    for batch in batches:
        _release_memory()
        yield batch
    _release_memory()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of about ``slice_bytes`` of ``text`` to produce named columns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            yield from (
                pa.record_batch(func(batch[row_slice]))
                for row_slice in iter_slices(batch["text"], slice_bytes)
            )

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_tiles(
    df: DataFrame,
    sort_col: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each ``tile`` group, sorted by ``sort_col``. Callers must bound tile size.

    Tiles are small but compute-heavy, so their partitions are never coalesced. Multiple tiles share
    an Arrow batch, which is much cheaper than a grouped map when tiles have only a few rows.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for result in filter(
            len, map(func, groups(iter_with_memory_release(batches), "tile"))
        ):
            buffer.append(result)
            buffered_rows += len(result)
            if buffered_rows >= RESULT_BATCH_ROWS:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", sort_col
    )
    return partitioned_df.mapInArrow(process_batches, schema)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with cloudpickle to include its code, which a plain broadcast omits.

    Each worker process deserializes it once and reuses it across tasks.
    """
    return spark.sparkContext.broadcast(_PickledObject(cloudpickle.dumps(value)))


def hash_sample(df: DataFrame, key_col: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, chosen by hashing ``key_col``."""
    return df.orderBy(F.xxhash64(F.lit(seed), key_col)).limit(max_rows)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class _PickledObject(NamedTuple):
    content: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)
