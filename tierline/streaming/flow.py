"""Write a stream to a table with exactly-once semantics."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame

from tierline.functions.sql import with_columns
from tierline.functions.times import NOW
from tierline.sources.tables import Batch, Table

# The first foreachBatch call in a process sets up PySpark's callbacks, which is not thread-safe.
_CALLBACK_SETUP_LOCK = Lock()


def run_flow(
    stream_df: DataFrame,
    target: Table,
    flow: str,
    write_batch: Callable[[DataFrame, Batch], None],
) -> None:
    """Call ``write_batch`` for each micro-batch and return once all available data is processed.

    The checkpoint is stored with the target under the flow's name. After a crash, Spark replays the
    unfinished batch with the same rows and batch ID; it is skipped if the target already committed it.
    ``write_batch`` is not called if there are no new rows.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(flow, batch_id)
        if not target.holds(batch):
            write_batch(batch_df, batch)

    with _CALLBACK_SETUP_LOCK:
        writer = stream_df.writeStream.foreachBatch(write_if_uncommitted).trigger(
            availableNow=True
        )
    query = writer.start(checkpointLocation=target.checkpoint_folder(flow))
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()


def add_write_timestamp(df: DataFrame, column: str = "_updated_at") -> DataFrame:
    """Set ``column`` to the write timestamp. Each layer records its own timestamp."""
    return with_columns(df, {column: NOW})
