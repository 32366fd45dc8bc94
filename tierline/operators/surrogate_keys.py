"""Generate surrogate keys without a central counter or a shuffle."""

from pyspark.sql import DataFrame

from tierline.functions.sql import quoted, with_columns
from tierline.operators.running import POSITION_BITS

MAX_PARTITIONS = 2**20


def assign_keys(df: DataFrame, key: str, above: int = 0) -> DataFrame:
    """Assign a unique surrogate key greater than ``above`` to each row without a ``key``.

    Each partition uses its own residue class modulo ``MAX_PARTITIONS``, so keys have gaps but,
    unlike hashes, never collide. Unlike ``monotonically_increasing_id``, they leave room for a
    million more runs. Keys are nondeterministic until stored: write the result, then join against
    the written table.
    """
    partition_expr = f"""IF(spark_partition_id() < {MAX_PARTITIONS}, spark_partition_id(),
        raise_error('too many partitions to assign keys'))"""
    position_expr = f"monotonically_increasing_id() % {2**POSITION_BITS}"
    new_key = f"{above + 1}L + {partition_expr} + {position_expr} * {MAX_PARTITIONS}"
    existing_key = quoted(key) if key in df.columns else "NULL"
    return with_columns(df, {key: f"coalesce({existing_key}, {new_key})"})
