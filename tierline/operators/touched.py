"""Filter large tables to the keys present in a batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierline.functions.sql import format_column_list, literal, quoted

# Maximum number of a batch's lowest keys to list individually in the pushdown filter.
MAX_IN_LIST_KEYS = 32


class TouchedKeys:
    """The distinct values of ``keys`` in a batch, including nulls.

    Rows are selected by an exact semi join. Before the join, a filter on the first key column is
    pushed down to the Parquet scan to skip files and pages. The filter lists the lowest keys
    individually and covers the rest with a lower bound. This works well both for batches with few
    keys and for batches with many new keys and a few late-arriving ones.
    """

    def __init__(self, batch_df: DataFrame, keys: Sequence[str]):
        self._key = f"struct({format_column_list(keys)}) AS _touched"
        self._values = (
            batch_df.select(*map(quoted, keys)).distinct().selectExpr(self._key)
        )

        first_key = quoted(keys[0])
        ((_, data_type),) = batch_df.selectExpr(first_key).dtypes
        lowest_keys = (
            batch_df.selectExpr(first_key)
            .distinct()
            .orderBy(first_key)
            .limit(MAX_IN_LIST_KEYS + 1)
        )
        predicates = [
            f"{first_key} {'<=>' if index < MAX_IN_LIST_KEYS else '>='} "
            f"CAST({'NULL' if value is None else literal(value)} AS {data_type})"
            for index, (value,) in enumerate(
                lowest_keys.selectExpr(f"string({first_key})").collect()
            )
        ]
        self._may_match = " OR ".join(predicates)

    def __bool__(self) -> bool:
        return bool(self._may_match)

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the batch. Key column types must match the batch's."""
        return self._join(df.filter(self._may_match), "semi") if self else df.limit(0)

    def other_rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the batch."""
        return self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        """Join to the batch keys. Without a broadcast, both sides reshuffle and AQE handles skew."""
        return (
            df.selectExpr("*", self._key)
            .join(self._values, "_touched", how)
            .drop("_touched")
        )
