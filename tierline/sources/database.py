"""Parallel, incremental reads of database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class DatabaseTable:
    """A source table whose integer ``cursor`` column increases on every committed insert or update.

    Suitable for change-tracking tables, outbox tables and tables with a row version. Deletes are
    captured only if the source records them as rows. ``table`` and ``cursor`` use the database's
    SQL dialect. ``options`` are passed to Spark's JDBC source and include the credentials.

    If transactions can commit out of order, ``lookback`` sets how far below the high-water mark a
    late row may appear. That range is reread on every run.
    """

    url: str
    table: str
    cursor: str
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    lookback: int = 0

    def new_range(
        self, spark: SparkSession, after: int | None
    ) -> tuple[int, int] | None:
        """Return the min and max cursor above ``after``, if any, using a pushdown query."""
        cursor = self.cursor
        where_clause = (
            "" if after is None else f"WHERE {cursor} > {after} OR {cursor} IS NULL"
        )
        query = f"""SELECT MIN({cursor}) AS low_cursor, MAX({cursor}) AS high_cursor,
            COUNT(*) - COUNT({cursor}) AS unnumbered FROM {self.table} {where_clause}"""
        low, high, null_count = self._read(spark, query).first()
        if null_count:
            raise ValueError(
                f"{null_count} rows of {self.table} have no {cursor} to be loaded by"
            )
        return None if high is None else (int(low), int(high))

    def read_range(self, spark: SparkSession, low: int, high: int) -> DataFrame:
        """Read the inclusive cursor range ``low`` to ``high``, partitioned across connections."""
        return self._read(
            spark,
            f"SELECT * FROM {self.table} WHERE {self.cursor} BETWEEN {low} AND {high}",
            partitionColumn=self.cursor,
            lowerBound=low,
            upperBound=high + 1,
            numPartitions=self.connections,
        )

    def _read(
        self, spark: SparkSession, query: str, **partition_options: str | int
    ) -> DataFrame:
        options = {
            "url": self.url,
            "fetchsize": 10_000,
            **self.options,
            **partition_options,
        }
        return spark.read.format("jdbc").load(dbtable=f"({query}) selected", **options)
