"""Tests for JDBC reads, using Spark's bundled Derby database in memory in the test JVM."""

from dataclasses import replace

import pytest

from tests.support import tuples
from tierline.sources.database import DatabaseTable


@pytest.fixture
def source(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "database.log")
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    return DatabaseTable(url, "CHANGES", "CHANGE_NO", connections=4)


def append_source_changes(spark, source, first_change_no, last_change_no):
    ids_df = spark.range(first_change_no, last_change_no + 1, numPartitions=1)
    changes_df = ids_df.selectExpr("id AS CHANGE_NO", "id % 7 AS SUPPLIER")
    changes_df.write.jdbc(source.url, source.table, mode="append")


def test_null_cursor_value_raises_error(spark, source):
    spark.sql("SELECT bigint(NULL) AS CHANGE_NO").write.jdbc(source.url, source.table)
    with pytest.raises(ValueError, match="no CHANGE_NO"):
        source.new_range(spark, after=5)


def test_range_is_partitioned_evenly_across_connections(spark, source):
    append_source_changes(spark, source, 1, 100)
    df = source.read_range(spark, *source.new_range(spark, after=20))
    partition_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert tuples(partition_counts_df, "count") == [(20,)] * 4
