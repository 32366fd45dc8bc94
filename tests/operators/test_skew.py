"""Tests for hot key handling, touched-key filtering, surrogate keys and global ranks."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import get_query_plan, session_settings, tuples
from tierline.operators.running import with_global_rank
from tierline.operators.skew import HOT_ROWS_SETTING, find_hot_keys, lookup_join
from tierline.operators.surrogate_keys import assign_keys
from tierline.operators.touched import MAX_IN_LIST_KEYS, TouchedKeys

ROW_COUNT = 30_000


def create_skewed_df(spark, hot_value):
    key_expr = f"IF(id % 3 = 0, {hot_value}, string(id % 5000))"
    return spark.range(ROW_COUNT).selectExpr("id", f"{key_expr} AS key")


@pytest.mark.parametrize("hot_value", ["'hot'", "NULL"])
def test_hot_key_is_detected_and_salted(large_spark, hot_value):
    df = create_skewed_df(large_spark, hot_value)
    with session_settings(large_spark, {HOT_ROWS_SETTING: "1000"}):
        hot_keys = find_hot_keys(df, "key")
    assert df.filter(hot_keys.matches).count() == ROW_COUNT // 3
    counts_df = hot_keys.scatter(df).groupBy("key", "_salt").count()
    assert counts_df.agg(F.max("count")).first()[0] < ROW_COUNT / 50


def test_uniformly_distributed_keys_are_not_hot(large_spark):
    assert not find_hot_keys(
        large_spark.range(ROW_COUNT).selectExpr("id % 1000 AS key"), "key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_spark, how):
    df = create_skewed_df(large_spark, "'0'")
    lookup_df = large_spark.range(0, 5000, 2).selectExpr(
        "string(id) AS key", "-id AS value"
    )
    assert tuples(lookup_join(df, lookup_df, "key", how)) == tuples(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("size", [0, 1, MAX_IN_LIST_KEYS + 1, 500])
@pytest.mark.parametrize(
    "key",
    [
        "id",
        r"concat(id, '\'é\\')",
        "timestampadd(MICROSECOND, id, TIMESTAMP_NTZ '2025-03-09')",
    ],
)
def test_touched_keys_select_only_matching_rows(large_spark, key, size):
    table_df = large_spark.range(3000).selectExpr(
        "id", f"IF(id = 0, NULL, {key}) AS key"
    )
    batch_df = table_df.filter(f"id % 3 = 0 AND id < {3 * size}")
    touched_keys = TouchedKeys(batch_df.union(batch_df), ["key"])
    assert tuples(touched_keys.rows_of(table_df)) == tuples(batch_df)
    assert touched_keys.other_rows_of(table_df).count() == 3000 - size


def test_hot_touched_key_triggers_aqe_skew_join(large_spark):
    df = TouchedKeys(create_skewed_df(large_spark, "'hot'"), ["key"]).rows_of(
        create_skewed_df(large_spark, "'hot'")
    )
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(large_spark, skew_join_conf):
        assert len(df.collect()) == ROW_COUNT
    assert "skew=true" in get_query_plan(df)


def test_touched_key_filter_is_pushed_down_to_scan(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "table"))
    table_df = spark.read.parquet(str(tmp_path / "table"))
    filtered_df = TouchedKeys(spark.range(7, 9), ["id"]).rows_of(table_df)
    assert "Or(EqualNullSafe(id,7),EqualNullSafe(id,8))" in get_query_plan(
        filtered_df, "formatted"
    )


def test_assign_keys_fills_only_null_keys_starting_above_offset(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id", "IF(id < 10, id + 1, NULL) AS key"
    )
    keys = [key for _, key in tuples(assign_keys(df, "key", above=50))]
    assert keys[:10] == list(range(1, 11))
    assert len(set(keys)) == 1000
    assert min(keys[10:]) > 50


def test_surrogate_keys_stay_unique_after_task_retries(spark, tmp_path):
    def fail_first_attempts(batches):
        context = TaskContext.get()
        for index, batch in enumerate(batches):
            if (
                index == 1
                and context.attemptNumber() == 0
                and context.partitionId() % 2
            ):
                raise ConnectionError("executor lost")
            yield batch

    df = (
        spark.range(60_000)
        .repartition(4, "id")
        .mapInArrow(fail_first_attempts, "id long")
    )
    assign_keys(df, "key").write.parquet(str(tmp_path / "keyed"))
    stored_df = spark.read.parquet(str(tmp_path / "keyed"))
    count_exprs = ("count(*)", "count(DISTINCT id)", "count(DISTINCT key)")
    assert tuples(stored_df, *count_exprs) == [(60_000,) * 3]


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_ranks_are_dense_across_partitions(spark, size):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df, count = with_global_rank(
            spark.range(size).repartition(3), [F.desc("id")], "rank"
        )
    assert count == size
    assert tuples(ranked_df) == [(row_id, size - row_id) for row_id in range(size)]
