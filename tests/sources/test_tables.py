import random
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import create_df, get_query_plan, session_settings, tuples
from tierline.lakehouse import Lakehouse
from tierline.sources.tables import Batch, TableSpec

COLUMNS = {"id": "int", "value": "string"}
LOG_TABLE = TableSpec("silver_trial.log", "It's a log.", COLUMNS)
EVOLVING_TABLE = TableSpec(
    "bronze_trial.growing", "It gains columns.", COLUMNS, evolving=True
)
STATE_TABLE = TableSpec("gold_trial.state", "One row per id.", COLUMNS, keys=("id",))
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "id int, value string", pairs)


@pytest.fixture
def changes(rows):
    """Return a factory for merge input, where a null value marks the row as deleted."""
    return lambda *pairs: rows(*pairs).selectExpr("*", "value IS NULL AS _deleted")


@pytest.fixture
def in_files(large_spark, tmp_path):
    """Create a keyed table with eight data files in a session with broadcast joins disabled."""
    table = Lakehouse(large_spark, str(tmp_path)).keyed(STATE_TABLE)
    with session_settings(large_spark, NO_COALESCE_CONF):
        table.replace(large_spark.range(1000).selectExpr("id", "'first' AS value"))
    return table


def test_append_is_idempotent_per_flow_and_batch(lakehouse, rows):
    table = lakehouse.appended(LOG_TABLE)
    assert table.read().dtypes == list(COLUMNS.items())
    table.append(rows((1, "a")), Batch("one", 0), cursor=5)
    table.append(rows((1, "replayed")), Batch("one", 0), cursor=6)
    table.append(rows((2, "b")), Batch("other", 0))
    assert tuples(table.read()) == [(1, "a"), (2, "b")]
    assert (table.notes("one"), table.next_batch("one")) == (
        {"cursor": 5},
        Batch("one", 1),
    )


def test_undeclared_columns_require_schema_evolution(lakehouse, rows):
    extra_column_df = rows((2, "b")).selectExpr("*", "true AS extra")
    with pytest.raises(ValueError, match="extra"):
        lakehouse.appended(LOG_TABLE).append(extra_column_df, Batch("one", 0))
    table = lakehouse.appended(EVOLVING_TABLE)
    with pytest.raises(ValueError, match="value"):
        table.append(extra_column_df.drop("value"), Batch("one", 0))
    table.append(rows((1, "a")), Batch("one", 0))
    table.append(extra_column_df, Batch("one", 1))
    assert tuples(table.read()) == [(1, "a", None), (2, "b", True)]


def test_writes_are_atomic(spark, lakehouse, rows):
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "id", "IF(id < 99, 'x', raise_error('broke off')) AS value"
    )
    log_table = lakehouse.appended(LOG_TABLE)
    state_table = lakehouse.keyed(STATE_TABLE)
    log_table.append(rows((1, "a")), Batch("one", 0))
    state_table.replace(rows((1, "a")))
    for write in (log_table.append, state_table.replace, state_table.merge):
        with pytest.raises(Exception, match="broke off"):
            write(failing_df, Batch("one", 1))
    assert tuples(log_table.read()) == tuples(state_table.read()) == [(1, "a")]


def test_conflicting_commit_is_rejected(lakehouse, rows):
    table = lakehouse.appended(LOG_TABLE)
    first_write = table.prepare(rows((1, "a")))
    second_write = table.prepare(rows((2, "b")))
    table.commit(first_write, Batch("one", 0))
    with pytest.raises(FileExistsError):
        table.commit(second_write, Batch("one", 0))
    assert tuples(table.read()) == [(1, "a")]


def test_keyed_table_stays_readable_during_full_refresh(lakehouse, rows):
    table = lakehouse.keyed(STATE_TABLE)
    table.merge(rows((1, "old")), Batch("one", 0))
    snapshot_df = table.read()
    table.start_over()
    table.merge(rows((3, "meanwhile")))
    assert tuples(lakehouse.keyed(STATE_TABLE).read()) == [(1, "old"), (3, "meanwhile")]
    table.replace(rows((2, "new")), Batch("one", 0))
    assert tuples(table.read()) == [(2, "new")]
    assert tuples(snapshot_df) == [(1, "old")]


def test_append_table_serves_old_rows_until_full_refresh_completes(lakehouse, rows):
    table = lakehouse.appended(LOG_TABLE)
    table.append(rows((1, "old")), Batch("one", 0))
    table.start_over()
    table.append(rows((2, "new")), Batch("one", 0))
    assert (tuples(lakehouse.appended(LOG_TABLE).read()), table.obsolete_folders()) == (
        [(1, "old")],
        [],
    )
    table.declare_whole()
    assert tuples(lakehouse.appended(LOG_TABLE).read()) == [(2, "new")]


def test_merge_matches_dict_reference_and_reports_changes(in_files, changes):
    rng, expected = random.Random(5), dict.fromkeys(range(1000), "first")
    for batch_id in range(5):
        updates = {
            key: rng.choice([None, str(batch_id)]) for key in rng.sample(range(1200), 4)
        }
        old_rows = set(expected.items())
        previous_version = in_files.version()
        expected = {key: value for key, value in (expected | updates).items() if value}
        in_files.merge(changes(*updates.items()), Batch("one", batch_id))
        in_files.merge(changes((0, "replayed")), Batch("one", batch_id))
        new_rows = set(expected.items())
        assert tuples(in_files.read()) == sorted(new_rows)
        removed, added = map(tuples, in_files.changes_since(previous_version))
        assert (removed, added) == (
            sorted(old_rows - new_rows),
            sorted(new_rows - old_rows),
        )


def test_merge_rewrites_only_affected_file_and_read_needs_no_shuffle_or_join(
    in_files, changes
):
    paths_before = set(in_files.paths())
    in_files.merge(changes((1, "a"), (2, None)))
    assert len(paths_before) == 8 and len(paths_before - set(in_files.paths())) == 1
    assert "Exchange" not in get_query_plan(
        in_files.read()
    ) and "Join" not in get_query_plan(in_files.read())
    version = in_files.version()
    in_files.merge(changes())
    assert in_files.version() == version


def test_merge_moves_row_when_clustering_key_changes(large_spark, tmp_path, rows):
    table = Lakehouse(large_spark, str(tmp_path)).keyed(
        replace(STATE_TABLE, cluster_by=("value",))
    )
    table.replace(rows((1, "a"), (2, None)))
    table.merge(rows((3, "z")))
    table.merge(rows((2, "z")), moved_from=rows((2, None)))
    assert tuples(table.read()) == [(1, "a"), (2, "z"), (3, "z")]


def test_surrogate_keys_are_not_reused_after_delete_or_full_refresh(
    lakehouse, rows, changes
):
    table = lakehouse.keyed(
        replace(STATE_TABLE, columns=COLUMNS | {"id": "bigint"}, numbered=True)
    )
    table.replace(rows((None, "a")))
    table.merge(changes((1, None)))
    table.merge(rows((None, "b")))
    table.start_over()
    table.replace(rows((None, "c")))
    assert tuples(table.read()) == [(3, "c")]


def test_compaction_sorts_rows_across_files_without_emitting_changes(in_files, changes):
    pre_merge_version = in_files.version()
    in_files.merge(changes((1, None), (2000, "new")), colour="blue")
    expected_rows = tuples(in_files.read())
    post_merge_version = in_files.version()
    with session_settings(in_files.spark, NO_COALESCE_CONF):
        in_files.compact()

    assert (tuples(in_files.read()), in_files.notes()["colour"]) == (
        expected_rows,
        "blue",
    )
    files_df = (
        in_files.read().groupBy("_metadata.file_name").agg({"id": "collect_list"})
    )
    ids_per_file = [ids for _, ids in tuples(files_df)]
    assert len(ids_per_file) > 1 and sum(ids_per_file, []) == [
        key for key, _ in expected_rows
    ]
    assert [*map(tuples, in_files.changes_since(post_merge_version))] == [[], []]
    assert [*map(tuples, in_files.changes_since(pre_merge_version))] == [
        [(1, "first")],
        [(2000, "new")],
    ]
    assert not in_files.was_replaced_after(
        pre_merge_version
    ) and in_files.was_replaced_after(None)


def test_obsolete_folders_exclude_data_referenced_by_recent_versions(lakehouse, rows):
    table = lakehouse.keyed(STATE_TABLE)
    table.replace(rows((0, "earlier generation")))
    table.start_over()
    assert table.obsolete_folders() == []
    table.replace(rows((0, "replaced")))
    table.replace(rows((1, "stays")))
    for index in range(4):
        table.merge(rows((2, str(index))))
    names = [Path(folder).name for folder in table.obsolete_folders()]
    assert names == ["generation-0001", "version-0000000001", "version-0000000003"]
