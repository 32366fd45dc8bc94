import random

from tests.support import create_df, tuples
from tierline.operators.changes import change_feed
from tierline.operators.latest import (
    LatestSpec,
    latest_by,
    latest_by_specs,
    select_upserts,
)

SCHEMA = "id string, sent int, value string"
PRECEDENCE = ["sent", "value"]


def test_latest_by_keeps_latest_row_and_drops_helper_columns(spark):
    df = create_df(
        spark, SCHEMA, [("a", 1, "older"), ("a", 2, "newer"), ("b", 1, "only")]
    )
    latest_df = latest_by(df, ["id"], ["sent"])
    assert latest_df.columns == df.columns
    assert tuples(latest_df) == [("a", 2, "newer"), ("b", 1, "only")]


def test_latest_by_is_independent_of_row_order(spark):
    rng = random.Random(1)
    ids = [*map(str, range(60)), None]
    sent = [None, 1, 2]
    values = [None, "", "a", "😀", "～"]
    rows = [tuple(map(rng.choice, (ids, sent, values))) for _ in range(300)]

    def sort_key(row):
        return [(value is not None, value) for value in row[1:]]

    expected = {row[0]: row for row in sorted(rows, key=sort_key)}.values()
    for ordering in (rows, rows[::-1]):
        latest_df = latest_by(create_df(spark, SCHEMA, ordering), ["id"], PRECEDENCE)
        assert sorted(map(str, tuples(latest_df))) == sorted(map(str, expected))


def test_latest_by_specs_returns_latest_row_per_spec(spark):
    df = create_df(spark, SCHEMA, [("a", 1, "x"), ("a", 5, "y"), ("b", 7, "z")])
    specs = {
        "early": LatestSpec("sent < 3", ["sent"], ["value"]),
        "ever": LatestSpec("true", PRECEDENCE),
    }
    actual = tuples(
        latest_by_specs(df, ["id"], specs), "id", "early.value", "ever.value AS last"
    )
    assert actual == [("a", "x", "y"), ("b", None, "z")]


def test_select_upserts_ignores_stale_and_duplicate_rows(spark):
    existing_df = create_df(
        spark, SCHEMA, [("late", 5, "x"), ("repeat", 5, "x"), ("newer", 5, "x")]
    )
    incoming = [
        ("late", 3, "y"),
        ("repeat", 5, "x"),
        ("newer", 6, None),
        ("new", 1, "y"),
    ]
    upserts_df = select_upserts(
        existing_df, create_df(spark, SCHEMA, incoming), ["id"], PRECEDENCE
    )
    assert tuples(upserts_df) == [("new", 1, "y"), ("newer", 6, None)]


def test_change_feed_emits_only_inserts_and_tracked_column_updates(spark):
    before_df = create_df(
        spark, SCHEMA, [("same", 1, None), ("changed", 1, "x"), ("gone", 1, "x")]
    )
    after_df = create_df(
        spark, SCHEMA, [("same", 2, None), ("changed", 2, None), ("new", 2, None)]
    )
    assert tuples(change_feed(before_df, after_df, ["id"], ["value"])) == [
        ("changed", "update", "x", None),
        ("new", "insert", None, None),
    ]
