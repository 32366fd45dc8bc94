import random
from datetime import timedelta
from itertools import groupby

import pytest

from tests.support import assert_same_rows, parse_datetime, create_df, rows_of, tuples
from tierline.operators.history import current_versions, collapse_runs
from tierline.operators.running import with_running_aggregates
from tierline.operators.skew import HotKeys, find_hot_keys

SCHEMA = "id string, at timestamp_ntz, state string, note int"


def timestamp_for_day(day):
    return parse_datetime("2025-01-01").replace(day=day)


CASES = {
    "a return is a change": (
        "ABA",
        [("A", 1, 2, 1), ("B", 2, 3, 2), ("A", 3, None, 3)],
    ),
    "untracked columns change in place": ("AAA", [("A", 1, None, 3)]),
    "null equals null": ([None, None, "A"], [(None, 1, 3, 2), ("A", 3, None, 3)]),
    "empty text is not null": ([None, ""], [(None, 1, 2, 1), ("", 2, None, 2)]),
}


@pytest.mark.parametrize(("states", "expected"), CASES.values(), ids=CASES)
def test_tracked_column_change_starts_new_version(spark, states, expected):
    events_df = create_df(
        spark,
        SCHEMA,
        [("a", timestamp_for_day(n), state, n) for n, state in enumerate(states, 1)],
    )
    runs_df = collapse_runs(events_df, ["id"], "at", ["state"], HotKeys("id"))
    actual = tuples(runs_df, "state", "day(start_at)", "day(end_at)", "note")
    assert sorted(actual, key=lambda run: run[1]) == expected
    assert tuples(current_versions(runs_df), "state") == [(states[-1],)]


def test_deduplicates_same_timestamp_events_by_precedence(spark):
    events = [
        ("a", timestamp_for_day(1), "A", 0),
        ("a", timestamp_for_day(2), "B", 1),
        ("a", timestamp_for_day(2), "A", 2),
    ]
    runs_df = collapse_runs(
        create_df(spark, SCHEMA, events),
        ["id"],
        "at",
        ["state"],
        HotKeys("id"),
        precedence=["note"],
    )
    assert tuples(runs_df, "state", "start_at", "end_at", "event_count") == [
        ("A", timestamp_for_day(1), None, 2)
    ]


@pytest.fixture(scope="module")
def events():
    """Generate events spanning the Unix epoch. One hot key changes often, the other rarely."""
    rng = random.Random(2)

    def make_event(key, states, note):
        event_time = parse_datetime("1969-12-31T18:00") + timedelta(
            minutes=rng.randrange(0, 720, 3)
        )
        return key, event_time, rng.choice(states), note

    return [
        *(make_event("busy", ["A", "B", None], note) for note in range(400)),
        *(make_event("steady", ["A"] * 60 + ["B"], note) for note in range(400)),
        *(
            make_event(str(rng.randrange(100)), ["A", "A", None], note)
            for note in range(400)
        ),
    ]


def reference_history(events):
    deduplicated = {
        event[:2]: event for event in sorted(events, key=lambda event: event[3])
    }
    for _, key_events in groupby(
        map(deduplicated.get, sorted(deduplicated)), key=lambda event: event[0]
    ):
        runs = [list(run) for _, run in groupby(key_events, key=lambda event: event[2])]
        for run, next_run in zip(runs, [*runs[1:], [(None,) * 4]]):
            yield dict(zip(("id", "at", "state", "note"), run[-1])) | {
                "start_at": run[0][1],
                "end_at": next_run[0][1],
                "event_count": len(run),
                "is_first": run is runs[0],
                "next_note": next_run[0][3],
            }


def make_hot_keys(df, split):
    hot_keys = find_hot_keys(df, "id") if split else HotKeys("id")
    assert bool(hot_keys) == split
    return hot_keys


@pytest.mark.parametrize("split", [False, True], ids=["whole", "hot keys split"])
def test_collapse_runs_matches_python_reference(large_spark, events, split):
    df = create_df(large_spark, SCHEMA, events)
    hot_keys = make_hot_keys(df, split)
    runs_df = collapse_runs(
        df, ["id"], "at", ["state"], hot_keys, precedence=["note"], upcoming=["note"]
    )
    assert_same_rows(rows_of(runs_df), list(reference_history(events)))


@pytest.mark.parametrize("strictly_before", [False, True])
@pytest.mark.parametrize("split", [False, True], ids=["whole", "hot keys split"])
def test_running_aggregates_match_python_reference(
    large_spark, events, split, strictly_before
):
    def build_expected_row(key, event_time, state, note):
        cutoff = event_time - timedelta(microseconds=strictly_before)
        notes = [event[3] for event in events if event[0] == key and event[1] <= cutoff]
        totals = {
            "total": sum(notes) if notes else None,
            "peak": max(notes, default=None),
        }
        return {"id": key, "at": event_time, "state": state, "note": note} | totals

    df = create_df(large_spark, SCHEMA, events)
    aggregates = {"total": ("sum", "note"), "peak": ("max", "note")}
    hot_keys = make_hot_keys(df, split)
    actual_df = with_running_aggregates(
        df, ["id"], "at", aggregates, hot_keys, strictly_before=strictly_before
    )
    assert_same_rows(
        rows_of(actual_df), [build_expected_row(*event) for event in events]
    )
