import random
from datetime import date, datetime, time, timedelta
from itertools import pairwise

import pytest

from tests.support import parse_datetime, create_df, get_query_plan, tuples
from tierline.operators.as_of import as_of_join

FACTS_SCHEMA = "number int, id string, day date"
VERSIONS_SCHEMA = (
    "id string, start_at timestamp_ntz, end_at timestamp_ntz, label string"
)


@pytest.fixture(scope="module", params=["small facts", "large facts", "large versions"])
def session(request, spark, large_spark):
    """Return a Spark session configured for each join strategy."""
    if request.param == "large facts":
        session = spark.newSession()
        session.conf.set("spark.sql.files.openCostInBytes", "0")
        return session
    return spark if request.param == "small facts" else large_spark


def run_as_of_join(session, facts, versions):
    facts = create_df(session, FACTS_SCHEMA, facts)
    versions = create_df(session, VERSIONS_SCHEMA, versions)
    return as_of_join(
        facts, versions, "id", "day", {"found": "label"}, skewed_like=facts
    )


def test_fact_joins_to_version_valid_at_start_of_day(session):
    versions = [
        ("a", parse_datetime("2025-01-02"), parse_datetime("2025-01-05"), "first"),
        (
            "a",
            parse_datetime("2025-01-05"),
            parse_datetime("2025-01-07T10:00"),
            "second",
        ),
        (
            "a",
            parse_datetime("2025-01-07T10:00"),
            parse_datetime("2025-01-07T11:00"),
            "brief",
        ),
        ("a", parse_datetime("2025-01-07T11:00"), None, "open"),
        (None, parse_datetime("2025-01-01"), None, "nobody's"),
    ]
    cases = [
        ("a", date(2025, 1, 1), None),
        ("a", date(2025, 1, 2), "first"),
        ("a", date(2025, 1, 5), "second"),
        ("a", date(2025, 1, 7), "second"),
        ("a", date(2052, 1, 1), "open"),
        ("a", None, None),
        ("A", date(2025, 1, 9), None),
        (None, date(2025, 1, 9), None),
    ]
    expected = [(number, *case) for number, case in enumerate(cases)]
    assert (
        tuples(run_as_of_join(session, [row[:3] for row in expected], versions))
        == expected
    )


def test_join_matches_brute_force_with_gaps_and_hot_keys(session):
    rng = random.Random(3)
    ids = ["hot"] * 20 + [None] * 10 + list(map(str, range(30)))
    days = [date(1969, 11, 30) + timedelta(offset) for offset in range(70)]
    facts = [(number, rng.choice(ids), rng.choice(days)) for number in range(3000)]
    versions = []
    for key in ("hot", *map(str, range(25))):
        hours = sorted(rng.sample(range(0, 1600, 6), 160 if key == "hot" else 4))
        starts = [
            parse_datetime("1969-12-01") + timedelta(hours=hour) for hour in hours
        ]
        intervals = (
            interval for interval in pairwise([*starts, None]) if rng.random() < 0.8
        )
        versions += [(key, start, end, f"{key} {start}") for start, end in intervals]

    def find_label_as_of(key, day):
        midnight = datetime.combine(day, time())
        key_versions = (version for version in versions if version[0] == key)
        return next(
            (v[3] for v in key_versions if v[1] <= midnight < (v[2] or datetime.max)),
            None,
        )

    expected = [(*fact, find_label_as_of(*fact[1:])) for fact in facts]
    assert tuples(run_as_of_join(session, facts, versions)) == expected


def test_versions_are_broadcast_only_within_threshold(spark, large_spark):
    facts = [(1, "a", date(2025, 1, 1))]
    versions = [("a", parse_datetime("2025-01-01"), None, "only")]
    assert "BroadcastHashJoin" in get_query_plan(run_as_of_join(spark, facts, versions))
    assert "Join" not in get_query_plan(run_as_of_join(large_spark, facts, versions))


def test_sort_hash_is_computed_after_shuffle(large_spark):
    facts = [(1, "a", date(2025, 1, 1))]
    versions = [("a", parse_datetime("2025-01-01"), None, "only")]
    after_shuffle, before_shuffle = get_query_plan(
        run_as_of_join(large_spark, facts, versions)
    ).split("Exchange")
    assert "xxhash64" in after_shuffle and "xxhash64" not in before_shuffle
