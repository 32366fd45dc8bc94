"""Tests for event logs and slowly changing dimensions across multiple runs."""

from datetime import date
from itertools import groupby
from operator import itemgetter

import pytest

from tests.awkward_extract import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    parse_datetime,
    create_bronze_df,
    append_to_bronze,
    create_df,
    rows_of,
    run_with_crash_retries,
    list_data_files,
    tuples,
)
from tierline.jobs.domains import PRODUCTS, refresh, start_over, update
from tierline.lakehouse import Lakehouse
from tierline.plans.products import (
    DIM_PRODUCT,
    MASTER,
    PRICE_HISTORY,
    PRICES,
    PRODUCT_LOG,
)
from tierline.reports.links import dimension_integrity
from tierline.streaming.gold import (
    add_unknown_member,
    rebuild_dimension,
    update_dimension,
)
from tierline.streaming.silver import log_events

VERSION_COLUMNS = (
    "product_id",
    "string(date(start_at))",
    "string(date(end_at))",
    "reference_price",
)


def ingest_prices(lakehouse, day, ingested_at=None, **prices):
    rows = [
        {"product_id": key, "reference_price": value} for key, value in prices.items()
    ]
    append_to_bronze(lakehouse, PRICES, rows, day, ingested_at)


def name(lakehouse, day, **names):
    rows = [{"product_id": key, "product_name": value} for key, value in names.items()]
    append_to_bronze(lakehouse, MASTER, [*rows, {"product_name": "without an id"}], day)


def versions(lakehouse, *columns):
    return tuples(
        lakehouse.keyed(DIM_PRODUCT.table).read(), *(columns or VERSION_COLUMNS)
    )


def first_deliveries(lakehouse):
    name(lakehouse, "2025-01-01", renamed="Lamp")
    ingest_prices(lakehouse, "2025-01-01", split="1", moved="1", quiet="1", renamed="1")
    ingest_prices(lakehouse, "2025-01-05", split="1.0", moved="2")


def second_deliveries(lakehouse):
    name(lakehouse, "2025-02-01", renamed="Desk lamp")
    ingest_prices(lakehouse, "2025-01-03", "2025-02-01", split="2", moved="2", new="7")
    ingest_prices(lakehouse, "2025-01-01", "2025-02-01", split="9")


EXPECTED_FINAL_VERSIONS = [
    ("moved", "1900-01-01", "2025-01-03", 1.0),
    ("moved", "2025-01-03", None, 2.0),
    ("new", "2025-01-03", None, 7.0),
    ("quiet", "1900-01-01", None, 1.0),
    ("renamed", "1900-01-01", None, 1.0),
    ("split", "1900-01-01", "2025-01-03", 1.0),
    ("split", "2025-01-03", "2025-01-05", 2.0),
    ("split", "2025-01-05", None, 1.0),
]


@pytest.fixture(scope="module")
def two_runs(either_spark, tmp_path_factory):
    """Update twice; return the lakehouse and each run's surrogate keys and update timestamps."""
    lakehouse = Lakehouse(either_spark, str(tmp_path_factory.mktemp("lakehouse")))
    snapshots = []
    for ingest_batch in (first_deliveries, second_deliveries):
        ingest_batch(lakehouse)
        update(lakehouse, PRODUCTS)
        rows = versions(lakehouse, *VERSION_COLUMNS[:2], "product_key", "_updated_at")
        snapshots.append({row[:2]: row[2:] for row in rows})
    return lakehouse, *snapshots


def test_late_events_rewrite_history_and_only_initial_load_is_backdated(two_runs):
    lakehouse, _, _ = two_runs
    assert versions(lakehouse) == EXPECTED_FINAL_VERSIONS


def test_surrogate_keys_are_stable_and_new_versions_get_higher_keys(two_runs):
    _, before, after = two_runs
    assert before.keys() - after.keys() == {("moved", "2025-01-05")}
    for version, (key, _) in after.items():
        if version in before:
            assert key == before[version][0]
        else:
            assert key > max(before.values())[0]


def test_updated_at_changes_only_for_modified_versions(two_runs):
    _, before, after = two_runs
    unchanged = {version for version in after if after[version] == before.get(version)}
    assert unchanged == {("quiet", "1900-01-01")}


def test_name_change_updates_version_in_place_and_preserves_logged_events(two_runs):
    lakehouse, _, _ = two_runs
    assert ("renamed", "Desk lamp") in versions(lakehouse, "product_id", "product_name")
    events_df = (
        lakehouse.appended(PRODUCT_LOG.table).read().filter("product_id = 'renamed'")
    )
    assert tuples(events_df, "_driving_table", "product_name", "reference_price") == [
        (MASTER.bronze.name, "Desk lamp", 1.0),
        (MASTER.bronze.name, "Lamp", 1.0),
        (PRICES.bronze.name, "Lamp", 1.0),
    ]


def test_update_without_new_rows_is_noop(two_runs):
    lakehouse, _, _ = two_runs
    files = list_data_files(lakehouse)
    update(lakehouse, PRODUCTS)
    assert list_data_files(lakehouse) == files


@pytest.mark.parametrize("moment", ["before", "after"])
def test_update_recovers_from_crash_at_every_commit(lakehouse, moment):
    for ingest_batch in (first_deliveries, second_deliveries):
        ingest_batch(lakehouse)
        assert run_with_crash_retries(moment, update, lakehouse, PRODUCTS) == 2
    assert versions(lakehouse) == EXPECTED_FINAL_VERSIONS
    assert lakehouse.appended(PRODUCT_LOG.table).read().count() == 11
    assert lakehouse.appended(MASTER.findings_table).read().count() == 2


def test_incremental_merge_matches_full_recompute(spark, lakehouse):
    rows = sorted(
        generate_edge_case_tables(seed=11)[PRICES.name], key=itemgetter("_ingested_at")
    )
    for _, batch in groupby(rows, key=itemgetter("_ingested_at")):
        append_to_bronze(lakehouse, PRICES, batch)
        log_events(lakehouse, PRICE_HISTORY.log, PRICES)
        update_dimension(lakehouse, PRICE_HISTORY)
    actual_df = lakehouse.keyed(PRICE_HISTORY.table).read()
    expected_df = PRICE_HISTORY.derive({PRICES: create_bronze_df(spark, PRICES, rows)})
    assert_same_rows(
        rows_of(actual_df.select(*expected_df.columns)), rows_of(expected_df)
    )
    assert dimension_integrity({PRICE_HISTORY: actual_df}).first()[3:] == (0, 0, 0, 0)


def test_refresh_backdates_first_versions_and_preserves_keys_and_unknown_member(
    lakehouse,
):
    ingest_prices(lakehouse, "2025-01-01", early="1")
    rebuild_dimension(lakehouse, DIM_PRODUCT)
    (early_before,) = versions(lakehouse, "product_id", "start_at", "product_key")
    add_unknown_member(lakehouse, DIM_PRODUCT)
    update(lakehouse, PRODUCTS)
    ingest_prices(lakehouse, "2025-02-01", late="1")
    update(lakehouse, PRODUCTS)
    refresh(lakehouse, PRODUCTS)
    add_unknown_member(lakehouse, DIM_PRODUCT)

    unknown, early_after, late = versions(
        lakehouse, "product_id", "start_at", "product_key"
    )
    assert (unknown, early_after, late[1]) == (
        ("UNKNOWN", None, -1),
        early_before,
        parse_datetime("1900-01-01"),
    )


def test_interrupted_refresh_does_not_lose_rows_or_reuse_keys(lakehouse):
    def count_rows():
        specs = (PRODUCT_LOG.table, MASTER.findings_table)
        return [lakehouse.appended(spec).read().count() for spec in specs]

    first_deliveries(lakehouse)
    update(lakehouse, PRODUCTS)
    versions_before = versions(lakehouse, "product_key", *VERSION_COLUMNS)
    counts_before = count_rows()
    start_over(lakehouse, PRODUCTS)
    log_events(lakehouse, PRODUCT_LOG, MASTER)
    with pytest.raises(RuntimeError, match="being rebuilt"):
        update_dimension(lakehouse, DIM_PRODUCT)
    add_unknown_member(lakehouse, DIM_PRODUCT)
    assert (versions(lakehouse, "product_key", *VERSION_COLUMNS)[1:], count_rows()) == (
        versions_before,
        counts_before,
    )

    ingest_prices(lakehouse, "2025-02-01", another="1")
    update(lakehouse, PRODUCTS)
    unknown, *existing, new = versions(lakehouse, "product_key", *VERSION_COLUMNS)
    assert (unknown[:2], existing, new[1]) == (
        (-1, "UNKNOWN"),
        versions_before,
        "another",
    )
    assert count_rows() == [counts_before[0] + 1, counts_before[1]]


def test_rebuilt_history_persists_until_entity_has_new_event(lakehouse):
    ingest_prices(lakehouse, "2025-01-01", lamp="1", sofa="1")
    ingest_prices(lakehouse, "2025-02-01", lamp="666")
    update(lakehouse, PRODUCTS)
    rebuild_dimension(lakehouse, DIM_PRODUCT, loaded_before=date(2025, 2, 1))
    files = list_data_files(lakehouse)
    update(lakehouse, PRODUCTS)
    assert list_data_files(lakehouse) == files

    ingest_prices(lakehouse, "2025-03-01", sofa="2")
    update(lakehouse, PRODUCTS)
    assert versions(lakehouse) == [
        ("lamp", "1900-01-01", None, 1.0),
        ("sofa", "1900-01-01", "2025-03-01", 1.0),
        ("sofa", "2025-03-01", None, 2.0),
    ]


def test_integrity_check_detects_each_violation_type(spark):
    intervals = {
        "sound": [(1, 2), (2, None)],
        "gap": [(1, 2), (3, None)],
        "overlap": [(1, 3), (2, None)],
        "closed": [(1, 2)],
        "twice": [(1, None), (1, None)],
        "empty": [(1, 2), (2, 2), (2, None)],
    }
    rows = [
        (product, *(day and parse_datetime(f"2025-01-0{day}") for day in interval))
        for product in intervals
        for interval in intervals[product]
    ]
    keys = [None, 1, *range(1, len(rows))]
    schema = "product_key long, product_id string, start_at timestamp_ntz, end_at timestamp_ntz"
    dimension_df = create_df(
        spark, schema, [(key, *row) for key, row in zip(keys, rows)]
    )
    assert dimension_integrity({DIM_PRODUCT: dimension_df}).first().asDict() == {
        "dimension_name": "product",
        "entity_count": 6,
        "version_count": 12,
        "not_one_open_version": 2,
        "gaps_or_overlaps": 5,
        "empty_versions": 1,
        "ambiguous_keys": 3,
    }
